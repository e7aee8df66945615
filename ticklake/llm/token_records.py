"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record frames one document: the payload's length (8 bytes), the masked CRC-32
of that length, the payload, the payload's masked CRC-32, and a closing newline.
The payload is the document id (8 bytes, the lowest value for none), the bytes a
token id takes (1 byte) and the token ids, with 2 bytes each if the vocabulary
allows it and 4 otherwise. All numbers are little-endian. Files are written by
Spark's own text writer, which copies bytes as they are, so any file system that
Spark can reach works and a lost task leaves nothing half-written behind.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

HEAD, CHECK = struct.Struct("<QI"), struct.Struct("<I")
#: What stands before the token ids: document id and bytes of a token id.
DOCUMENT = "<qB"
NO_ID = -2**63
END_ID = 2
#: Documents in a file, at most; a file is read back as one value.
FILE_DOCUMENTS = 20_000
#: Entries of a worker's cache of encoded words before it starts anew.
CACHE_WORDS = 300_000
#: A word with the space before it, or white space up to that; the tokenizer never joins across these borders.
_UNIT = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]")
#: A word of Latin letters with only signs behind it: the tokenizer cuts between the two and nowhere else.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")


class _Shown(dict):
    """How a byte-level tokenizer writes each character in its vocabulary, asked of it once a character."""

    def __init__(self, splitter) -> None:
        super().__init__()
        self.splitter = splitter

    def __missing__(self, code: int) -> str:
        self[code] = shown = self.splitter.pre_tokenize_str(chr(code))[0][0]
        return shown


class _Words(dict):
    """Encoded words; a new one is encoded when it is first asked for."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.encode(word)
        return ids


class Encoder:
    """A tokenizers file whose words are encoded once and then remembered.

    This needs a byte-level tokenizer that splits texts at white space, keeps
    the space with the word behind it and changes no characters. With others,
    and where a text names an added token, the whole text is encoded at once.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_json)
        split = str(self.tokenizer.pre_tokenizer)
        self.by_word = (self.tokenizer.normalizer is None and split.startswith("ByteLevel(add_prefix_space=False")
                        and "use_regex=True" in split)
        #: Tokens that are cut out of a text before it is split into words.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.shown = self.tokenizer.model, _Shown(self.tokenizer.pre_tokenizer)
        #: Bytes of an id.
        self.width = 2 if self.tokenizer.get_vocab_size() <= 2**16 else 4
        #: Each id as it stands in a record.
        self.id_bytes = [k.to_bytes(self.width, "little") for k in range(max(self.tokenizer.get_vocab().values(), default=-1) + 1)]
        self.cache = _Words(self._word)

    def _whole(self, text: str) -> bytes:
        return self.packed(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def packed(self, ids: list[int]) -> bytes:
        """Ids as they stand in a record."""
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def _word(self, unit: str) -> bytes:
        plain = _PLAIN.fullmatch(unit)
        if plain is None:
            return self._whole(unit)
        word, signs = plain.groups()
        if signs:
            return self.cache[word] + self.cache[signs]
        # Byte-level tokenizers write ASCII letters as they are.
        shown = word.replace(" ", self.shown[32]) if word.isascii() else word.translate(self.shown)
        return b"".join([self.id_bytes[token.id] for token in self.model.tokenize(shown)])

    def encode(self, text: str) -> bytes:
        """The text's token ids, ``width`` bytes each."""
        if not self.by_word or any(token in text for token in self.added):
            return self._whole(text)
        if len(self.cache) > CACHE_WORDS:
            self.cache.clear()
        return b"".join(map(self.cache.__getitem__, _UNIT.findall(text)))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    """One tokenizer and word cache for all tasks of a Python worker."""
    return Encoder(tokenizer_json)


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of data holding checksums stays meaningful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around ``payload``."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, CHECK.pack(masked_crc(length)), payload, CHECK.pack(masked_crc(payload)), b"\n"))


def records(data: bytes | memoryview) -> Iterator[tuple[int, memoryview]]:
    """Offset and payload of every record in a file's bytes; damaged or cut-off records raise."""
    data, at = memoryview(data), 0
    while at < len(data):
        if at + HEAD.size > len(data):
            raise ValueError(f"record at byte {at}: cut off")
        length, check = HEAD.unpack_from(data, at)
        start = at + HEAD.size
        if check != masked_crc(data[at:at + 8]) or start + length + CHECK.size + 1 > len(data):
            raise ValueError(f"record at byte {at}: bad length")
        payload = data[start:start + length]
        if CHECK.unpack_from(data, start + length)[0] != masked_crc(payload):
            raise ValueError(f"record at byte {at}: bad checksum")
        yield at, payload
        at = start + length + CHECK.size + 1


def write_records(documents: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Tokenise ``text`` and write records in ascending ``doc_id`` order to new files under ``path``.

    ``tokenizer_json`` is a tokenizers file that every executor can open. Each
    document gets its ids and then ``end_id``; a null or empty text has only the
    latter. Rows without an id come first; repeated rows are all written.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        end = encoder.packed([end_id])
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                out = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    head = struct.pack(DOCUMENT, NO_ID if doc_id is None else doc_id, encoder.width)
                    out.append(frame(head + encoder.encode(text or "") + end)[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    (documents.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
     .mapInArrow(encode, "record binary")
     .select(F.col("record").cast("string")).write
     .option("compression", "none").option("maxRecordsPerFile", FILE_DOCUMENTS).text(path))


def read_records(spark, path: str) -> DataFrame:
    """Every record under ``path``: file, place in the file, doc_id, byte offset and length, ids and their CRC-32."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows = []
                for place, (at, payload) in enumerate(records(content)):
                    doc_id, width = struct.unpack_from(DOCUMENT, payload)
                    ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(DOCUMENT)).astype("<u4")
                    rows.append((name, place, None if doc_id == NO_ID else doc_id, at, len(payload), len(ids), zlib.crc32(ids)))
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
                        rows = []
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    names = ["file", "place", "doc_id", "at", "n_bytes", "n_tokens", "ids_crc32"]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInPandas(parse, "file string, place long, doc_id long, at long, n_bytes long, n_tokens long, ids_crc32 long")


def token_records(documents: DataFrame, path: str, tokenizer_json: str) -> DataFrame:
    """Write ``documents`` to ``path``/records, index them in ``path``/index, and return the index.

    The index holds ``doc_id``, ``start`` (token ids of all records before it),
    ``n_tokens``, ``ids_crc32``, ``file``, ``at`` and ``n_bytes``: a reader that
    shuffles opens a file at an offset and reads one record. All of it comes
    from the files as written. Part files are numbered in ``doc_id`` order.
    """
    spark = documents.sparkSession
    write_records(documents, f"{path}/records", tokenizer_json)
    read_records(spark, f"{path}/records").write.parquet(f"{path}/read")
    found = spark.read.parquet(f"{path}/read")
    sizes = found.groupBy("file").agg(F.sum("n_tokens").alias("n"))  # one row a file
    part, piece = (F.regexp_extract("file", pattern, 1).cast("int") for pattern in (r"part-(\d+)-[^/]*$", r"-c(\d+)[^/]*$"))
    before = Window.orderBy(part, piece).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    inside = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    (found.join(starts, "file")
     .withColumn("start", F.col("file_start") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
     .select("doc_id", "start", "n_tokens", "ids_crc32", "file", "at", "n_bytes").write.parquet(f"{path}/index"))
    return spark.read.parquet(f"{path}/index")
