"""Passages that repeat across documents, by a sparse suffix array.

A suffix array of every word position would be many times the corpus. Here only
suffixes at minimiser positions are kept: of every ``WINDOW`` neighbouring
positions, the one whose next words have the smallest hash. The choice depends
on content alone, so two copies of a passage of ``LEAST_WORDS`` words keep the
same suffixes, and one of them still has ``PREFIX`` words of the passage in
front of it. Suffixes are sorted by that prefix over the whole cluster and
compared with their neighbours. Matches are then extended to both sides, by
sorting and comparing every full-length window that a match can belong to; what
remains are exactly the windows of ``LEAST_WORDS`` words that stand in two
documents, and overlapping windows join into passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ticklake.llm.neighbours import row_key
from ticklake.llm.words import mix, sequence_hashes, slices, word_hashes
from ticklake.session import fresh_path

LEAST_WORDS = 50
#: Positions of which one suffix is kept, and words of a passage that surely follow it.
WINDOW = 12
PREFIX = LEAST_WORDS - WINDOW + 1
#: Words that decide which suffix of a window is kept.
ANCHOR = 3
_POSITIONS = "hash long, doc long, at int"


def minimiser_positions(words: np.ndarray) -> np.ndarray:
    """Positions of one document's words whose suffixes are kept; none in documents under ``LEAST_WORDS`` words."""
    if len(words) < LEAST_WORDS:
        return np.zeros(0, dtype=np.int64)
    anchors = sequence_hashes(words, ANCHOR)[:len(words) - PREFIX + 1]
    views = np.lib.stride_tricks.sliding_window_view(anchors, WINDOW)
    return np.unique(np.arange(len(views)) + views.argmin(axis=1))


def _table(hashes: list, docs: list, places: list) -> pa.RecordBatch:
    def joined(parts: list, kind: type) -> np.ndarray:
        return np.concatenate(parts) if parts else np.zeros(0, dtype=kind)

    return pa.RecordBatch.from_arrays([pa.array(joined(hashes, np.uint64).view(np.int64)), pa.array(joined(docs, np.int64)),
                                       pa.array(joined(places, np.int32).astype(np.int32))], ["hash", "doc", "at"])


def kept_suffixes(documents: DataFrame) -> DataFrame:
    """``hash`` of the prefix, ``doc`` and word position of every kept suffix of ``documents`` (``doc``, ``text``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text")):
                hashes, bounds = word_hashes(part)
                found, owners, places = [], [], []
                for k, doc in enumerate(batch.column("doc").slice(first, len(part)).to_pylist()):
                    words = hashes[bounds[k]:bounds[k + 1]]
                    at = minimiser_positions(words)
                    if len(at):
                        found.append(sequence_hashes(words, PREFIX)[at])
                        owners.append(np.full(len(at), doc, dtype=np.int64))
                        places.append(at)
                yield _table(found, owners, places)

    return documents.mapInArrow(run, _POSITIONS)


def repeated(rows: DataFrame) -> DataFrame:
    """The rows whose ``hash`` also stands in another ``doc``, found by sorting and comparing neighbours.

    Rows are dealt by hash, document and position, so a hash that a third of
    them share is spread over many partitions. Each partition's first and last
    hash may go on next door; those rows wait until all partitions' ends are
    known.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        hashes, docs = (table.column(c).to_numpy() for c in ("hash", "doc"))
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        lengths = np.diff(np.append(starts, len(hashes)))
        several = np.repeat(docs[starts] != docs[starts + lengths - 1], lengths)  # sorted, so ends differ if any do
        edge = (hashes == hashes[0]) | (hashes == hashes[-1])
        keep = several | edge
        out = table.filter(pa.array(keep)).append_column("edge", pa.array(edge[keep])).append_column("sure", pa.array(several[keep]))
        yield from out.to_batches(max_chunksize=100_000)

    spark, where = rows.sparkSession, fresh_path(rows.sparkSession, "repeats")
    (rows.repartitionByRange("hash", "doc", "at").sortWithinPartitions("hash", "doc", "at")
     .mapInArrow(compare, _POSITIONS + ", edge boolean, sure boolean").write.parquet(where))
    found = spark.read.parquet(where)
    ends = found.where("edge").groupBy("hash").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low <> high")
    return found.where("sure").select("hash", "doc", "at").union(
        found.where("edge and not sure").join(ends.select("hash"), "hash", "left_semi").select("hash", "doc", "at"))


def _windows(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Every window of ``LEAST_WORDS`` words around the matched suffixes."""
    places = matches.groupBy("doc").agg(F.collect_list("at").alias("places"))  # at most one for each word of the document

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text")):
                hashes, bounds = word_hashes(part)
                found, owners, starts = [], [], []
                for k in range(len(part)):
                    words = hashes[bounds[k]:bounds[k + 1]]
                    near = batch.column("places")[first + k].values.to_numpy()[:, None] - np.arange(WINDOW)
                    near = np.unique(near[(near >= 0) & (near <= len(words) - LEAST_WORDS)])
                    if len(near):
                        found.append(sequence_hashes(words, LEAST_WORDS)[near])
                        owners.append(np.full(len(near), batch.column("doc")[first + k].as_py(), dtype=np.int64))
                        starts.append(near)
                yield _table(found, owners, starts)

    return documents.join(places, "doc").select("doc", "text", "places").mapInArrow(run, _POSITIONS)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start_word``, ``end_word`` and ``n_words`` of each passage that another document holds too.

    Words are counted from 0 and ``end_word`` is exclusive. Passages have at
    least ``LEAST_WORDS`` words; case does not matter. Null and short texts have
    none. Fully repeated rows count as one document and give one set of rows.
    """
    docs = documents.select("doc_id", "text", row_key("doc_id", "text").alias("doc")).where(F.col("text").isNotNull())
    single = docs.select("doc", "text")
    windows = repeated(_windows(single, repeated(kept_suffixes(single))))

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def joined(starts: pd.Series) -> pd.Series:
        def spans(places: np.ndarray) -> list[dict[str, int]]:
            places = np.unique(places)
            cuts = np.flatnonzero(np.diff(places) > LEAST_WORDS)
            return [{"start": int(a), "end": int(b) + LEAST_WORDS}
                    for a, b in zip(places[np.append(0, cuts + 1)], places[np.append(cuts, len(places) - 1)])]
        return starts.map(spans)

    passages = windows.groupBy("doc").agg(F.collect_list("at").alias("starts")).select("doc", F.explode(joined("starts")).alias("p"))
    return (docs.select("doc", "doc_id").distinct().join(passages, "doc")
            .select("doc_id", F.col("p.start").alias("start_word"), F.col("p.end").alias("end_word"),
                    (F.col("p.end") - F.col("p.start")).alias("n_words")))
