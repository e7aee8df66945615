"""Word-pair language model with deleted interpolation, and the log-probability of every document.

The chance of a word is a mixture of three estimates: its share among the
successors of the word before it, its share among all words, and an even share.
The mixture depends on how frequent the word before is: each frequency bucket
has its own weights, learned by expectation-maximisation on documents whose
counts were deleted from the training counts first.

Counts never meet in one place. Documents are dealt into slices of some
megabytes. A slice asks for the counts of its distinct words and word pairs;
the requests are dealt by key, added up, and answered slice by slice, so even a
word that stands in every document is one entry in each request.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ticklake.llm.words import mix, slices, word_hashes
from ticklake.session import fresh_path

#: Characters of text in a slice, and consecutive ids that stay in one slice.
SLICE_CHARS, BLOCK = 8_000_000, 512
#: The token that ends every document; it also stands before the first word of the next.
END = np.uint64(0x5EED0FE2D)
_PAIR = np.uint64(0xD6E8FEB86659FD93)
#: Resolution of the logarithms by which held-out tokens are pooled for learning the mixture.
_STEPS = 8.0


class Mixture(NamedTuple):
    """Totals of the training tokens, and for each context-frequency bucket the weights of pair, word and even share."""

    tokens: int
    distinct: int
    weights: np.ndarray


def fold(doc_id: Column, folds: int = 10) -> Column:
    """CRC-32 of the id as text, modulo ``folds``; fold 0 is held out, and fold 1 is deleted to learn the mixture."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(2)).cast("int")


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens in row order, each row closed by END, and the row number of each token."""
    found, rows = [], []
    for first, part in slices(texts):
        words, bounds = word_hashes(part)
        found.append(np.insert(words, bounds[1:], END))
        rows.append(np.repeat(np.arange(first, first + len(part)), np.diff(bounds) + 1))
    return (np.concatenate(found), np.concatenate(rows)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """A key for each token with the one before it; documents follow each other through END."""
    before = np.append(END, tokens[:-1]) if len(tokens) else tokens
    return mix(before * _PAIR + tokens)


def _parts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted keys; buckets are equal ranges of the key space."""
    own = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return np.searchsorted(own, np.arange(buckets + 1, dtype=np.uint64))


def _requests(buckets: int):
    """Per slice, kind (0 words, 1 pairs) and bucket: sorted distinct keys with their counts in training and in fold 1."""
    def ask(number: int, texts: pa.Array, folds: np.ndarray) -> Iterator[tuple]:
        tokens, rows = tokens_of(texts)
        own = folds[rows]
        for kind, keys in enumerate((tokens, pairs_of(tokens))):
            distinct, place = np.unique(keys, return_inverse=True)
            train = np.bincount(place, own != 0, len(distinct)).astype(np.uint32)
            deleted = np.bincount(place, own == 1, len(distinct)).astype(np.uint32)
            cuts = _parts(distinct, buckets)
            for b in np.flatnonzero(np.diff(cuts)):
                part = slice(cuts[b], cuts[b + 1])
                yield number, kind, int(b), distinct[part].tobytes(), train[part].tobytes(), deleted[part].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.RecordBatch]] = {}
        size: dict[int, int] = {}

        def flush(number: int) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held.pop(number)).combine_chunks()
            del size[number]
            texts = table.column("text").cast(pa.large_string()).combine_chunks()
            out = list(ask(number, texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks), table.column("fold").to_numpy()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _REQUEST_TYPES)], _REQUEST)

        for batch in batches:
            numbers = batch.column("slice").to_numpy()
            order = np.argsort(numbers, kind="stable")
            cuts = np.flatnonzero(np.diff(numbers[order])) + 1
            for rows in np.split(order, cuts) if len(order) else ():
                number = int(numbers[rows[0]])
                part = batch.take(pa.array(rows))
                held.setdefault(number, []).append(part)
                size[number] = size.get(number, 0) + part.nbytes
            while sum(size.values()) > 2 * SLICE_CHARS:
                yield from flush(max(size, key=size.get))
        for number in list(held):
            yield from flush(number)

    return run


_REQUEST = ["slice", "kind", "bucket", "keys", "train", "deleted"]
_REQUEST_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]


def _answer(table: pa.Table) -> pa.Table:
    """Add up one bucket's requests and answer each slice with the totals of its keys, in key order."""
    table = table.sort_by("slice")
    keys = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = [np.bincount(place, np.concatenate([np.frombuffer(x, np.uint32) for x in table.column(c).to_pylist()]),
                          len(distinct)).astype(np.int64) for c in ("train", "deleted")]
    stored = [t.astype(np.uint32 if t.max() < 2**32 else np.uint64) for t in totals]
    numbers, first = np.unique(table.column("slice").to_numpy(), return_index=True)
    bounds = np.cumsum([0, *map(len, keys)])[first]
    out = []
    for number, own in zip(numbers, np.split(place, bounds[1:])):
        own = np.unique(own)
        out.append((int(number), *(t[own].tobytes() for t in stored), len(own)))
    kind, bucket = table.column("kind")[0].as_py(), table.column("bucket")[0].as_py()
    numbers, train, deleted, lengths = zip(*out)
    first = [int(k == 0) for k in range(len(out))]  # a bucket's totals count once
    return pa.table({"slice": pa.array(numbers, pa.int64()), "kind": pa.array([kind] * len(out), pa.int32()),
                     "bucket": pa.array([bucket] * len(out), pa.int32()), "train": pa.array(train, pa.binary()),
                     "deleted": pa.array(deleted, pa.binary()), "n": pa.array(lengths, pa.int64()),
                     "tokens": pa.array([int(totals[0].sum()) * f for f in first], pa.int64()),
                     "distinct": pa.array([int((totals[0] > 0).sum()) * f for f in first], pa.int64())})


_ANSWER = "slice long, kind int, bucket int, train binary, deleted binary, n long, tokens long, distinct long"


def _counts(answers: pa.Table, kind: int, column: str) -> np.ndarray:
    """All of a slice's counts of one kind, in the order of its sorted distinct keys."""
    rows = sorted((b, x, n) for k, b, x, n in zip(*(answers.column(c).to_pylist() for c in ("kind", "bucket", column, "n"))) if k == kind)
    return np.concatenate([np.frombuffer(x, np.uint32 if len(x) == 4 * n else np.uint64) for _, x, n in rows]).astype(np.float64)


def _estimates(texts: pa.ChunkedArray, answers: pa.Table, delete: bool):
    """For each token: row, count, count of the word before, and count of the pair."""
    tokens, rows = tokens_of(pa.concat_arrays([c.cast(pa.large_string()) for c in texts.chunks]))
    found = []
    for kind, keys in enumerate((tokens, pairs_of(tokens))):
        counts = _counts(answers, kind, "train") - (_counts(answers, kind, "deleted") if delete else 0)
        distinct, place = np.unique(keys, return_inverse=True)
        found.append(counts[place])
        if kind == 0:
            end = counts[np.searchsorted(distinct, END)]
    return rows, found[0], np.append(end, found[0][:-1]), found[1]


def context_bucket(count: np.ndarray) -> np.ndarray:
    """Powers of two of a context's frequency; 0 for one never seen."""
    return np.ceil(np.log2(count + 1)).astype(np.int64)


def learn_weights(cells: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Mixture weights for each bucket, by expectation-maximisation.

    ``cells`` has columns bucket, pair estimate, word estimate, even share and
    number of held-out tokens. Buckets without tokens take the nearest lower
    bucket's weights; without any tokens all weights favour the word estimate.
    """
    out = np.tile([0.0, 0.9, 0.1], (64, 1))
    last = out[0]
    for b in range(64):
        own = cells[cells[:, 0] == b]
        if len(own):
            weights = np.array([0.4, 0.4, 0.2])
            for _ in range(rounds):
                share = own[:, 1:4] * weights
                weights = (share / share.sum(axis=1, keepdims=True) * own[:, 4:]).sum(axis=0) + [0, 0, 1e-3]
                weights /= weights.sum()
            last = weights
        out[b] = last
    out[0] = [0.0, out[0, 1] / (out[0, 1] + out[0, 2]), out[0, 2] / (out[0, 1] + out[0, 2])]
    return out


def score_documents(documents: DataFrame) -> DataFrame:
    """Score all ``documents`` (``doc_id``, ``text``) with a model of those outside fold 0.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` and ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies) and
    ``score``, both as log10 of the text's probability. Null and empty texts
    consist of the end token. Repeated rows count and are returned each time.
    """
    spark = documents.sparkSession
    number = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    size = documents.agg(F.sum(F.length("text") + 1)).head()[0] or 0
    parts = int(size // SLICE_CHARS) + 1
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), fold(F.col("doc_id")).alias("fold"))
    deleted_parts = parts // 8 + 1
    # Documents of fold 1 have slices of their own, numbered below 0.
    docs = docs.withColumn("slice", F.when(F.col("fold") == 1, -1 - F.pmod(F.xxhash64(F.floor(number / (8 * BLOCK))), F.lit(deleted_parts)))
                           .otherwise(F.pmod(F.xxhash64(F.floor(number / BLOCK)), F.lit(parts))))
    where = fresh_path(spark, "counts")
    (docs.select("slice", "fold", "text").mapInArrow(_requests(parts), "slice long, kind int, bucket int, keys binary, train binary, deleted binary")
     .groupBy("kind", "bucket").applyInArrow(_answer, _ANSWER).write.parquet(where))
    answers = spark.read.parquet(where)
    totals = answers.where("kind = 0").agg(F.sum("tokens"), F.sum("distinct")).head()
    n, v = int(totals[0] or 0), int(totals[1] or 0)
    replies = answers.select("slice", "kind", "bucket", "train", "deleted", "n")

    def pool(left: pa.Table, right: pa.Table) -> pa.Table:
        """Held-out tokens by bucket and rounded logarithms of their two estimates."""
        names = ["bucket", "pair", "word", "n"]
        if not left.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in names})
        _, word, context, pair = _estimates(left.column("text"), right, delete=True)
        with np.errstate(divide="ignore"):
            logs = [np.where(x > 0, np.round(np.log(np.maximum(x, 1e-300)) * _STEPS), 9999).astype(np.int64)
                    for x in (pair / np.maximum(context, 1), word / max(n, 1))]
        cells, count = np.unique(np.stack([context_bucket(context), *logs]), axis=1, return_counts=True)
        return pa.table(dict(zip(names, [*cells, count])))

    pooled = (docs.where("fold = 1").select("slice", "text").groupBy("slice").cogroup(replies.where("slice < 0").groupBy("slice"))
              .applyInArrow(pool, "bucket long, pair long, word long, n long").groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")))
    table = np.array([tuple(r) for r in pooled.collect()], dtype=float).reshape(-1, 4)  # buckets x steps, whatever the input
    values = np.where(table[:, 1:3] == 9999, 0, np.exp(np.minimum(table[:, 1:3], 0) / _STEPS))
    mixture = Mixture(n, v, learn_weights(np.column_stack([table[:, 0], values, np.full(len(table), 1 / (v + 1)), table[:, 3]])))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, word, context, pair = _estimates(left.column("text"), right, delete=False)
        w = mixture.weights[np.minimum(context_bucket(context), 63)]
        chance = w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(n, 1) + w[:, 2] / (v + 1)
        base = (word + 0.1) / (n + 0.1 * (v + 1))
        sums = [np.bincount(rows, x, left.num_rows) for x in (np.ones(len(rows)), word > 0, np.log10(base), np.log10(chance))]
        return pa.table({"doc_id": left.column("doc_id"), "fold": left.column("fold"), "n_tokens": sums[0].astype(np.int64),
                         "n_known": sums[1].astype(np.int64), "base_score": sums[2], "score": sums[3]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = (docs.groupBy("slice").cogroup(replies.groupBy("slice"))
              .applyInArrow(score, f"doc_id {kind}, fold int, n_tokens long, n_known long, base_score double, score double"))
    return scored.select("doc_id", (F.col("fold") == 0).alias("held_out"), "n_tokens", "n_known",
                         F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
