"""Near-duplicate documents by SetSketch.

A document is the set of its word sequences. Its sketch holds, for each of many
registers, the smallest exponential variate of the set's elements on a scale of
exponentially spaced steps. Sketches of parts merge by taking the larger
register, and registers of similar sets agree often, so documents that agree in
a whole band of registers become candidates. Their similarity is estimated from
both sketches by maximum likelihood, and what may reach the threshold is
verified on the full sets.

Documents with equal sets count as one class. In each band's bucket, members are
first compared with a hub, the best-connected of them; so thousands of copies
cost thousands of comparisons, not their square. Buckets that still hold several
components are then dealt out in blocks. There every pair that could join two
components is tried, once in all buckets, and only links that join some are
returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ticklake.llm.columns import put_back, set_aside
from ticklake.llm.components import connected_components
from ticklake.llm.neighbours import row_key
from ticklake.llm.words import mix, sequence_hashes, slices, word_hashes
from ticklake.session import fresh_path, reliable_checkpoint

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
#: Register scale: steps grow by BASE, RATE is that of the exponential variates, TOP the highest register value.
BASE, RATE, TOP = 1.001, 20.0, 65535
#: Standard errors by which an estimate may lie below the threshold and still be verified.
MARGIN = 5.0
_SEEDS = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64)).astype(np.uint32)
#: Most candidate classes whose keys are broadcast (8 bytes each) to pick their texts from the corpus.
BROADCAST_ROWS = 2_000_000
#: Members of a bucket that are compared with each other at once.
BLOCK = 1024
#: Documents, or pairs of them, that a task works on at once; Spark hands over up to 10,000 whole texts together.
SLICE = 512


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words; a shorter text is one run, a blank one none."""
    for _, part in slices(texts):
        hashes, bounds = word_hashes(part)
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = hashes[a:b]
            yield np.unique(sequence_hashes(own, min(words, len(own)) or 1))


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each non-empty set, one row a set."""
    elements = np.concatenate(sets)
    low = (elements ^ (elements >> np.uint64(32))).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    least = np.empty((len(sets), REGISTERS), dtype=np.uint32)
    for k in range(REGISTERS):
        h = (low ^ _SEEDS[2 * k]) * (_SEEDS[2 * k + 1] | np.uint32(1))
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        least[:, k] = np.minimum.reduceat(h, starts)
    variate = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(variate) / np.log(BASE)) + TOP // 2, 0, TOP).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of set pairs, from their registers and sizes.

    Given the similarity, the chance that one set's register is the larger one
    follows from the sizes; the estimate makes the observed numbers of larger,
    smaller and equal registers likeliest (on a grid of hundredths).
    """
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :]

    def larger(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    p, q = larger(u - (1 - u) * grid), larger((1 - u) - u * grid)
    fit = above * np.log(p) + below * np.log(q) + (a.shape[1] - above - below) * np.log(np.clip(1 - p - q, 1e-9, 1))
    fit = np.where(grid <= np.minimum(u, 1 - u) / np.maximum(u, 1 - u) + 0.01, fit, -np.inf)
    return grid[0][np.argmax(fit, axis=1)]


def sketch_documents(documents: DataFrame, words: int) -> DataFrame:
    """``key``, ``n_shingles``, ``set_a``, ``set_b`` (128 bits that name the set) and ``registers`` of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"), words)
            for at in range(0, batch.num_rows, SLICE):
                part = list(islice(sets, SLICE))
                full = [s for s in part if len(s)]
                drawn = iter(sketches(full)) if full else iter(())
                yield pa.RecordBatch.from_arrays([
                    batch.column("key").slice(at, len(part)),
                    pa.array([len(s) for s in part], pa.int64()),
                    pa.array([int(mix(s).sum().view(np.int64)) for s in part], pa.int64()),
                    pa.array([int(mix(s ^ np.uint64(0xA5A5A5A5)).sum().view(np.int64)) for s in part], pa.int64()),
                    pa.array([next(drawn).tobytes() if len(s) else None for s in part], pa.binary())],
                    ["key", "n_shingles", "set_a", "set_b", "registers"])

    return documents.mapInArrow(run, "key long, n_shingles long, set_a long, set_b long, registers binary")


def _band_keys(registers: pd.Series) -> pd.Series:
    values = np.frombuffer(b"".join(registers), dtype=np.uint16).reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), values.shape[:2]).copy()
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, k])
    return pd.Series(list(keys.view(np.int64)))


def _reaches(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two full sets have the Jaccard similarity."""
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _lowest_likely(threshold: float) -> float:
    return threshold - MARGIN * float(np.sqrt(threshold * (1 - threshold) / REGISTERS))


def _hub_links(pairs: DataFrame, candidates: DataFrame, words: int, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) of candidates whose full sets reach the threshold."""
    percent, least = round(threshold * 100), _lowest_likely(threshold)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, SLICE) for batch in batches for at in range(0, batch.num_rows, SLICE)):
            x, y = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for c in ("registers_a", "registers_b"))
            likely = likely_similarity(x, y, *(part.column(c).to_numpy().astype(float) for c in ("n_shingles_a", "n_shingles_b")))
            part = part.filter(pa.array(likely >= least))
            sets = zip(shingle_sets(part.column("text_a"), words), shingle_sets(part.column("text_b"), words))
            yield part.select(["a", "b"]).filter(pa.array([_reaches(x, y, percent) for x, y in sets], pa.bool_()))

    def side(name: str) -> DataFrame:
        return candidates.select(*[F.col(c).alias(name if c == "key" else f"{c}_{name}") for c in candidates.columns])

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(similar, "a long, b long")


def _block_links(members: DataFrame, candidates: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links between members of one ``bucket`` that differ in ``root``; enough of them to join what belongs together."""
    percent, least = round(threshold * 100), _lowest_likely(threshold)
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    dealt = (members.join(sizes, "bucket").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", "key", "root", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))

    def join_up(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys, roots, block = (table.column(c).to_numpy() for c in ("key", "root", "block"))
        registers = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        bands = np.stack(_band_keys(table.column("registers").to_pandas()).to_numpy())
        band = int(np.flatnonzero((bands == table.column("bucket")[0].as_py()).all(axis=0))[0])
        x, y = np.triu_indices(len(keys), 1)
        due = roots[x] != roots[y]
        if table.column("i")[0].as_py() != table.column("j")[0].as_py():
            due &= block[x] != block[y]
        x, y = x[due], y[due]
        for earlier in range(band):  # a pair is tried in the first bucket that it shares
            due = bands[x, earlier] != bands[y, earlier]
            x, y = x[due], y[due]
        size = table.column("n_shingles").to_numpy().astype(float)
        likely = np.concatenate([np.zeros(0)] + [likely_similarity(registers[x[k:k + 4096]], registers[y[k:k + 4096]], size[x[k:k + 4096]], size[y[k:k + 4096]])
                                                 for k in range(0, len(x), 4096)])
        sets, top, links = {}, {int(r): int(r) for r in roots}, []

        def find(r: int) -> int:
            while top[r] != r:
                top[r] = r = top[top[r]]
            return r

        def own(k: int) -> np.ndarray:
            if k not in sets:
                sets[k] = next(shingle_sets(table.column("text").slice(k, 1).combine_chunks(), words))
            return sets[k]

        for k in np.argsort(-likely, kind="stable"):
            if likely[k] < least:
                break
            a, b = find(int(roots[x[k]])), find(int(roots[y[k]]))
            if a != b and _reaches(own(int(x[k])), own(int(y[k])), percent):
                top[a] = b
                links.append((int(keys[x[k]]), int(keys[y[k]])))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return dealt.join(candidates, "key").groupBy("bucket", "i", "j").applyInArrow(join_up, "a long, b long")


def near_duplicate_classes(documents: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``key``, ``n_shingles`` and ``class`` for every distinct text of ``documents`` (``key``, ``text``).

    Texts share a class when links of at least ``threshold`` Jaccard similarity
    connect them. Texts without words form classes of their own. Bands of five
    registers miss a link at 0.8 with a chance of about 3 in a million.
    """
    spark = documents.sparkSession
    where = fresh_path(spark, "sketches")
    sketch_documents(documents, words).write.parquet(where)
    sketched = spark.read.parquet(where)
    # Equal sets, and so equal texts, are one class from here on.
    classes = reliable_checkpoint(sketched.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("key").alias("class")))
    first = sketched.where("n_shingles > 0").join(classes.select(F.col("class").alias("key")), "key", "left_semi").dropDuplicates(["key"])
    bands = F.pandas_udf(_band_keys, "array<long>")
    drawn = first.select("key", F.explode(bands("registers")).alias("bucket"))
    shared = drawn.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    crowded = reliable_checkpoint(drawn.join(shared, "bucket"))
    members = reliable_checkpoint(crowded.join(crowded.groupBy("key").agg(F.sum("n").alias("degree")), "key").drop("n"))
    crowd = members.select("key").distinct()
    if crowd.count() <= BROADCAST_ROWS:
        crowd = F.broadcast(crowd)
    where = fresh_path(spark, "candidates")
    (first.select("key", "registers", "n_shingles").join(documents.join(crowd, "key").dropDuplicates(["key"]), "key")
     .write.parquet(where))
    candidates = spark.read.parquet(where)

    hubs = members.groupBy("bucket").agg(F.max(F.struct("degree", "key"))["key"].alias("hub"))
    pairs = (members.join(hubs, "bucket").where("key <> hub")
             .select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct())
    links = reliable_checkpoint(_hub_links(pairs, candidates, words, threshold))
    found = connected_components(links).withColumnRenamed("node", "key")
    # A hub has met its whole bucket, and a bucket within one component is done.
    rest = (members.join(hubs.withColumnRenamed("hub", "key"), ["bucket", "key"], "left_anti").join(found, "key", "left")
            .select("bucket", "key", F.coalesce("root", "key").alias("root")))
    several = rest.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("bucket")
    rest = reliable_checkpoint(rest.join(several, "bucket", "left_semi"))
    more = reliable_checkpoint(_block_links(rest, candidates, words, threshold))
    if more.head(1):
        found = connected_components(links.union(more)).withColumnRenamed("node", "key")

    named = sketched.select("key", "n_shingles", "set_a", "set_b").distinct().join(classes, ["set_a", "set_b"], "left")
    named = named.join(found.withColumnRenamed("key", "class"), "class", "left")
    return named.select("key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "class")).alias("class"))


def _marked(documents: DataFrame, words: int, threshold: float) -> DataFrame:
    """The result of ``near_duplicates``, with the component's own key in ``_class``: ids may be null or repeated."""
    docs = documents.withColumn("_key", row_key("text"))
    found = near_duplicate_classes(docs.select(F.col("_key").alias("key"), F.coalesce("text", F.lit("")).alias("text")),
                                   words, threshold)
    placed = docs.join(found.select(F.col("key").alias("_key"), F.col("n_shingles"), F.col("class").alias("_class")), "_key")
    lowest = docs.select("_key", "doc_id").join(found.select(F.col("key").alias("_key"), F.col("class").alias("_class")), "_key").where(
        F.col("_class").isNotNull()).groupBy("_class").agg(F.min("doc_id").alias("_lowest"))
    return (placed.join(lowest, "_class", "left")
            .withColumn("component_id", F.when(F.col("_class").isNull(), F.col("doc_id")).otherwise(F.col("_lowest")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))).drop("_key", "_lowest"))


def near_duplicates(documents: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (smallest ``doc_id`` that links reach) and ``kept`` to each document.

    ``kept`` marks the document that stands for its component. A document
    without words is its own component. Rows without an id take their
    component's id and are kept only where no row of it has an id. Columns of
    these names in ``documents`` are replaced.
    """
    return _marked(documents, words, threshold).drop("_class")


def without_near_duplicates(documents: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each component: that with the smallest ``doc_id``; documents without words all stay.

    Components stay apart where their documents have no id or share one.
    """
    marked = _marked(set_aside(documents), words, threshold).where("kept")
    single = marked.where("n_shingles > 0").dropDuplicates(["_class"])
    return put_back(single.union(marked.where("n_shingles = 0")), documents)
