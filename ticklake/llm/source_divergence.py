"""How far the sources of each language differ in their words, and by which words.

Counts of terms by source form one sparse matrix per language. Every source has
smoothed shares of the kept terms in whole billionths, and two sources differ by
the sum of ``(p - q)**2 / (p + q)`` over all terms, rounded down term by term.

A term that neither source has costs the same everywhere, so it is priced once
for the whole matrix. What nonzero entries add to that comes from tiles of the
matrix: a quadtree that cuts rows and columns into ``SPLIT`` parts each skips
the all-zero parts, and goes down to small leaves that hold entries of either
source, for all pairs of sources together.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ticklake.session import fresh_path

#: Shares are whole numbers of this part of 1.
UNIT = 1_000_000_000
#: A kept term stands in at least so many documents of its language.
MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Terms and sources of a tile, which is what one task holds at a time.
TILE_TERMS, BAND = 4096, 64
#: Parts that the quadtree cuts rows and columns into, and the size of its leaves.
SPLIT, LEAF_SOURCES, LEAF_TERMS = 4, 4, 256
#: Counters of a task before it passes them on.
MOST_COUNTERS = 1_000_000
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_GAP = re.compile(rb"[^A-Za-z\x80-\xff]")


def _terms(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a text (letters A-Z in lower case), a megabyte of text at a time."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + size)
        end = gap.start() if gap else len(text)
        yield _TERM.findall(text[at:end].lower())
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, documents) in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string()),
                 pa.array(list(counts), pa.binary()), pa.array(counts.values(), pa.int64()),
                 pa.array([documents[term] for term in counts], pa.int64())],
                ["lang", "source", "term", "n", "documents"])
        found.clear()

    found, held = defaultdict(lambda: (Counter(), Counter())), 0
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            for lang, source, text in zip(*[batch.slice(at, 64).column(c).to_pylist() for c in ("lang", "source", "text")]):
                counts, documents = found[lang, source]
                before, own = len(counts), set()
                for terms in _terms(text):
                    counts.update(terms)
                    own.update(terms)
                documents.update(own)
                held += len(counts) - before
                if held > MOST_COUNTERS:
                    yield from passed_on()
                    held = 0
    yield from passed_on()


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` and ``documents`` of each ``term`` per ``lang`` and ``source``."""
    given = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = given.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        _count_terms, "lang string, source string, term binary, n long, documents long")
    return counted.groupBy("lang", "source", F.col("term").cast("string").alias("term")) \
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(count: str, total: str) -> Column:
    """1 + the smoothed share of ``count`` in ``total`` over ``n_terms`` terms, in whole units."""
    return F.expr(f"1 + ({UNIT} * (CAST({count} AS DECIMAL(20, 0)) + 2)) DIV nullif({total} + 2 * n_terms, 0)")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) DIV ({p} + {q})")


def joint_excess(shares: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """For each pair of rows: the differences over all columns, less what all-zero columns would give.

    ``shares`` (sources x terms) has 0 where a source lacks a term, which then
    counts with the source's share ``absent``. Only the upper triangle is filled.
    """
    held = shares > 0
    order = np.lexsort(held)  # terms of the same sources side by side
    shares, held = shares[:, order], held[:, order]
    filled = np.zeros((held.shape[0] + 1, held.shape[1] + 1), dtype=np.int64)
    filled[1:, 1:] = held.cumsum(0).cumsum(1)
    shares = np.where(held, shares, absent[:, None])
    gap = absent[:, None] - absent[None, :]
    both_absent = gap * gap // (absent[:, None] + absent[None, :])

    def empty(rows: tuple[int, int], columns: tuple[int, int]) -> bool:
        (a, b), (c, d) = rows, columns
        return filled[b, d] - filled[a, d] - filled[b, c] + filled[a, c] == 0

    def parts(span: tuple[int, int], leaf: int) -> list[tuple[int, int]]:
        size = span[1] - span[0]
        if size <= leaf:
            return [span]
        step = max(leaf, -(-size // SPLIT))
        return [(a, min(a + step, span[1])) for a in range(span[0], span[1], step)]

    out = np.zeros((len(shares), len(shares)), dtype=np.int64)
    rows, columns = (0, held.shape[0]), (0, held.shape[1])
    todo = [(rows, rows, columns)]
    while todo:
        first, second, columns = todo.pop()
        if empty(first, columns) and empty(second, columns):
            continue
        if max(first[1] - first[0], second[1] - second[0]) > LEAF_SOURCES or columns[1] - columns[0] > LEAF_TERMS:
            todo += [(a, b, c) for a in parts(first, LEAF_SOURCES) for b in parts(second, LEAF_SOURCES) if a <= b
                     for c in parts(columns, LEAF_TERMS)]
            continue
        p, q = shares[slice(*first), None, slice(*columns)], shares[None, slice(*second), slice(*columns)]
        out[slice(*first), slice(*second)] += ((p - q) ** 2 // (p + q)).sum(-1) \
            - (columns[1] - columns[0]) * both_absent[slice(*first), slice(*second)]
    return np.triu(out, 1)


def _tile_excess(tile: pd.DataFrame) -> pd.DataFrame:
    """``joint_excess`` of one tile: rows without a term name the tile's sources and their absent shares."""
    lang, low, high = tile["lang"].iat[0], tile["low"].iat[0], tile["high"].iat[0]
    sources = tile[tile["term"].isna()].sort_values("place")
    places, entries = sources["place"].to_numpy(), tile[tile["term"].notna()]
    column, terms = pd.factorize(entries["term"])
    shares = np.zeros((len(places), len(terms)), dtype=np.int64)
    shares[np.searchsorted(places, entries["place"]), column] = entries["p"]
    found = joint_excess(shares, sources["p"].to_numpy())
    if low != high:  # pairs inside a band come from the band's own tile
        found[(places[:, None] // BAND) == (places[None, :] // BAND)] = 0
    a, b = np.nonzero(found)
    return pd.DataFrame({"lang": lang, "a": places[a], "b": places[b], "excess": found[a, b]})


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Rank, for every source of a language, the other sources by distance and the terms that mark it out.

    Takes ``lang``, ``source`` and ``text``, where null counts as empty; other
    columns are left out and repeated rows count each time. A term is a run of
    letters A-Z, in either case, and characters beyond ASCII. Terms in fewer
    than ``min_documents`` documents of their language are not kept.

    Rows of part ``pair`` have another source as ``item`` and the difference over
    all kept terms as ``value``, 0 without any. Rows of part ``term`` have the
    ``top`` terms that the source uses more than its language does. Items of
    equal value are ranked in ascending order.
    """
    spark = documents.sparkSession
    work = fresh_path(spark, "source-divergence")
    holders = F.collect_list(F.struct("source", "n"))  # one entry per source
    term_counts(documents).groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"), holders.alias("held")) \
        .where(F.col("documents") >= min_documents).write.parquet(f"{work}/terms")
    kept = spark.read.parquet(f"{work}/terms")
    entries = kept.select("lang", "term", "lang_n", F.explode("held").alias("h")).select("lang", "term", "lang_n", "h.*")

    langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct() \
        .join(langs, "lang", "left").join(totals, ["lang", "source"], "left") \
        .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_terms", "lang_total", "total")]) \
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1) \
        .withColumn("last_place", F.max("place").over(Window.partitionBy("lang"))) \
        .withColumn("absent", _share("0", "total"))
    groups.write.parquet(f"{work}/groups")
    groups = spark.read.parquet(f"{work}/groups")

    priced = entries.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = priced.withColumn("q", _share("lang_n", "lang_total")).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("p", "q").alias("value")) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)

    # A band of sources meets every band, itself included, in each block of terms.
    blocks = F.ceil(F.col("n_terms") / TILE_TERMS).cast("int")
    band = F.floor(F.col("place") / BAND)
    other = F.explode(F.sequence(F.lit(0), F.floor(F.col("last_place") / BAND)))

    def tiles(rows: DataFrame, block: Column, term: Column, p: str) -> DataFrame:
        return rows.select("lang", "place", term.alias("term"), F.col(p).alias("p"), block.alias("block"), band.alias("band"),
                           other.alias("other")).select("lang", "place", "term", "p", "block", F.least("band", "other").alias("low"),
                                                        F.greatest("band", "other").alias("high"))

    numbered = groups.where("n_terms > 0").select("*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    excess = tiles(priced, F.pmod(F.xxhash64("term"), blocks).cast("int"), F.col("term"), "p") \
        .unionByName(tiles(numbered, F.col("block"), F.lit(None).cast("string"), "absent")) \
        .groupBy("lang", "low", "high", "block").applyInPandas(_tile_excess, "lang string, a int, b int, excess long") \
        .groupBy("lang", "a", "b").agg(F.sum("excess").alias("excess"))

    one = groups.select("lang", "source", "place", "n_terms", F.col("absent").alias("p"))
    two = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("item_place"), F.col("absent").alias("q"))
    pairs = one.join(two, "lang").where("place <> item_place").select(
        "*", F.least("place", "item_place").alias("a"), F.greatest("place", "item_place").alias("b")) \
        .join(excess, ["lang", "a", "b"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), "item",
                F.coalesce(F.col("n_terms") * _difference("p", "q") + F.coalesce("excess", F.lit(0)), F.lit(0)).alias("value")) \
        .withColumn("rank", F.row_number().over(best))
    return pairs.unionByName(terms)
