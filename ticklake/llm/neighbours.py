"""Neighbouring rows in one global sort order, without sorting in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ticklake.session import reliable_checkpoint


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content; equal rows share it, and null values are allowed."""
    return F.xxhash64(*columns)


def with_neighbours(rows: DataFrame, order: list[str], carried: list[str]) -> DataFrame:
    """Add ``before`` and ``after``: the ``carried`` columns of the previous and next row by ``order``.

    Rows are range-partitioned by ``order`` and compared within each partition;
    the partitions' end rows, two for each partition, close the gaps between
    them. Give ``order`` enough columns to be unique, so that one frequent value
    can be dealt over several partitions. Nulls come first. The first row has a
    null ``before`` and the last a null ``after``.
    """
    placed = reliable_checkpoint(
        rows.repartitionByRange(*[F.col(c) for c in order]).withColumn("_part", F.spark_partition_id()))
    here, value = Window.partitionBy("_part").orderBy(*order), F.struct(*carried)
    rank = F.struct(*order)
    ends = placed.groupBy("_part").agg(F.min_by(value, rank).alias("first"), F.max_by(value, rank).alias("last"))
    across = Window.orderBy("_part")
    ends = ends.select("_part", F.lag("last").over(across).alias("_last"), F.lead("first").over(across).alias("_first"))
    return (placed.withColumns({"before": F.lag(value).over(here), "after": F.lead(value).over(here)})
            .join(ends, "_part", "left")
            .withColumns({"before": F.coalesce("before", "_last"), "after": F.coalesce("after", "_first")})
            .drop("_part", "_last", "_first"))


def beside(rows: DataFrame, links: DataFrame, values: list[str]) -> DataFrame:
    """Add ``other``: the ``values`` of the row that ``links`` (``key``, ``other_key``) sets beside each row.

    Rows travel twice, once to their own key and once to the other's. Rows that
    repeat a key give their values once.
    """
    copy = Window.partitionBy("key").orderBy(*[c for c in rows.columns if c not in ("key", *values)] or ["key"])
    others = (rows.withColumn("_copy", F.lag(F.lit(1)).over(copy)).where("_copy is null")
              .select(F.col("key").alias("other_key"), F.struct(*values).alias("other")))
    return rows.join(links, "key").join(others, "other_key").drop("other_key")
