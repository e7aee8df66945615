"""Bounded-memory sketches: distinct counts and heavy hitters.

Both are mergeable: every scan task summarises its rows into a small state,
and only those states cross the shuffle. That keeps a hot key from turning
into a hot task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from ticklake.session import reliable_checkpoint


def distinct_count_estimate(df: DataFrame, by: Sequence[str], column: str,
                            lg_k: int = 16, alias: str = "approx_distinct") -> DataFrame:
    """Approximate distinct non-null values of ``column`` per group, exact for small groups.

    One pass builds a mergeable theta sketch per group. It keeps at most
    about 2^lg_k hashes: groups with fewer distinct values are counted
    exactly, larger ones with a relative error of about 1/sqrt(2^lg_k).
    """
    sketched = F.col(column)
    if not isinstance(df.schema[column].dataType, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        # The sketch takes integers, strings and bytes; other values enter as a 64-bit hash.
        sketched = F.when(sketched.isNotNull(), F.xxhash64(sketched))
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(sketched, lg_k))
    return df.groupBy(*by).agg(F.coalesce(estimate, F.lit(0)).cast("long").alias(alias))


def heavy_hitters(df: DataFrame, key: str, phi: float = 0.01, eps: float = 0.002,
                  alias: str = "est_messages") -> DataFrame:
    """Keys holding at least a ``phi`` share of non-null keys, one bounded pass.

    Each task keeps a Misra-Gries summary of ceil(1/eps) counters, updated one
    Arrow batch at a time, and emits it. Summed summaries under-count a key by
    at most eps*N, so reporting keys whose estimate reaches (phi - eps)*N
    returns every key at or above phi*N and none below (phi - eps)*N. The
    shuffle carries at most ceil(1/eps) rows per task, and one more with the
    task's number of keys. The summed summaries are checkpointed, as both the
    total and the result come from them.
    """
    k = math.ceil(1.0 / eps)
    key_type = df.schema[key].dataType
    schema = T.StructType([T.StructField("_key", key_type), T.StructField("_c", T.LongType())])

    # The task function and its helper are nested so that they are shipped to
    # the Python workers by value: executors need pandas, not this package.
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def reduce_to_k(counts: pd.Series) -> pd.Series:
            """Misra-Gries reduction of exact counts to at most k counters."""
            if len(counts) <= k:
                return counts
            ordered = counts.sort_values(ascending=False)
            kept = ordered.iloc[:k] - ordered.iloc[k]
            return kept[kept > 0]

        state, seen = pd.Series(dtype="int64"), 0
        for batch in batches:
            seen += len(batch)
            merged = state.add(batch["_key"].value_counts(), fill_value=0).astype("int64")
            state = reduce_to_k(merged)
        if len(state):
            yield pd.DataFrame({"_key": list(state.index), "_c": state.values.astype("int64")})
        yield pd.DataFrame({"_key": [None], "_c": [seen]})

    rows = df.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull())
    summaries = rows.mapInPandas(summarise, schema)
    summed = reliable_checkpoint(summaries.groupBy("_key").agg(F.sum("_c").alias("_est")))
    total = summed.where(F.col("_key").isNull()).select(F.max("_est")).scalar()
    return summed.where(F.col("_key").isNotNull() & (F.col("_est") >= F.lit(phi - eps) * total)) \
        .select(F.col("_key").alias(key), F.col("_est").cast("long").alias(alias))
