"""The twelve trade queries against DuckDB, on a regular and an odd table set."""

from __future__ import annotations

import pytest
from ticklake.plans import jobs
from tests.conftest import duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_ids_estimate_bounds(spark, scale):
    from tests.conftest import data_dir
    folder = data_dir(scale)
    exact = dict(duck_for(folder).execute(
        "SELECT symbol, count(DISTINCT id) FROM futures_trades GROUP BY symbol").fetchall())
    got = {r.symbol: r.approx_distinct_trades for r in jobs.distinct_trade_ids(spark, folder).collect()}
    expected_keys = sorted(exact, key=lambda s: (s is not None, s or ""))[:200]
    assert sorted(got, key=lambda s: (s is not None, s or "")) == expected_keys
    for symbol, n in got.items():
        if exact[symbol] < 100:
            assert n == exact[symbol]
        assert abs(n - exact[symbol]) <= 0.02 * exact[symbol]


def test_distinct_estimate_large_group(spark):
    # Made-up groups for the test: three large ones and one of 50 values.
    from ticklake.operators.sketches import distinct_count_estimate
    from pyspark.sql import functions as F
    df = spark.range(0, 300_000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7).alias("v")) \
        .union(spark.range(0, 50).select(F.lit(9).cast("long").alias("g"), F.col("id").alias("v")))
    got = {r.g: r.approx_distinct for r in distinct_count_estimate(df, ["g"], "v").collect()}
    assert got[9] == 50
    assert all(abs(got[g] - 100_000) <= 2_000 for g in range(3))
