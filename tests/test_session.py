"""Shared-folder helpers."""

from __future__ import annotations

from ticklake.session import fresh_path, reliable_checkpoint, shared_dir


def test_fresh_paths_live_below_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a.startswith(base + "/ticklake/x-") and a != b


def test_reliable_checkpoint_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS v")
    cut = reliable_checkpoint(df)
    assert sorted(r.v for r in cut.collect()) == [2 * i for i in range(10)]
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert "Range" not in plan
