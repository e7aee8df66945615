"""Message-topic analytics: DuckDB oracles, a brute-force payload parser and stream checks."""

from __future__ import annotations

import json
import math
import os
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklake.operators import messages as msg
from ticklake.plans import jobs
from ticklake.schemas import MESSAGE_SCHEMA
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.conftest import data_dir, duck_for

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1

SQL_CASES = [
    (jobs.message_meter_stream, msg.HOURLY_THROUGHPUT_SQL),
    (jobs.cumulative_throughput, msg.CUMULATIVE_THROUGHPUT_SQL),
    (jobs.throughput_summary, msg.THROUGHPUT_SUMMARY_SQL),
    (jobs.key_traffic, msg.KEY_TRAFFIC_SQL),
    (jobs.offset_gap_check, msg.OFFSET_GAP_CHECK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_duckdb(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), duck_for(folder), sql, rel=1e-9, abs_tol=1e-9)


def parse_by_rules(value):
    """Status and value of transaction_ts, straight from the payload rules."""
    if value is None:
        return "null_payload", None
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    member = obj.get("transaction_ts")
    if member is None:
        return "missing", 0
    if isinstance(member, bool):
        return "malformed", None
    if isinstance(member, int):
        result = member
    elif isinstance(member, float):
        if not math.isfinite(member):
            return "malformed", None
        result = int(member)
    elif isinstance(member, str) and re.fullmatch(r"-?[0-9]+", member):
        result = int(member)
    else:
        return "malformed", None
    if not LONG_MIN <= result <= LONG_MAX:
        return "malformed", None
    return "ok", result


def _records(folder):
    con = duck_for(folder)
    return con.execute('SELECT topic, "partition", "offset", "timestamp", key, value FROM market_messages').fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transaction_ts_extract_matches_rules(spark, scale):
    folder = data_dir(scale)
    expected = [(t, p, o) + parse_by_rules(v) for t, p, o, _, _, v in _records(folder)]
    assert_rows_equal(rows_of(jobs.transaction_ts_extract(spark, folder)), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transaction_ts_stream_matches_rules(spark, scale):
    folder = data_dir(scale)
    groups = defaultdict(lambda: {"messages": 0, "bytes": 0, "ok": 0, "missing": 0, "malformed": 0,
                                  "null_payload": 0, "last": None})
    for t, p, o, _, _, v in _records(folder):
        g = groups[(t, p)]
        status, value = parse_by_rules(v)
        g["messages"] += 1
        g["bytes"] += len(v) if v is not None else 0
        g[status] += 1
        if status in ("ok", "missing") and (g["last"] is None or o >= g["last"][0]):
            g["last"] = (o, value)
    expected = [(t, p, g["messages"], g["bytes"], g["ok"], g["missing"], g["malformed"], g["null_payload"],
                 g["last"][1] if g["last"] else None) for (t, p), g in groups.items()]
    assert_rows_equal(rows_of(jobs.transaction_ts_stream(spark, folder)), expected)


def _utc_day(ts):
    return ts.date() if ts.tzinfo is None else ts.astimezone(__import__("datetime").timezone.utc).date()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_quality_and_lag(spark, scale):
    folder = data_dir(scale)
    seen = {}
    for t, p, o, ts, _, v in _records(folder):
        seen[(t, p, o)] = (ts, v)
    quality = Counter()
    lags = defaultdict(list)
    for (t, _, _), (ts, v) in seen.items():
        status, value = parse_by_rules(v)
        quality[(t, _utc_day(ts), status)] += 1
        if status == "ok":
            micros = round(ts.timestamp() * 1e6)
            lags[(t, _utc_day(ts))].append(micros / 1000.0 - value)
    assert_rows_equal(rows_of(jobs.payload_quality_daily(spark, folder)),
                      [k + (n,) for k, n in quality.items()])
    expected = []
    for k, xs in lags.items():
        a = np.array(sorted(xs))
        expected.append(k + (len(a), float(np.quantile(a, 0.5)), float(np.quantile(a, 0.99)), float(a.max()),
                             int((a > 3_600_000).sum()), int((a < 0).sum())))
    assert_rows_equal(rows_of(jobs.message_lag_stats(spark, folder)), expected, rel=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hot_keys_bounds(spark, scale):
    folder = data_dir(scale)
    counts = Counter(bytes(k) for _, _, _, _, k, _ in _records(folder) if k is not None)
    n = sum(counts.values())
    got = {bytes(r.key): r.est_messages for r in jobs.hot_keys_approx(spark, folder).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert counts[key] >= (0.01 - 0.002) * n
        assert abs(est - counts[key]) <= 0.002 * n


def test_heavy_hitters_with_tight_summary(spark):
    # Made-up keys: one dominant, a few medium, a long tail of singletons.
    rows = [(b"hot",)] * 3000 + [(b"m%d" % i,) for i in range(5) for _ in range(400)] + \
           [(b"t%d" % i,) for i in range(5000)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "key binary").repartition(7)
    got = {bytes(r.key): r.est_messages for r in msg.hot_keys_approx(df, phi=0.05, eps=0.01).collect()}
    n = 3000 + 2000 + 5000
    # "hot" is above phi*n and must appear; the medium keys sit exactly at
    # (phi - eps)*n and may appear; singletons are far below and must not.
    assert b"hot" in got
    assert set(got) <= {b"hot", b"m0", b"m1", b"m2", b"m3", b"m4"}
    assert all(abs(got[k] - (3000 if k == b"hot" else 400)) <= 0.01 * n for k in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_distinct_keys_within_bounds(spark, scale):
    folder = data_dir(scale)
    con = duck_for(folder)
    exact = {(t, w.replace(tzinfo=None) if w.tzinfo is None else w.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)): n
             for t, w, n in con.execute(
                 'SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp"), count(DISTINCT key) '
                 'FROM market_messages GROUP BY 1, 2').fetchall()}
    got = {(r.topic, r.window_start): r.approx_keys for r in jobs.hourly_distinct_keys_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedup_stream_keeps_one_copy(spark, scale):
    folder = data_dir(scale)
    con = duck_for(folder)
    expected = con.execute(msg.DEDUP_RECORDS_SQL).fetchall()
    out = jobs.message_dedup_stream(spark, folder)
    assert_rows_equal(rows_of(out), expected)


def test_edge_payloads(spark):
    # Made-up payloads covering each parse status, all in one partition.
    payloads = [b'{"transaction_ts":200}', b'{"transaction_ts":100}', None, b'{"transaction_ts":', b'{"k":1}']
    rows = [("t", 0, i, None, None, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("timestamp", F.current_timestamp())
    got = [(r.status, r.transaction_ts) for r in msg.transaction_ts_extract(df).orderBy("offset").collect()]
    assert got == [("ok", 200), ("ok", 100), ("null_payload", None), ("malformed", None), ("missing", 0)]
    summary = msg.partition_parse_summary(df).collect()[0]
    assert (summary.messages, summary.bytes, summary.last_transaction_ts) == (5, 69, 0)
    s = msg.throughput_summary(df, elapsed_seconds=2.0).collect()[0]
    assert s.avg_size == pytest.approx(13.8) and s.msgs_per_s == 2.5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_totals_match_duckdb(spark, scale):
    folder = data_dir(scale)
    assert_matches_sql(jobs.message_stream_totals(spark, folder), duck_for(folder), msg.STREAM_TOTALS_SQL)


def test_cumulative_throughput_other_interval(spark):
    folder = data_dir("sf0.01")
    m = spark.read.parquet(f"{folder}/market_messages.parquet")
    fine = msg.cumulative_throughput(m, interval="15 minutes", seconds=900.0)
    hourly = msg.cumulative_throughput(m)
    total = {r.topic: (r.m, r.b) for r in m.groupBy("topic").agg(F.count("*").alias("m"),
                                                                  F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("b")).collect()}
    for df in (fine, hourly):
        last = df.groupBy("topic").agg(F.max_by("cum_messages", "window_start").alias("m"),
                                       F.max_by("cum_mib", "window_start").alias("mib")).collect()
        for r in last:
            assert r.m == total[r.topic][0] and r.mib == pytest.approx(total[r.topic][1] / 1048576.0)
    assert fine.count() > hourly.count()
