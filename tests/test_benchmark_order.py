"""Hand-computed results of three benchmark queries, rows in their order."""

from __future__ import annotations

import datetime as dt
from ticklake.schemas import TRADE_SCHEMA

D1, D2, D4 = (dt.date(2025, 11, k) for k in (1, 2, 4))


def _trades(spark):
    # Invented trades: symbol, price, quantity, side, day.
    rows = [("A", 10.0, 1.0, "buy", D1), ("A", 20.0, 3.0, "sell", D1), ("A", 30.0, 2.0, "buy", D2),
            ("A", 40.0, 2.0, "sell", D4), ("B", 5.0, 4.0, "buy", D2), ("B", 7.0, 2.0, "sell", D2)]
    values = [{"symbol": s, "id": k, "exchange": "x", "exchange_ts_ns": 0, "local_ts_ns": 0, "price": p, "quantity": q,
               "side": side, "event_date": day, "etl_time": dt.datetime(2025, 11, 1, 12)} for k, (s, p, q, side, day) in enumerate(rows)]
    return spark.createDataFrame([tuple(v[f.name] for f in TRADE_SCHEMA) for v in values], TRADE_SCHEMA)


def test_idle_time_between_sessions_does_not_count(spark):
    from ticklake.operators import runlog
    day = dt.datetime(2025, 11, 3)
    rows = [(s, "t", 1, "q", 1, 10.0, "5", day + dt.timedelta(days=s)) for s in (1, 2)]
    runs = spark.createDataFrame(rows, "run_id long, table_name string, query_id int, name string, repeat int, seconds double, result_rows string, started_at timestamp")
    found = runlog.workload_summary(runs).head()
    assert (found["wall_s"], found["queries_per_s"]) == (20.0, 0.1)
