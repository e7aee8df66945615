"""Reading trade CSV files, stamping and replaying days, and labelled loads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from ticklake.plans import ingest
from ticklake.sources.csv_files import read_trade_csv

COLS = "exchange,symbol,exchange_ts_ns,local_ts_ns,id,side,price,quantity"


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_reader_binds_by_position_and_flags_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up files: the header names are in the wrong order on purpose.
    _write(folder, "a.csv", "symbol,exchange,x,y,z,w,v,u\r\nex,AAA,10,11,1,buy,1.5,2\r\nex,BBB,12,13,2, sell, 3 ,\r\n")
    _write(folder, "b.csv", "symbol,exchange,x,y,z,w,v,u\nex,CCC,1,2,3,buy,N/A,8\nex,DDD,1,2,3,buy\n\nex,EEE,1,2,3,buy,1,2,extra\n")
    _write(folder, "c.csv", "header,only\n")
    rows = read_trade_csv(spark, folder, COLS, sep=",", header=True).collect()
    got = Counter((r.symbol, r.reason, r.side, r.price, r.quantity) for r in rows)
    assert got == Counter({("AAA", None, "buy", 1.5, 2.0): 1, ("BBB", None, " sell", 3.0, None): 1,
                           ("CCC", "bad_number", "buy", None, 8.0): 1, (None, "field_count", None, None, None): 2})


def test_other_separator_and_no_header(spark):
    # Made-up files for the test.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "t.csv", "ex\tAAA\t1\t2\t3\tbuy\t4\t5\n")
    _write(folder, "s.csv", "ex;BBB;1;;3;sell;6;7\n")
    tab = read_trade_csv(spark, f"{folder}/t.csv", COLS.split(","), sep="\t", header=False).collect()
    semi = read_trade_csv(spark, f"{folder}/s.csv", " exchange , symbol,exchange_ts_ns,local_ts_ns,id,side,price,quantity",
                          sep=";", header=False).collect()
    assert [(r.symbol, r.price, r.reason) for r in tab] == [("AAA", 4.0, None)]
    assert [(r.symbol, r.local_ts_ns, r.reason) for r in semi] == [("BBB", None, None)]


def test_replay_and_load_outcomes(spark):
    # Made-up files for the test; "bad" holds a deliberately invalid price.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "a.csv", COLS + "\nex,AAA,10,11,1,buy,1.5,2\nex,BBB,12,13,2,sell,3,4\n")
    _write(folder, "bad", COLS + "\nex,AAA,10,11,1,buy,x,2\n")
    rows = read_trade_csv(spark, f"{folder}/a.csv", COLS)
    replayed = ingest.replay_days(rows.drop("source_file", "reason"), dt.date(2025, 1, 30), days=3)
    assert replayed.count() == 6
    assert sorted({str(r.event_date) for r in replayed.collect()}) == ["2025-01-30", "2025-01-31", "2025-02-01"]
    stamped = ingest.stamp_date(rows, dt.date(2025, 3, 1)).select("event_date", "etl_time").distinct().collect()
    assert [(str(r.event_date), r.etl_time) for r in stamped] == [("2025-03-01", dt.datetime(2025, 3, 1, 12))]
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    ok = ingest.load_trades(ingest.stamp_date(rows, dt.date(2025, 3, 1)), target, "lbl_1", file_bytes=77).collect()[0]
    assert (ok.label, ok.ok, ok.rows, ok.bytes, ok.error) == ("lbl_1", True, 2, 77, None)
    bad_rows = ingest.stamp_date(read_trade_csv(spark, f"{folder}/bad", COLS), dt.date(2025, 3, 2))
    bad = ingest.load_trades(bad_rows, target, "lbl_2").collect()[0]
    assert (bad.ok, bad.rows) == (False, 0)
    assert spark.read.parquet(target).count() == 2


def test_load_csv_files_reports_size_and_rows(spark):
    # Made-up file for the test.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    text = COLS + "\nex,AAA,10,11,1,buy,1.5,2\nex,BBB,12,13,2,sell,3,4\n"
    _write(folder, "a.csv", text)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    out = ingest.load_csv_files(spark, folder, COLS, target, dt.date(2025, 1, 1), days=3, label="x").collect()[0]
    assert (out.ok, out.rows, out.bytes) == (True, 6, 3 * len(text.encode()))
    assert spark.read.parquet(target).select("event_date").distinct().count() == 3


def test_append_to_a_catalog_table(spark):
    import uuid
    name = "appended_" + uuid.uuid4().hex[:8]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up file for the test.
    _write(folder, "a.csv", COLS + "\nex,AAA,10,11,1,buy,1.5,2\n")
    rows = ingest.stamp_date(read_trade_csv(spark, folder, COLS), dt.date(2025, 1, 1))
    spark.sql(f"CREATE TABLE {name} (symbol string, id bigint, exchange string, exchange_ts_ns bigint, "
              f"local_ts_ns bigint, price double, quantity double, side string, etl_time timestamp, "
              f"event_date date) USING parquet PARTITIONED BY (event_date) "
              f"LOCATION '{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/t'")
    ingest.append_trades(rows, name)
    ingest.append_trades(rows, name)
    assert spark.table(name).count() == 2
    assert spark.table(name).where("symbol = 'AAA' AND price = 1.5 AND event_date = DATE'2025-01-01'").count() == 2
