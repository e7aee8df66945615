"""Bulk loads of trade CSV files into a trade table.

A load request names a file, its column order, separator and header flag,
and a run of days; every parsed line is stored once per day, stamped with
that day. The plan:

1. Parse: every used line is typed and checked once and written to the shared
   folder, parted by the request's first day. Counting lines and bad lines there
   gives one summary row per request, which fixes which requests pass.
2. Load: one Spark job writes all loads of a calendar day, so the number of jobs
   does not grow with the requests. It commits to a folder of its own inside the
   day's partition, so runs cannot disturb each other and a job that dies adds
   nothing. Its loads are then tried one by one, so that a load that cannot be
   written does not stop the others. A failing request adds nothing either.
3. Report: one outcome row per request and day with a label of the form
   ``prefix_concurrency_date_8hex``, ok, rows, bytes and that load's seconds.

No file content passes through the driver: executors read lines and write
Parquet; the driver only sees the days.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, Observation, Row, SparkSession, functions as F

from ticklake.operators import csv_ingest
from ticklake.schemas import TRADE_COLUMNS
from ticklake.session import fresh_path, reliable_checkpoint
from ticklake.sources.csv_files import file_bytes, read_trade_csv


def append_trades(df: DataFrame, target: str) -> None:
    """Append trade rows to a Parquet folder (path) or a catalog table (name).

    Paths are written partitioned by ``event_date``. An existing table is
    appended to in its own column order (session-catalog and Iceberg tables
    alike); a table that does not exist yet is created partitioned by
    ``event_date`` in the session's warehouse. Rows are gathered by day first,
    so that tasks do not each write a small file for every day; adaptive
    execution splits large days.
    """
    rows = df.select(*TRADE_COLUMNS).hint("rebalance", "event_date")
    if "/" in target:
        rows.write.mode("append").partitionBy("event_date").parquet(target)
    elif df.sparkSession.catalog.tableExists(target):
        rows.select(*df.sparkSession.table(target).columns).write.insertInto(target)
    else:
        rows.write.mode("append").partitionBy("event_date").saveAsTable(target)


def stamp_date(df: DataFrame, day) -> DataFrame:
    """Stamp every row with the load day ``day`` and an ``etl_time`` of its noon (UTC)."""
    day_col = F.lit(day).cast("date")
    return df.withColumn("event_date", day_col).withColumn("etl_time", csv_ingest.noon_utc(day_col))


def replay_days(df: DataFrame, start, days: int = 100) -> DataFrame:
    """Every row once per day for ``days`` consecutive days from ``start``.

    Ids and timestamps stay as they are, so they can disagree with the day.
    The days come from ``sequence``, so no join is involved.
    """
    first = F.lit(start).cast("date")
    dates = F.sequence(first, F.date_add(first, F.lit(days - 1))) if days >= 1 else F.array().cast("array<date>")
    out = df.select("*", F.explode(dates).alias("event_date"))
    return out.withColumn("etl_time", csv_ingest.noon_utc(F.col("event_date")))


LOAD_RUN_SCHEMA = "label string, ok boolean, rows bigint, bytes bigint, seconds double, error string"


def load_trades(df: DataFrame, target: str, label: str, file_bytes: int | None = None) -> DataFrame:
    """Run one labelled load of trade rows and return its outcome row.

    When ``df`` carries a ``reason`` column (from a CSV reader), a single bad
    row fails the load before anything is written. The written row count is
    observed during the write itself. The outcome has the label, ok, rows,
    bytes, seconds and the error text of a failure.
    """
    spark = df.sparkSession
    started = time.perf_counter()
    if "reason" in df.columns:
        bad = df.where(F.col("reason").isNotNull()).limit(1).count()
        if bad:
            row = (label, False, 0, 0, time.perf_counter() - started, "bad rows in input")
            return spark.createDataFrame([row], LOAD_RUN_SCHEMA)
    seen = Observation(f"load_{uuid.uuid4().hex[:8]}")
    try:
        append_trades(df.observe(seen, F.count(F.lit(1)).alias("rows")), target)
        row = (label, True, int(seen.get["rows"]), int(file_bytes or 0), time.perf_counter() - started, None)
    except Exception as exc:
        row = (label, False, 0, 0, time.perf_counter() - started, str(exc))
    return spark.createDataFrame([row], LOAD_RUN_SCHEMA)


def load_csv_files(spark: SparkSession, path: str, columns, target: str, start, days: int = 1,
                   sep: str = ",", header: bool = True, label: str | None = None) -> DataFrame:
    """Read CSV files, replay them over ``days`` days from ``start`` and load them as one labelled load.

    Any bad line fails the whole load before anything is written. The
    outcome's bytes are the files' total size, once per day loaded.
    """
    rows = read_trade_csv(spark, path, columns, sep=sep, header=header)
    size = file_bytes(spark, path).agg(F.sum("length")).collect()[0][0] or 0
    replayed = replay_days(rows.drop("source_file"), start, days)
    return load_trades(replayed, target, label or f"load_{uuid.uuid4().hex[:8]}", file_bytes=size * days)


def validated_requests(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """The per-request validation summary, checkpointed (reliably) to the shared folder."""
    return reliable_checkpoint(csv_ingest.request_summary(lines, requests))


OUTCOME_SCHEMA = ("label string, request_id long, event_date date, concurrency int, ok boolean, rows long, bytes long, "
                  "seconds double, error string")
OUTCOME_COLUMNS = [column.split()[0] for column in OUTCOME_SCHEMA.split(", ")]


def load_csv_requests(lines: DataFrame, requests: DataFrame, target: str, run_token: str | None = None) -> DataFrame:
    """Load every request into ``target`` and return one outcome row per request and day.

    A Parquet folder takes all loads of a day in one job, and as many days at
    once as the highest ``concurrency`` asks for. A catalog table takes one
    load at a time. A load that raises an error is reported with its text and
    does not stop the others. Files in a folder also hold ``request_id``,
    ``piece`` (a run of the request's parsed lines) and ``written_ns``, the
    writing task's clock at each row: a load's seconds are the time that tasks
    spent on its rows and on its outcome.
    """
    spark = lines.sparkSession
    work, token = fresh_path(spark, "csv-load"), run_token or uuid.uuid4().hex
    csv_ingest.parse_lines(csv_ingest.request_lines(lines, requests)) \
        .select("start_date", "request_id", "reason", *csv_ingest.CSV_FIELD_TYPES) \
        .hint("rebalance", "start_date").sortWithinPartitions("start_date", "request_id") \
        .withColumn("piece", F.spark_partition_id()) \
        .write.partitionBy("start_date").parquet(f"{work}/parsed")
    parsed = spark.read.schema(f"{csv_ingest.PARSED_SCHEMA}, piece int, start_date date").parquet(f"{work}/parsed")
    csv_ingest.summarise(lines, requests, parsed).write.parquet(f"{work}/requests")
    summary = spark.read.parquet(f"{work}/requests")
    loads = summary.select("*", F.explode(csv_ingest.request_days()).alias("event_date"))
    passing = loads.where((F.col("bad_lines") == 0) & (F.col("lines") > 0))
    if "/" in target:
        days = passing.groupBy("event_date").agg(F.max("days").alias("days"), F.max("concurrency").alias("at_once")).collect()
        folder = f"load={uuid.uuid4().hex}"
        with ThreadPoolExecutor(max([1, *[day.at_once for day in days]])) as loaders:
            alone = list(loaders.map(lambda day: _load_day(parsed, passing, day, f"{target}/event_date={day.event_date}", folder), days))
        paths = [f"{target}/event_date={day.event_date}/{folder}" for day, found in zip(days, alone) if found is None]
        alone = [load for found in alone for load in found or ()]
    else:
        paths, alone = [], [_load_alone(parsed, load, target) for load in passing.orderBy("request_id", "event_date").toLocalIterator()]
    times = spark.createDataFrame(alone, "request_id long, event_date date, spent double, error string")
    if paths:
        written = spark.read.schema("request_id long, piece int, written_ns long, event_date date").option("basePath", target).parquet(*paths)
        by_task = written.groupBy("request_id", "event_date", "piece", F.col("_metadata.file_path")).agg(
            ((F.max("written_ns") - F.min("written_ns")) / 1e9).alias("spent"))
        times = times.unionByName(by_task.groupBy("request_id", "event_date").agg(F.sum("spent").alias("spent")), allowMissingColumns=True)

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([_outcome(load, token) for load in batch.itertuples()], columns=OUTCOME_COLUMNS)

    return reliable_checkpoint(loads.join(times, ["request_id", "event_date"], "left").mapInPandas(report, OUTCOME_SCHEMA))


def _load_day(parsed: DataFrame, passing: DataFrame, day: Row, partition: str, folder: str) -> list[tuple] | None:
    """Write all loads of one day to ``folder`` in the day's partition; if that fails, one by one, and return what came of each."""
    spark, started = parsed.sparkSession, time.perf_counter()
    loads = passing.where(F.col("event_date") == F.lit(day.event_date))
    near = F.col("start_date").between(F.lit(day.event_date - timedelta(days=day.days - 1)), F.lit(day.event_date))
    clock = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    rows = stamp_date(parsed.where(near).join(loads.select("request_id"), "request_id"), day.event_date)
    stored = rows.select(*[c for c in TRADE_COLUMNS if c != "event_date"], "request_id", "piece", clock.alias("written_ns"))
    try:
        stored.write.parquet(f"{partition}/{folder}")
        return None
    except Exception as exc:
        error = str(exc)
    try:  # leave nothing of the failed job behind
        spark.createDataFrame([], stored.schema).write.mode("overwrite").parquet(f"{partition}/{folder}")
    except Exception:
        spent = time.perf_counter() - started
        return [(load.request_id, day.event_date, spent, error) for load in loads.select("request_id").toLocalIterator()]
    return [_load_alone(parsed, load, partition, folder) for load in loads.toLocalIterator()]


def _load_alone(parsed: DataFrame, load: Row, target: str, folder: str | None = None) -> tuple:
    """Write one load, to a folder of its own in a day's partition or to a catalog table; return its seconds and error."""
    started, error = time.perf_counter(), None
    rows = parsed.where((F.col("start_date") == F.lit(load.start_date)) & (F.col("request_id") == F.lit(load.request_id)))
    stamped = stamp_date(rows, load.event_date).select(*TRADE_COLUMNS)
    try:
        if folder:
            stamped.drop("event_date").write.parquet(f"{target}/{folder}-{load.request_id}")
        else:
            append_trades(stamped, target)
    except Exception as exc:
        error = str(exc)
    return load.request_id, load.event_date, time.perf_counter() - started, error


def _outcome(load, token: str) -> tuple:
    """The outcome row of one load.

    The 8 hex digits of the label are a hash of the run's token, the request
    and the day, so a rerun gets new labels.
    """
    started = time.perf_counter()
    digits = hashlib.sha256(f"{token}|{load.request_id}|{load.event_date}".encode()).hexdigest()[:8]
    label = f"{load.label_prefix}_{load.concurrency}_{load.event_date}_{digits}"
    error = f"{load.bad_lines} bad lines" if load.bad_lines else load.error
    ok, spent = error is None, 0.0 if pd.isna(load.spent) else load.spent
    return (label, load.request_id, load.event_date, load.concurrency, ok, load.lines if ok else 0,
            load.file_bytes if ok else 0, spent + time.perf_counter() - started, error)


def write_bad_lines(lines: DataFrame, requests: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Write the quarantined lines to their own table and return per-request bad-line counts.

    By default the target must not exist yet; pass ``mode="overwrite"`` to replace it.
    """
    bad = csv_ingest.bad_lines(lines, requests)
    bad.write.mode(mode).parquet(target)
    stored = lines.sparkSession.read.parquet(target)
    return requests.select("request_id").join(
        stored.groupBy("request_id").agg(F.count(F.lit(1)).alias("bad_lines")), "request_id", "left") \
        .select("request_id", F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"))


def reload_request_days(spark: SparkSession, lines: DataFrame, requests: DataFrame,
                        request_id: int, table: str) -> bool:
    """Rerun one request so its rows replace what ``table`` holds for its days.

    ``table`` is a catalog table partitioned by ``event_date``. Only the
    request's day partitions change: rows are written with dynamic partition
    overwrite, and a requested day that receives no row (a file without data
    lines) has its partition dropped. Rerunning gives the same table. A
    failing request leaves the table untouched; the return value says whether
    the request passed.
    """
    one = requests.where(F.col("request_id") == F.lit(request_id))
    summary = validated_requests(lines, one).collect()
    if len(summary) != 1 or summary[0]["bad_lines"] != 0:
        return False
    parsed = csv_ingest.parse_lines(csv_ingest.request_lines(lines, one))
    rows = csv_ingest.stamped_rows(parsed)
    order = spark.table(table).columns
    if summary[0]["lines"] > 0:
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = spark.conf.get(key)
        spark.conf.set(key, "dynamic")
        try:
            rows.select(*order).write.insertInto(table, overwrite=True)
        finally:
            spark.conf.set(key, previous)
    else:
        for day in one.select(F.explode(csv_ingest.request_days()).alias("d")).collect():
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (event_date = DATE'{day['d']}')")
    return True
