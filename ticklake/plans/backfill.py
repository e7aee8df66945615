"""Backfill of a trade table with synthetic trades, reproducible value by value.

A plan names days, ids, symbols with their shares, and price bands. Every value
comes from a hash of the plan's seed, the day, the column and the trade's id.
So it does not depend on batches, partitions or retries, and any part of a
backfill can be made again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ticklake.functions.timecols import NS_PER_DAY
from ticklake.operators.csv_ingest import noon_utc, request_days
from ticklake.schemas import TRADE_COLUMNS, TRADE_SCHEMA

#: The most rows that one task makes and writes.
TASK_ROWS = 1_000_000


def uniform(column: str) -> Column:
    """A number in [0, 1) from the first 52 bits of the MD5 of ``seed|event_date|column|id``; ``_key`` is the text's start."""
    digits = F.substring(F.md5(F.concat("_key", F.lit(f"{column}|"), F.col("id").cast("string"))), 1, 13)
    return F.conv(digits, 16, 10).cast("double") / F.lit(2.0**52)


def _place(draw: Column, upto: str) -> Column:
    """The place, from 0, of the first upper bound above ``draw``."""
    return F.size(F.filter(upto, lambda bound: bound <= draw))


def planned_batches(plans: DataFrame) -> DataFrame:
    """One row per batch: its plan, day, number, first id, rows, and the day's rows up to its end.

    ``first_task`` numbers the tasks that write the batches: each has one, or
    several if the batch has more than ``TASK_ROWS`` rows (``batch_tasks``).
    """
    most = F.least("batch_rows", "rows_per_day")
    sized = plans.where("days >= 1 and rows_per_day >= 1").select(
        "*", F.ceil(F.col("rows_per_day") / F.col("batch_rows")).alias("_batches"), F.ceil(most / F.lit(TASK_ROWS)).alias("batch_tasks"))
    tasks = F.col("days") * F.col("_batches") * F.col("batch_tasks")
    before = F.sum(tasks).over(Window.orderBy(*plans.columns).rowsBetween(Window.unboundedPreceding, -1))
    days = sized.select("*", F.coalesce(before, F.lit(0)).alias("_before"), F.posexplode(request_days()).alias("_day", "event_date"))
    batches = days.select("*", F.explode(F.sequence(F.lit(0), F.col("_batches").cast("int") - 1)).alias("batch_no"))
    done = F.col("batch_no") * F.col("batch_rows")
    return batches.withColumn("rows", F.least("batch_rows", F.col("rows_per_day") - done)).withColumns({
        "day_rows": done + F.col("rows"), "first_id": F.col("first_id") + done,
        "first_task": F.col("_before") + (F.col("_day") * F.col("_batches") + F.col("batch_no")) * F.col("batch_tasks")})


def batch_trades(batches: DataFrame) -> DataFrame:
    """The trades of planned batches, each row with its batch's ``first_task`` and the time at which its task began."""
    count = batches.agg(F.max(F.col("first_task") + F.col("batch_tasks"))).head()[0] or 1
    parts = batches.select("*", F.posexplode(F.sequence(F.lit(0), F.col("rows") - 1, F.lit(TASK_ROWS))).alias("_part", "_done")) \
        .repartitionById(count, (F.col("first_task") + F.col("_part")).cast("int"))
    clock = F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("long")
    last = F.col("first_id") + F.least(F.col("_done") + F.lit(TASK_ROWS), F.col("rows")) - 1
    key = F.concat(F.col("seed").cast("string"), F.lit("|"), F.col("event_date").cast("string"), F.lit("|"))
    # The draws that are compared with bounds come out of a one-element explode. Otherwise they would be moved into the
    # comparison and drawn anew for every bound.
    made = parts.withColumns({"began_at": F.timestamp_millis(clock), "_key": key}) \
        .select("*", F.explode(F.sequence(F.col("first_id") + F.col("_done"), last)).alias("id")) \
        .select("*", F.explode(F.array(F.struct(uniform("band").alias("band"), uniform("symbol").alias("symbol")))).alias("_draw"))

    def moment(column: str) -> Column:
        midnight = F.unix_date("event_date").cast("long") * F.lit(NS_PER_DAY)
        return (midnight + (F.lit(float(NS_PER_DAY)) * uniform(column)).cast("long")).alias(column)

    band = _place(F.col("_draw.band"), "price_upto")
    low, high = F.get("price_low", band), F.get("price_high", band)
    return made.select(
        F.col("plan_id").cast("long").alias("plan_id"), F.get("symbols", _place(F.col("_draw.symbol"), "symbol_upto")).alias("symbol"),
        "id", "exchange", moment("exchange_ts_ns"), moment("local_ts_ns"), (low + uniform("price") * (high - low)).alias("price"),
        (F.lit(10.0) * uniform("quantity")).alias("quantity"),
        F.when(uniform("side") < 0.5, F.lit("buy")).otherwise(F.lit("sell")).alias("side"),
        "event_date", noon_utc(F.col("event_date")).alias("etl_time"), "first_task", "began_at")


def backfill_trades(plans: DataFrame, target: str) -> DataFrame:
    """Write the trades of all plans to ``target``, in batches, and return one progress row per batch.

    Each day of a plan is written in batches of at most ``batch_rows`` rows,
    with ids running on from batch to batch, to a folder partitioned by
    ``event_date``. One Spark job writes all batches, each in tasks and files
    of its own. Plans that overlap each write all their rows. ``day_rows`` is
    the day's running total. A batch's seconds last from the start of its first
    task to the end of its last file.
    """
    batches, run = planned_batches(plans), uuid.uuid4().hex
    batch_trades(batches).withColumn("run", F.lit(run)).write.mode("append").partitionBy("event_date").parquet(target)
    ended = F.unix_micros(F.max("_metadata.file_modification_time"))
    written = plans.sparkSession.read.schema("first_task long, began_at timestamp, run string, event_date date").parquet(target) \
        .where(F.col("run") == F.lit(run)).groupBy("first_task").agg(
            F.min("began_at").alias("started_at"), ((ended - F.unix_micros(F.min("began_at"))) / 1e6).alias("seconds"))
    return batches.join(written, "first_task").orderBy("first_task").select(
        "plan_id", "event_date", "batch_no", "first_id", "rows", "day_rows", "started_at", "seconds")


def backfilled_trades(spark: SparkSession, target: str) -> DataFrame:
    """The trades that ``backfill_trades`` wrote, with their plan."""
    schema = StructType([StructField("plan_id", LongType()), *TRADE_SCHEMA])
    return spark.read.schema(schema).parquet(target).select("plan_id", *TRADE_COLUMNS)


def _draw_sql(column: str) -> str:
    return f"(('0x' || md5(concat_ws('|', seed, event_date, '{column}', id))[:13])::BIGINT / 4503599627370496.0)"


def _moment_sql(column: str) -> str:
    return f"epoch_ns(event_date::TIMESTAMP) + trunc(8.64e13 * {_draw_sql(column)})::BIGINT AS {column}"


GENERATED_TRADES_SQL = f"""
WITH p AS (SELECT *, CAST(unnest(generate_series(start_date, start_date + days - 1, INTERVAL 1 DAY)) AS DATE) AS event_date
           FROM backfill_plans WHERE days >= 1),
     i AS (SELECT *, unnest(range(first_id, first_id + rows_per_day)) AS id FROM p),
     b AS (SELECT *, len(list_filter(price_upto, lambda x: x <= {_draw_sql("band")})) + 1 AS band,
                  len(list_filter(symbol_upto, lambda x: x <= {_draw_sql("symbol")})) + 1 AS place FROM i)
SELECT plan_id, symbols[place] AS symbol, id, exchange, {_moment_sql("exchange_ts_ns")}, {_moment_sql("local_ts_ns")},
       price_low[band] + {_draw_sql("price")} * (price_high[band] - price_low[band]) AS price,
       10 * {_draw_sql("quantity")} AS quantity, CASE WHEN {_draw_sql("side")} < 0.5 THEN 'buy' ELSE 'sell' END AS side,
       event_date, event_date::TIMESTAMP + INTERVAL 12 HOUR AS etl_time
FROM b
"""
