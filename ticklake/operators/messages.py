"""Message-topic analytics: traffic meters, payload parsing, lag and skew.

Inputs have the columns of Spark's Kafka source (topic, partition, offset,
timestamp, key, value), so every function here works on a live topic, on a
file replay of one, or on a table. Functions marked "stream-safe" contain only
operations that Structured Streaming supports and produce the same result on
a streaming DataFrame as on the batch one.

Hours are UTC-aligned windows of the record timestamp; a null value counts as
a message of zero bytes and keys are never counted as payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ticklake.functions.payloads import MALFORMED, MISSING, NULL_PAYLOAD, OK, with_long_field
from ticklake.functions.timecols import ts_utc_date
from ticklake.operators.quantiles import exact_percentiles
from ticklake.operators.sketches import distinct_count_estimate, heavy_hitters

MIB = 1048576.0
RECORD_KEY = ["topic", "partition", "offset"]


def payload_bytes() -> Column:
    """Byte length of the value, 0 for a null value."""
    return F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")


def with_transaction_ts(messages: DataFrame, field: str = "transaction_ts", keep_object: str | None = None) -> DataFrame:
    """Add ``status`` and ``transaction_ts`` parsed from each JSON payload (stream-safe)."""
    return with_long_field(messages, "value", field, status="status", out="transaction_ts", keep_object=keep_object)


def transaction_ts_extract(messages: DataFrame) -> DataFrame:
    """One row per delivered record with its payload's parse status and value."""
    return with_transaction_ts(messages).select("topic", "partition", "offset", "status", "transaction_ts")


def dedup_records(messages: DataFrame) -> DataFrame:
    """One copy per (topic, partition, offset); redelivered copies are identical."""
    return messages.dropDuplicates(RECORD_KEY)


DEDUP_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM market_messages
"""


def stream_totals(messages: DataFrame) -> DataFrame:
    """Running totals of messages and payload bytes per topic (stream-safe)."""
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(payload_bytes()).alias("bytes"))


STREAM_TOTALS_SQL = """
SELECT topic, count(*) AS messages, sum(coalesce(octet_length(value), 0))::BIGINT AS bytes
FROM market_messages GROUP BY topic
"""


def interval_throughput(messages: DataFrame, interval: str = "1 hour", seconds: float = 3600.0) -> DataFrame:
    """Messages, bytes and rates per topic and interval of record time, hourly by default (stream-safe).

    ``seconds`` is the interval's length, used for the per-second rates.
    """
    agg = messages.groupBy("topic", F.window("timestamp", interval).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(payload_bytes()).alias("bytes"))
    return agg.select(
        "topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "messages", "bytes",
        (F.col("messages") / F.lit(seconds)).alias("msgs_per_s"),
        (F.col("bytes") / F.lit(MIB) / F.lit(seconds)).alias("mib_per_s"))


HOURLY_THROUGHPUT_SQL = """
SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end,
       count(*) AS messages, sum(coalesce(octet_length(value), 0))::BIGINT AS bytes,
       count(*) / 3600.0 AS msgs_per_s, sum(coalesce(octet_length(value), 0)) / 1048576.0 / 3600.0 AS mib_per_s
FROM market_messages GROUP BY 1, 2, 3
"""


def cumulative_throughput(messages: DataFrame, hours: DataFrame | None = None,
                          interval: str = "1 hour", seconds: float = 3600.0) -> DataFrame:
    """Counts per topic and interval with empty intervals filled, elapsed time and running totals.

    The running sums are batch windows over the interval table (one row per
    topic and interval), which is tiny next to the records. Pass ``hours`` to
    reuse the output of ``interval_throughput`` (for example a stream's sink);
    ``interval`` and ``seconds`` must describe the same length.
    """
    traffic = hours if hours is not None else interval_throughput(messages, interval, seconds)
    traffic = traffic.select("topic", "window_start", "messages", "bytes")
    span = traffic.groupBy("topic").agg(F.min("window_start").alias("_lo"), F.max("window_start").alias("_hi"))
    grid = span.select("topic", "_lo", F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {interval}")))
                       .alias("window_start"))
    filled = grid.join(traffic, ["topic", "window_start"], "left").select(
        "topic", "window_start", "_lo",
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))
    w = Window.partitionBy("topic").orderBy("window_start") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    elapsed = (F.unix_micros("window_start") - F.unix_micros("_lo")) / F.lit(1e6) + F.lit(float(seconds))
    return filled.select(
        "topic", "window_start", "messages", "bytes", elapsed.alias("elapsed_s"),
        F.sum("messages").over(w).cast("long").alias("cum_messages"),
        (F.sum("bytes").over(w) / F.lit(MIB)).alias("cum_mib"))


CUMULATIVE_THROUGHPUT_SQL = """
WITH h AS (SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, count(*) AS messages,
                  sum(coalesce(octet_length(value), 0))::BIGINT AS bytes FROM market_messages GROUP BY 1, 2),
     s AS (SELECT topic, min(window_start) AS lo, max(window_start) AS hi FROM h GROUP BY topic),
     g AS (SELECT topic, lo, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS window_start FROM s),
     f AS (SELECT g.topic, g.window_start, g.lo, coalesce(h.messages, 0) AS messages, coalesce(h.bytes, 0) AS bytes
           FROM g LEFT JOIN h USING (topic, window_start))
SELECT topic, window_start, messages, bytes,
       epoch(window_start - lo) + 3600.0 AS elapsed_s,
       sum(messages) OVER w AS cum_messages, sum(bytes) OVER w / 1048576.0 AS cum_mib
FROM f WINDOW w AS (PARTITION BY topic ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def throughput_summary(messages: DataFrame, elapsed_seconds: float | None = None) -> DataFrame:
    """Elapsed time, messages, rates and mean size per topic.

    With ``elapsed_seconds`` (a measured consumer run time) the rates are the
    consumer's speed; without it they use the span of record timestamps,
    which measures the topic's own traffic.
    """
    agg = messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(payload_bytes()).alias("bytes"),
        F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1"))
    elapsed = F.lit(float(elapsed_seconds)) if elapsed_seconds is not None else \
        (F.unix_micros("_t1") - F.unix_micros("_t0")) / F.lit(1e6)
    agg = agg.withColumn("elapsed_s", elapsed.cast("double"))
    live = F.col("elapsed_s") != F.lit(0.0)
    return agg.select(
        "topic", "elapsed_s", "messages", "bytes",
        F.when(live, F.col("messages") / F.col("elapsed_s")).alias("msgs_per_s"),
        F.when(live, F.col("bytes") / F.lit(MIB) / F.col("elapsed_s")).alias("mib_per_s"),
        F.when(F.col("messages") > F.lit(0), F.col("bytes") / F.col("messages")).otherwise(F.lit(0.0))
        .alias("avg_size"))


THROUGHPUT_SUMMARY_SQL = """
WITH a AS (SELECT topic, count(*) AS messages, sum(coalesce(octet_length(value), 0))::BIGINT AS bytes,
                  (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS elapsed_s
           FROM market_messages GROUP BY topic)
SELECT topic, elapsed_s, messages, bytes,
       CASE WHEN elapsed_s <> 0 THEN messages / elapsed_s END AS msgs_per_s,
       CASE WHEN elapsed_s <> 0 THEN bytes / 1048576.0 / elapsed_s END AS mib_per_s,
       CASE WHEN messages > 0 THEN bytes / messages ELSE 0 END AS avg_size
FROM a
"""


def partition_parse_summary(messages: DataFrame) -> DataFrame:
    """Per topic and partition: counts by payload status and the latest parsed value.

    The latest value belongs to the highest offset whose status is ok or
    missing; ``max_by`` skips rows whose ordering is null. Redelivered copies
    are identical and cannot change it. Stream-safe.
    """
    m = with_transaction_ts(messages)
    usable = F.col("status").isin(OK, MISSING)

    def count_of(status: str) -> Column:
        return F.count(F.when(F.col("status") == F.lit(status), F.lit(1))).alias(status)

    return m.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(payload_bytes()).alias("bytes"),
        count_of(OK), count_of(MISSING), count_of(MALFORMED), count_of(NULL_PAYLOAD),
        F.max_by("transaction_ts", F.when(usable, F.col("offset"))).alias("last_transaction_ts"))


def message_lag_stats(messages: DataFrame, late_ms: float) -> DataFrame:
    """Delay of record time behind payload time per topic and UTC day.

    One copy per record, parsed payloads only. ``lag_ms`` is the record
    timestamp in fractional epoch milliseconds minus ``transaction_ts``.
    """
    m = with_transaction_ts(dedup_records(messages)).where(F.col("status") == F.lit(OK))
    rows = m.select("topic", ts_utc_date("timestamp").alias("day"),
                    (F.unix_micros("timestamp") / F.lit(1000.0) - F.col("transaction_ts")).alias("lag_ms"))
    out = exact_percentiles(rows, ["topic", "day"], "lag_ms", [0.5, 0.99], ["p50_ms", "p99_ms"], extra_aggs=[
        F.max("lag_ms").alias("max_ms"),
        F.count(F.when(F.col("lag_ms") > F.lit(float(late_ms)), F.lit(1))).alias("late"),
        F.count(F.when(F.col("lag_ms") < F.lit(0.0), F.lit(1))).alias("negative")], store=True)
    return out.select("topic", "day", "n", "p50_ms", "p99_ms", "max_ms", "late", "negative")


def key_traffic(messages: DataFrame) -> DataFrame:
    """Messages, bytes and traffic share per key; a null key is one group.

    The total is an uncorrelated scalar subquery, evaluated once.
    """
    total = messages.select(F.count(F.lit(1))).scalar()
    return messages.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(payload_bytes()).alias("bytes")) \
        .withColumn("share", F.col("messages") / total)


KEY_TRAFFIC_SQL = """
SELECT key, count(*) AS messages, sum(coalesce(octet_length(value), 0))::BIGINT AS bytes,
       count(*) / (SELECT count(*) FROM market_messages) AS share
FROM market_messages GROUP BY key
"""


def offset_gap_check(messages: DataFrame) -> DataFrame:
    """Redelivered and missing offsets per topic partition.

    The distinct count is planned in two phases keyed by (partition, offset)
    first, so a busy partition is spread over many tasks.
    """
    out = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    return out.withColumn("redelivered", F.col("records") - F.col("distinct_offsets")) \
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("distinct_offsets"))


OFFSET_GAP_CHECK_SQL = """
SELECT topic, "partition", count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) - count(DISTINCT "offset") AS redelivered,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM market_messages GROUP BY topic, "partition"
"""


def payload_quality_daily(messages: DataFrame) -> DataFrame:
    """Records per topic, UTC day and payload status, one copy per record."""
    m = with_transaction_ts(dedup_records(messages))
    return m.groupBy("topic", ts_utc_date("timestamp").alias("day"), "status") \
        .agg(F.count(F.lit(1)).alias("messages"))


def hot_keys_approx(messages: DataFrame, phi: float = 0.01, eps: float = 0.002) -> DataFrame:
    """Keys carrying at least ``phi`` of the records with a key, in one bounded pass."""
    return heavy_hitters(messages, "key", phi=phi, eps=eps, alias="est_messages")


def hourly_distinct_keys_approx(messages: DataFrame, lg_k: int = 16) -> DataFrame:
    """Approximate distinct non-null keys per topic and hour (exact for small hours).

    Hours with more than about 65,000 keys have about 0.4% relative error. An
    hour's sketch grows with its keys up to that number.
    """
    m = messages.withColumn("window_start", F.window("timestamp", "1 hour").start)
    return distinct_count_estimate(m, ["topic", "window_start"], "key", lg_k=lg_k, alias="approx_keys")


