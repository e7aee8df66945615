"""Jobs: each reads its tables from a data folder and returns its result.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every job takes ``(spark, data_dir)`` so that a scheduler can run any of them
by name; jobs that write also put their output below the session's shared
folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from ticklake.operators import trade_queries as tq
from ticklake.operators import (asof, backfill, correlation, csv_ingest, daily, load_model, loads, market, messages, quality,
                                runlog, time_gaps, value_check, volatility)
from ticklake.session import fresh_path
from ticklake.plans import backfill as generated, curate, export, ingest, suite
from ticklake.schemas import MESSAGE_SCHEMA, TRADE_COLUMNS, TRADE_SCHEMA
from ticklake.sources.messages import read_message_files
from ticklake.sources.tables import read_table
from ticklake.streaming import dedup, landing, meters, speed


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "futures_trades")


# --- the twelve benchmark queries and the shared daily aggregate ---------

def symbol_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """VWAP and volume of the 100 highest-volume symbols."""
    return tq.symbol_vwap(_trades(spark, data_dir))


def daily_vwap_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 symbol-days whose mean price deviates most from the symbol's VWAP."""
    return tq.daily_vwap_deviation(_trades(spark, data_dir))


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume and mean price with the change from the previous calendar day."""
    return tq.day_over_day(_trades(spark, data_dir))


def side_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy against sell volume and price per symbol-day, latest days first."""
    return tq.side_imbalance(_trades(spark, data_dir))


def top_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's five highest-volume days."""
    return tq.top_volume_days(_trades(spark, data_dir))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume by day and symbol, by day and overall."""
    return tq.volume_rollup(_trades(spark, data_dir))


def daily_symbol_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared per symbol-day aggregate, unlimited."""
    return daily.daily_symbol_stats(_trades(spark, data_dir))


def trade_size_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 99th percentile of trade size per symbol."""
    return tq.trade_size_percentile(_trades(spark, data_dir))


def trade_size_p99_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 99th percentile of trade size per symbol."""
    return tq.trade_size_percentile(_trades(spark, data_dir), exact=True)


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-days more than two deviations from their 14-day moving mean price."""
    return tq.price_anomalies(_trades(spark, data_dir))


def trade_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows in the trade table."""
    return tq.trade_count(_trades(spark, data_dir))


def symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per symbol, smallest first."""
    return tq.symbol_counts(_trades(spark, data_dir))


def distinct_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct trade ids per symbol."""
    return tq.distinct_trades(_trades(spark, data_dir))


def distinct_trade_ids_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct trade ids per symbol."""
    return tq.distinct_trades(_trades(spark, data_dir), exact=True)


def symbol_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per symbol and day, smallest first."""
    return tq.symbol_daily_counts(_trades(spark, data_dir))


# --- market reports -------------------------------------------------------

# Review threshold of large_trades, in quote currency.
LARGE_TRADE_NOTIONAL = 1_000_000.0
# Smoothing factor of ewma_price.
EWMA_ALPHA = 0.2


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV bars per symbol and venue."""
    return market.minute_bars(_trades(spark, data_dir))


def daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLC, volume and notional per symbol."""
    return market.daily_ohlc(_trades(spark, data_dir))


def rolling_vwap_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-calendar-day VWAP and volume per symbol and day."""
    return market.rolling_vwap_7d(_trades(spark, data_dir))


def exchange_daily_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notional per venue and day with the venue's share."""
    return market.exchange_daily_notional(_trades(spark, data_dir))


def daily_top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest symbols by notional on each day."""
    return market.daily_top_symbols(_trades(spark, data_dir))


def trade_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade notional per symbol in powers-of-ten buckets."""
    return market.trade_size_histogram(_trades(spark, data_dir))


def daily_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st, 50th and 99th price percentiles per symbol-day."""
    return market.daily_price_quantiles(_trades(spark, data_dir))


def ewma_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted daily mean price per symbol."""
    return market.ewma_price(_trades(spark, data_dir), EWMA_ALPHA)


def cross_venue_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread between venue VWAPs per symbol-day."""
    return market.cross_venue_price_spread(_trades(spark, data_dir))


# --- data quality ---------------------------------------------------------

def trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trade table without exact repeats and return what was written."""
    return quality.write_dedup_trades(_trades(spark, data_dir), fresh_path(spark, "trades-dedup"))


def duplicate_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats per load day and venue."""
    return quality.duplicate_trade_report(_trades(spark, data_dir))


def event_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose exchange time is on another day than their load day."""
    return quality.event_date_mismatch(_trades(spark, data_dir))


def side_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per day and raw side value."""
    return quality.side_value_audit(_trades(spark, data_dir))


def symbol_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols stored in several spellings."""
    return quality.symbol_spelling_audit(_trades(spark, data_dir))


def trade_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load days missing inside each symbol's range."""
    return quality.trade_date_gaps(_trades(spark, data_dir))


def feed_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receive latency distribution per venue and day."""
    return quality.feed_latency_stats(_trades(spark, data_dir))


def large_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trades of at least one million in notional."""
    return quality.large_trades(_trades(spark, data_dir), LARGE_TRADE_NOTIONAL)


# --- message topic --------------------------------------------------------

# Lateness threshold of message_lag_stats, in milliseconds.
LATE_MS = 3_600_000.0


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_messages")


def transaction_ts_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse status and transaction_ts of every delivered record."""
    return messages.transaction_ts_extract(_messages(spark, data_dir))


def throughput_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic summary per topic over the span of record timestamps."""
    return messages.throughput_summary(_messages(spark, data_dir))


def cumulative_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly traffic with empty hours filled and running totals."""
    return messages.cumulative_throughput(_messages(spark, data_dir))


def message_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay of record time behind payload time per topic and day."""
    return messages.message_lag_stats(_messages(spark, data_dir), LATE_MS)


def key_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per message key."""
    return messages.key_traffic(_messages(spark, data_dir))


def offset_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries and offset gaps per topic partition."""
    return messages.offset_gap_check(_messages(spark, data_dir))


def payload_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic, day and payload status."""
    return messages.payload_quality_daily(_messages(spark, data_dir))


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter message keys."""
    return messages.hot_keys_approx(_messages(spark, data_dir))


def hourly_distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct keys per topic and hour."""
    return messages.hourly_distinct_keys_approx(_messages(spark, data_dir))


def message_meter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the recorded topic as a stream into an hourly traffic table and running topic totals.

    Returns the hourly table; the running totals per topic are written next
    to it (``totals``), each stream with its own checkpoint.
    """
    out = fresh_path(spark, "message-meter")
    stream = read_message_files(spark, data_dir)
    meters.consume_aggregate(meters.message_meter(stream), f"{out}/result", f"{out}/checkpoint")
    meters.consume_aggregate(messages.stream_totals(stream), f"{out}/totals", f"{out}/totals-checkpoint")
    return spark.read.parquet(f"{out}/result")


def transaction_ts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the recorded topic as a stream into per-partition parse counts."""
    out = fresh_path(spark, "transaction-ts")
    stream = read_message_files(spark, data_dir)
    meters.consume_aggregate(meters.transaction_ts_meter(stream), f"{out}/result", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/result")


def message_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the recorded topic as a stream, writing one copy of each record."""
    out = fresh_path(spark, "message-dedup")
    stream = read_message_files(spark, data_dir)
    meters.consume_append(meters.dedup_stream(stream), f"{out}/result", f"{out}/checkpoint")
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{out}/result")


# --- run logs -------------------------------------------------------------

def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_runs")


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_attempts")


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "backfill_batches")


def query_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per benchmark session; also writes the detail log and the totals as CSV datasets."""
    runs = _runs(spark, data_dir)
    runlog.write_run_report(runs, fresh_path(spark, "query-run-report"))
    return runlog.query_run_report(runs)


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50, p95 and p99 of query duration per query."""
    return runlog.duration_percentiles(_runs(spark, data_dir))


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration statistics per query over all sessions."""
    return runlog.latency_summary(_runs(spark, data_dir))


def latency_summary_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration statistics per query over successful executions only."""
    return runlog.latency_summary(_runs(spark, data_dir), include_failed=False)


def query_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed executions per query and error text."""
    return runlog.query_error_summary(_runs(spark, data_dir))


def latency_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median duration per session against the previous session on the same table."""
    return runlog.latency_regression(_runs(spark, data_dir))


def slowest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty slowest executions."""
    return runlog.slowest_runs(_runs(spark, data_dir))


def load_attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per load attempt."""
    return loads.attempt_outcomes(_attempts(spark, data_dir))


def load_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed load attempts by HTTP and load status."""
    return loads.load_failure_reasons(_attempts(spark, data_dir))


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes, volume and throughput per load request."""
    return loads.load_run_report(_attempts(spark, data_dir))


def load_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labels split and checked against their attempts."""
    return loads.load_label_check(_attempts(spark, data_dir))


def load_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested, attempted and successful days per load request."""
    return loads.load_day_coverage(read_table(spark, data_dir, "load_requests"), _attempts(spark, data_dir))


def backfill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rows and speed per job and day."""
    return backfill.backfill_progress(_batches(spark, data_dir))


def backfill_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed backfill batches and their redo."""
    return backfill.backfill_restarts(_batches(spark, data_dir))


# --- CSV loads -----------------------------------------------------------

def _csv_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "trade_csv_lines"), read_table(spark, data_dir, "load_requests")


def csv_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that would fail their load request, in a table of their own.

    The count of bad lines of every request is written next to it (``counts``).
    """
    lines, requests = _csv_inputs(spark, data_dir)
    out = fresh_path(spark, "csv-quarantine")
    ingest.write_bad_lines(lines, requests, f"{out}/lines").write.parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/lines")


def csv_trade_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every requested CSV file into a new trade table and return the appended rows.

    The outcome of each day's load is written next to the table (``outcomes``).
    """
    lines, requests = _csv_inputs(spark, data_dir)
    out = fresh_path(spark, "csv-trade-load")
    ingest.load_csv_requests(lines, requests, f"{out}/trades").write.parquet(f"{out}/outcomes")
    return spark.read.schema(TRADE_SCHEMA).parquet(f"{out}/trades").select(*TRADE_COLUMNS)


def trade_query_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve benchmark queries on the trade table named ``futures_trades``; return the run log."""
    _trades(spark, data_dir).createOrReplaceTempView("futures_trades")
    return suite.run_suite(spark, "futures_trades", fresh_path(spark, "query-suite"))


def load_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn load duration from size and concurrency; predict each logged request's wall time."""
    return load_model.planned_load_durations(_attempts(spark, data_dir))


def csv_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every requested CSV file into a new trade table; return one outcome per request and day."""
    lines, requests = _csv_inputs(spark, data_dir)
    outcomes = ingest.load_csv_requests(lines, requests, fresh_path(spark, "trades-loaded"))
    target = fresh_path(spark, "load-outcomes")
    outcomes.write.parquet(target)
    return spark.read.parquet(target)


def message_stream_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the recorded topic as a stream into running message and byte totals per topic."""
    out = fresh_path(spark, "stream-totals")
    stream = read_message_files(spark, data_dir)
    meters.consume_aggregate(messages.stream_totals(stream), f"{out}/result", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/result")


def workload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals over every logged benchmark execution."""
    return runlog.workload_summary(_runs(spark, data_dir))


def load_concurrency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load outcomes, volume and throughput per concurrency level."""
    return loads.load_concurrency_summary(_attempts(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each requested day load should have added against the rows the loader reported."""
    summary = csv_ingest.request_summary(*_csv_inputs(spark, data_dir))
    return loads.load_reconciliation(summary, _attempts(spark, data_dir))


def load_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each loadable request have values that fit the trade table."""
    return value_check.load_value_check(*_csv_inputs(spark, data_dir), _trades(spark, data_dir))


# --- streams into tables ----------------------------------------------------

# Record time after which a topic partition's missing offsets are given up.
LATENESS = timedelta(days=1)
TRADE_TOPIC, LIQUIDATION_TOPIC = "mkt.trades.v2", "mkt.liquidations.v1"


def message_dedup_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the recorded topic as a stream, writing one copy of each record, with bounded state."""
    out = fresh_path(spark, "message-dedup")
    stream = dedup.dedup_partitions(read_message_files(spark, data_dir), LATENESS)
    meters.consume_append(stream, f"{out}/result", f"{out}/checkpoint")
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{out}/result")


def topic_trades_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the recorded topic as a table of typed trades by day, with a quarantine next to it."""
    out = fresh_path(spark, "topic-trades")
    landing.land_trades(read_message_files(spark, data_dir), f"{out}/result", f"{out}/checkpoint", LATENESS)
    return landing.landed_trades(spark, f"{out}/result")


def feed_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the recorded topic and compare each of its trades with the symbol's last stored trade before it."""
    return asof.feed_price_check(topic_trades_stream(spark, data_dir), _trades(spark, data_dir))


def feed_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the recorded topic and compare its feed of trades with the trade table, by symbol and day."""
    feed = topic_trades_stream(spark, data_dir).where(F.col("topic") == TRADE_TOPIC)
    return quality.feed_table_reconciliation(feed, _trades(spark, data_dir))


def liquidation_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the recorded topic and group its liquidations into cascades."""
    feed = topic_trades_stream(spark, data_dir).where(F.col("topic") == LIQUIDATION_TOPIC)
    return time_gaps.liquidation_cascades(feed, timedelta(minutes=30))


def consumer_speed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the recorded topic afresh and measure the consumer's speed per topic."""
    return speed.consumer_speed(read_message_files(spark, data_dir), fresh_path(spark, "consumer-speed"))


# --- trade tables -----------------------------------------------------------

def generated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new trade table with the synthetic trades of all plans; progress is written next to it."""
    out = fresh_path(spark, "generated-trades")
    generated.backfill_trades(read_table(spark, data_dir, "backfill_plans"), f"{out}/trades").write.parquet(f"{out}/progress")
    return generated.backfilled_trades(spark, f"{out}/trades")


def curated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trade table, its quarantine and its day counts; return the clean trades."""
    return curate.curate_trades(_trades(spark, data_dir), fresh_path(spark, "curated-trades")).trades


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily returns between every pair of symbols of the clean trade table."""
    return correlation.return_correlation(curate.usable_trades(_trades(spark, data_dir)))


def canonical_symbol_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """VWAP and volume per stored spelling and per symbol."""
    return quality.canonical_symbol_vwap(_trades(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of a minute or more without trades of a venue, with the trades of others meanwhile."""
    return time_gaps.feed_outages(_trades(spark, data_dir), timedelta(minutes=1))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility per symbol, venue and day from five-minute returns of the clean trade table."""
    return volatility.realized_volatility(curate.usable_trades(_trades(spark, data_dir)))


def trade_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trade table as CSV files by day; return their lines."""
    return export.export_trades(_trades(spark, data_dir), fresh_path(spark, "trade-export"))
