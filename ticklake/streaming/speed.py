"""Measure a consumer: how fast a run takes in a message topic, with interval reports while it runs."""

from __future__ import annotations

import logging
import threading
import time
import uuid

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQueryListener

from ticklake.operators.messages import MIB, payload_bytes, stream_totals
from ticklake.streaming.meters import consume_aggregate

log = logging.getLogger(__name__)
REPORT_SCHEMA = "elapsed_s double, msgs_per_s double, mib_per_s double, messages long, mib double"


class IntervalReports(StreamingQueryListener):
    """Turns the progress of one query into a report about every ``seconds``, and one at the end.

    The query observes ``messages`` and ``bytes`` of each batch under ``name``.
    ``rows`` has the reports: elapsed time, speed since the last report, and
    all messages and MiB so far.
    """

    def __init__(self, name: str, seconds: float) -> None:
        self.name, self.seconds, self.rows = name, seconds, []
        self.ended = threading.Event()
        self.began = self.reported = time.perf_counter()
        self.messages = self.bytes = self.reported_messages = self.reported_bytes = 0

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        seen = event.progress.observedMetrics.get(self.name)
        if seen is not None:
            self.messages += seen["messages"]
            self.bytes += seen["bytes"] or 0
            if time.perf_counter() - self.reported >= self.seconds:
                self.report()

    def onQueryTerminated(self, event) -> None:
        if self.messages > self.reported_messages:
            self.report()
        self.ended.set()

    def report(self) -> None:
        now = time.perf_counter()
        span = now - self.reported
        row = (now - self.began, (self.messages - self.reported_messages) / span,
               (self.bytes - self.reported_bytes) / MIB / span, self.messages, self.bytes / MIB)
        self.rows.append(row)
        log.info("%.1f s: %.0f messages/s, %.2f MiB/s, %d messages and %.1f MiB in all", *row)
        self.reported, self.reported_messages, self.reported_bytes = now, self.messages, self.bytes


def consumer_speed(messages: DataFrame, path: str, report_every: float = 5.0, seconds: float | None = None) -> DataFrame:
    """Consume a stream afresh and return messages, bytes and speed per topic over the run's wall time.

    ``elapsed_s`` runs from before the query starts until it has stopped.
    Totals come from the stream's own state, so they are exact and the same in
    every run. ``path`` must be unused; it gets the totals, the checkpoint and
    the interval reports (``reports``). ``seconds`` bounds the run on a live topic.
    """
    spark, name = messages.sparkSession, f"consumed_{uuid.uuid4().hex[:8]}"
    seen = messages.observe(name, F.count(F.lit(1)).alias("messages"), F.sum(payload_bytes()).alias("bytes"))
    reports = IntervalReports(name, report_every)
    spark.streams.addListener(reports)
    try:
        started = time.perf_counter()
        consume_aggregate(stream_totals(seen), f"{path}/totals", f"{path}/checkpoint", seconds)
        elapsed = time.perf_counter() - started
        reports.ended.wait(30)  # events arrive a little after the query has stopped
    finally:
        spark.streams.removeListener(reports)
    spark.createDataFrame(reports.rows, REPORT_SCHEMA).write.parquet(f"{path}/reports")
    taken = F.lit(elapsed)
    return spark.read.parquet(f"{path}/totals").select(
        "topic", taken.alias("elapsed_s"), "messages", "bytes", (F.col("messages") / taken).alias("msgs_per_s"),
        (F.col("bytes") / F.lit(MIB) / taken).alias("mib_per_s"), (F.col("bytes") / F.col("messages")).alias("avg_size"))
