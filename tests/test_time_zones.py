"""Results do not depend on the session time zone: all days and hours are UTC."""

from __future__ import annotations

import pytest

from ticklake.plans import jobs
from tests.compare import assert_rows_equal, rows_of
from tests.conftest import data_dir

ZONE_SENSITIVE = [jobs.event_date_mismatch, jobs.payload_quality_daily, jobs.message_lag_stats, jobs.minute_bars,
                  jobs.cumulative_throughput, jobs.csv_trade_load, jobs.backfill_restarts, jobs.load_label_check,
                  jobs.load_day_coverage, jobs.latency_regression]


@pytest.mark.parametrize("job", ZONE_SENSITIVE, ids=[j.__name__ for j in ZONE_SENSITIVE])
def test_same_rows_in_another_session_zone(spark, job):
    folder = data_dir("odd")
    key = "spark.sql.session.timeZone"
    utc = rows_of(job(spark, folder))
    spark.conf.set(key, "America/New_York")
    try:
        shifted = rows_of(job(spark, folder))
    finally:
        spark.conf.set(key, "UTC")
    assert_rows_equal(shifted, utc)
