"""Load-duration model: recovers a known law on held-out rows, and runs on the logged attempts."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from ticklake.operators import load_model
from ticklake.plans import jobs
from tests.conftest import data_dir

SCHEMA = ("label string, request_id long, event_date date, concurrency int, started_at timestamp, "
          "seconds double, http_status int, reply string, file_bytes long")


def test_recovers_power_law_on_held_out_rows(spark):
    # Made-up attempts whose duration follows 2e-6 * bytes^0.9 * concurrency^0.5 with mild noise.
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        size = rnd.choice([10 ** 5, 10 ** 6, 10 ** 7, 10 ** 8])
        conc = rnd.choice([1, 2, 4, 8])
        secs = 2e-6 * size ** 0.9 * conc ** 0.5 * math.exp(rnd.gauss(0, 0.05))
        rows.append((f"p_{conc}_2025-01-01_{i:08x}", i % 30, dt.date(2025, 1, 1), conc, dt.datetime(2025, 1, 1),
                     secs, 200, '{"Status":"Success"}', size))
    training = load_model.training_attempts(spark.createDataFrame(rows, SCHEMA))
    model = load_model.fit_load_duration_model(training)
    assert load_model.held_out_error(model, training) < 0.1
    coef = model.stages[-1].coefficients
    assert coef[0] == pytest.approx(0.9, abs=0.02) and coef[1] == pytest.approx(0.5, abs=0.02)


def test_runs_on_logged_attempts(spark):
    out = jobs.load_duration_model(spark, data_dir("sf0.01")).collect()
    assert out and all(r.predicted_attempt_s > 0 and math.isfinite(r.predicted_wall_s) for r in out)
