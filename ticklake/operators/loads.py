"""Outcomes and summaries of bulk CSV loads, from the loader's attempt log.

An attempt succeeded only when the HTTP status is 200 and the reply is a JSON
object whose ``Status`` (or ``status``) member is the string ``Success``.
Rows with the same label are repeats of one attempt and count once. Replies
are parsed inside the JVM as VARIANT values; HTML and cut-off JSON simply
yield nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ticklake.functions.payloads import with_load_reply
from ticklake.operators.csv_ingest import PARSED_CSV_LINES_SQL, request_days
from ticklake.operators.quantiles import exact_percentiles
from ticklake.operators.runlog import wall_seconds

SUCCESS = "Success"


def attempt_outcomes(attempts: DataFrame, with_status: bool = False) -> DataFrame:
    """One row per distinct label: success flag, loaded rows and bytes."""
    a = with_load_reply(attempts.dropDuplicates(["label"]))
    ok = (F.col("http_status") == F.lit(200)) & F.coalesce(F.col("status_text") == F.lit(SUCCESS), F.lit(False))
    cols = [F.col("label"), F.col("request_id"), F.col("event_date"), F.col("concurrency"),
            F.col("started_at"), F.col("seconds"), ok.alias("ok"), F.col("loaded_rows"), F.col("load_bytes")]
    if with_status:
        cols += [F.col("http_status"), F.col("status_text"), F.col("file_bytes")]
    return a.select(*cols)


_OUTCOMES_CTE = """
WITH a AS (SELECT DISTINCT ON (label) * FROM load_attempts),
     p AS (SELECT *, CASE WHEN json_valid(reply) AND json_type(reply) = 'OBJECT' THEN reply END AS obj FROM a),
     o AS (SELECT *,
                  coalesce(CASE WHEN json_type(obj, '$.Status') = 'VARCHAR' THEN json_extract_string(obj, '$.Status') END,
                           CASE WHEN json_type(obj, '$.status') = 'VARCHAR' THEN json_extract_string(obj, '$.status') END) AS status_text
           FROM p)
"""

LOAD_ATTEMPT_OUTCOMES_SQL = _OUTCOMES_CTE + """
SELECT label, request_id, event_date, concurrency, started_at, seconds,
       http_status = 200 AND coalesce(status_text = 'Success', false) AS ok,
       coalesce(TRY_CAST(json_extract(obj, '$.NumberLoadedRows') AS BIGINT),
                TRY_CAST(json_extract(obj, '$.NumberTotalRows') AS BIGINT)) AS loaded_rows,
       TRY_CAST(json_extract(obj, '$.LoadBytes') AS BIGINT) AS load_bytes
FROM o
"""


def load_failure_reasons(attempts: DataFrame) -> DataFrame:
    """Failed attempts by HTTP status and the reply's status text."""
    o = attempt_outcomes(attempts, with_status=True).where(~F.col("ok"))
    return o.groupBy("http_status", "status_text").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("request_id").alias("requests"))


LOAD_FAILURE_REASONS_SQL = _OUTCOMES_CTE + """
SELECT http_status, status_text, count(*) AS attempts, count(DISTINCT request_id) AS requests
FROM o WHERE NOT (http_status = 200 AND coalesce(status_text = 'Success', false))
GROUP BY http_status, status_text
"""


def _load_totals(outcomes: DataFrame, by: str, more: list[Column]) -> DataFrame:
    """Successes, failures, loaded gigabytes, mean and 95th percentile of duration, and ``more``, per value of ``by``."""
    ok = F.col("ok")
    rows = outcomes.select("request_id", "concurrency", "ok", "file_bytes", "started_at", "seconds")
    return exact_percentiles(rows, [by], "seconds", [0.95], ["p95_s"], extra_aggs=[
        F.count(F.when(ok, F.lit(1))).alias("successes"), F.count(F.when(~ok, F.lit(1))).alias("failures"),
        (F.coalesce(F.sum(F.when(ok, F.col("file_bytes"))), F.lit(0)) / F.lit(1e9)).alias("total_gb"),
        F.avg("seconds").alias("avg_s"), *more], store=True).drop("n")


def load_run_report(attempts: DataFrame) -> DataFrame:
    """Per load request: outcomes, wall time, loaded gigabytes, mean and p95 duration, throughput.

    Loaded volume is successful attempts' file bytes in decimal GB; throughput
    divides by wall time (first start to last finish), and is 0 when that is 0.
    """
    o = attempt_outcomes(attempts, with_status=True)
    agg = _load_totals(o, "request_id", [F.max("concurrency").alias("concurrency"), wall_seconds().alias("wall_s")]).select(
        "request_id", "concurrency", "successes", "failures", "wall_s", "total_gb", "avg_s", "p95_s")
    rate = F.when(F.col("wall_s") != F.lit(0.0), F.col("total_gb") / F.col("wall_s")).otherwise(F.lit(0.0))
    return agg.withColumn("gb_per_s", rate).withColumn("gb_per_min", F.lit(60.0) * F.col("gb_per_s"))


LOAD_RUN_REPORT_SQL = _OUTCOMES_CTE + """,
     k AS (SELECT *, http_status = 200 AND coalesce(status_text = 'Success', false) AS ok FROM o),
     g AS (SELECT request_id, max(concurrency) AS concurrency, count(CASE WHEN ok THEN 1 END) AS successes,
                  count(CASE WHEN NOT ok THEN 1 END) AS failures,
                  (max(epoch_us(started_at) + seconds * 1e6) - min(epoch_us(started_at))) / 1e6 AS wall_s,
                  coalesce(sum(CASE WHEN ok THEN file_bytes END), 0) / 1e9 AS total_gb,
                  avg(seconds) AS avg_s, quantile_cont(seconds, 0.95) AS p95_s
           FROM k GROUP BY request_id)
SELECT *, CASE WHEN wall_s <> 0 THEN total_gb / wall_s ELSE 0 END AS gb_per_s,
       60 * CASE WHEN wall_s <> 0 THEN total_gb / wall_s ELSE 0 END AS gb_per_min
FROM g
"""


def load_concurrency_summary(attempts: DataFrame) -> DataFrame:
    """The load report per concurrency level, as a load test compares its runs.

    Same figures as ``load_run_report`` (successes, failures, wall time,
    decimal GB, mean and p95 duration, GB/s and GB/min), grouped by the
    number of loads that ran at once instead of by request. Wall time is the
    sum of the requests' own, so idle time between them does not count.
    """
    o = attempt_outcomes(attempts, with_status=True)
    agg = _load_totals(o, "concurrency", [])
    walls = o.groupBy("concurrency", "request_id").agg(wall_seconds().alias("wall_s"))
    agg = agg.join(walls.groupBy("concurrency").agg(F.sum("wall_s").alias("wall_s")), "concurrency").select(
        "concurrency", "successes", "failures", "wall_s", "total_gb", "avg_s", "p95_s")
    rate = F.when(F.col("wall_s") != F.lit(0.0), F.col("total_gb") / F.col("wall_s")).otherwise(F.lit(0.0))
    return agg.withColumn("gb_per_s", rate).withColumn("gb_per_min", F.lit(60.0) * F.col("gb_per_s"))


LOAD_CONCURRENCY_SUMMARY_SQL = _OUTCOMES_CTE + """,
     k AS (SELECT *, http_status = 200 AND coalesce(status_text = 'Success', false) AS ok FROM o),
     g AS (SELECT concurrency, count(CASE WHEN ok THEN 1 END) AS successes, count(CASE WHEN NOT ok THEN 1 END) AS failures,
                  (SELECT sum(w) FROM (SELECT (max(epoch_us(started_at) + seconds * 1e6) - min(epoch_us(started_at))) / 1e6 AS w
                                       FROM k i WHERE i.concurrency = k.concurrency GROUP BY request_id)) AS wall_s,
                  coalesce(sum(CASE WHEN ok THEN file_bytes END), 0) / 1e9 AS total_gb,
                  avg(seconds) AS avg_s, quantile_cont(seconds, 0.95) AS p95_s
           FROM k GROUP BY concurrency)
SELECT *, CASE WHEN wall_s <> 0 THEN total_gb / wall_s ELSE 0 END AS gb_per_s,
       60 * CASE WHEN wall_s <> 0 THEN total_gb / wall_s ELSE 0 END AS gb_per_min
FROM g
"""


def load_label_check(attempts: DataFrame) -> DataFrame:
    """Split labels into prefix, concurrency, day and suffix and check them against the attempt."""
    a = attempts.dropDuplicates(["label"])
    parts = F.split(F.col("label"), "_", -1)
    n = F.size(parts)
    four = n >= F.lit(4)
    conc_txt, date_txt = F.element_at(parts, -3), F.element_at(parts, -2)
    label_conc = F.when(four & conc_txt.rlike(r"^[+-]?[0-9]+\z"), conc_txt.try_cast("int"))
    label_date = F.when(four & date_txt.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                        F.call_function("try_to_date", date_txt, F.lit("yyyy-MM-dd")))
    suffix = F.when(four, F.element_at(parts, -1))
    prefix = F.when(four, F.array_join(F.slice(parts, F.lit(1), n - F.lit(3)), "_"))
    out = a.select("label", prefix.alias("prefix"), label_conc.alias("label_concurrency"),
                   label_date.alias("label_date"), suffix.alias("suffix"), "concurrency", "event_date")
    consistent = F.coalesce((F.col("label_concurrency") == F.col("concurrency"))
                            & (F.col("label_date") == F.col("event_date"))
                            & F.col("suffix").rlike(r"^[0-9a-f]{8}\z"), F.lit(False))
    return out.select("label", "prefix", "label_concurrency", "label_date", "suffix", consistent.alias("consistent"))


LOAD_LABEL_CHECK_SQL = """
WITH a AS (SELECT DISTINCT ON (label) * FROM load_attempts),
     s AS (SELECT *, string_split(label, '_') AS parts FROM a),
     p AS (SELECT label, concurrency, event_date, len(parts) >= 4 AS four,
                  CASE WHEN len(parts) >= 4 THEN array_to_string(parts[1:len(parts) - 3], '_') END AS prefix,
                  CASE WHEN len(parts) >= 4 AND regexp_full_match(parts[len(parts) - 2], '[+-]?[0-9]+')
                       THEN TRY_CAST(parts[len(parts) - 2] AS INTEGER) END AS label_concurrency,
                  CASE WHEN len(parts) >= 4 AND regexp_full_match(parts[len(parts) - 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN TRY_CAST(parts[len(parts) - 1] AS DATE) END AS label_date,
                  CASE WHEN len(parts) >= 4 THEN parts[len(parts)] END AS suffix
           FROM s)
SELECT label, prefix, label_concurrency, label_date, suffix,
       coalesce(label_concurrency = concurrency AND label_date = event_date
                AND regexp_full_match(suffix, '[0-9a-f]{8}'), false) AS consistent
FROM p
"""


def load_day_coverage(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """For each request: requested, attempted and successful days, and the days still missing.

    The requested days are generated from each request's start and length,
    so the per-request list is bounded by that request's ``days``.
    """
    o = attempt_outcomes(attempts).groupBy("request_id", "event_date").agg(F.max("ok").alias("_ok"))
    days = F.when(F.col("days") >= F.lit(1),
                  F.sequence("start_date", F.date_add("start_date", F.col("days") - F.lit(1))))
    wanted = requests.select("request_id", "days", F.explode_outer(days).alias("_d"))
    j = wanted.join(o, (wanted["request_id"] == o["request_id"]) & (wanted["_d"] == o["event_date"]), "left") \
        .select(wanted["request_id"], "days", "_d", o["event_date"].alias("_att"), "_ok")
    return j.groupBy("request_id").agg(
        F.first("days").cast("int").alias("requested_days"),
        F.count("_att").cast("int").alias("attempted_days"),
        F.count(F.when(F.col("_ok"), F.lit(1))).cast("int").alias("ok_days"),
        F.array_sort(F.collect_list(F.when(~F.coalesce(F.col("_ok"), F.lit(False)), F.col("_d"))))
        .alias("missing"))


LOAD_DAY_COVERAGE_SQL = _OUTCOMES_CTE + """,
     k AS (SELECT request_id, event_date, bool_or(http_status = 200 AND coalesce(status_text = 'Success', false)) AS ok
           FROM o GROUP BY 1, 2),
     w AS (SELECT request_id, days, CAST(unnest(generate_series(start_date, start_date + days - 1, INTERVAL 1 DAY)) AS DATE) AS d
           FROM load_requests WHERE days >= 1)
SELECT r.request_id, CAST(r.days AS INTEGER) AS requested_days,
       CAST(count(k.event_date) AS INTEGER) AS attempted_days,
       CAST(count(CASE WHEN k.ok THEN 1 END) AS INTEGER) AS ok_days,
       coalesce(list_sort(list(w.d) FILTER (WHERE w.d IS NOT NULL AND NOT coalesce(k.ok, false))), []) AS missing
FROM load_requests r LEFT JOIN w ON w.request_id = r.request_id
LEFT JOIN k ON k.request_id = w.request_id AND k.event_date = w.d
GROUP BY r.request_id, r.days
"""


def load_reconciliation(summary: DataFrame, attempts: DataFrame) -> DataFrame:
    """Rows that each requested day load should have added, against the rows the loader reported.

    ``summary`` has one row per request with its line counts, from the CSV
    validation. A request with bad lines should add nothing. ``diff`` below 0
    means a short or missing load, above 0 a day loaded more than once; it is
    null where a successful attempt reported no row count.
    """
    expected = summary.select("request_id", F.explode(request_days()).alias("event_date"),
                              F.when(F.col("bad_lines") == 0, F.col("lines")).otherwise(F.lit(0)).cast("long").alias("expected_rows"))
    done = attempt_outcomes(attempts).where("ok").groupBy("request_id", "event_date").agg(
        F.count("*").alias("ok_loads"),
        F.when(F.count("loaded_rows") == F.count("*"), F.sum("loaded_rows")).alias("reported"))
    rows = expected.join(done, ["request_id", "event_date"], "left")
    reported = F.when(F.col("ok_loads").isNull(), F.lit(0)).otherwise(F.col("reported"))
    return rows.select("request_id", "event_date", "expected_rows", F.coalesce("ok_loads", F.lit(0)).alias("ok_loads"),
                       reported.cast("long").alias("reported_rows"), (reported - F.col("expected_rows")).alias("diff"))


LOAD_RECONCILIATION_SQL = PARSED_CSV_LINES_SQL + """,
t AS (SELECT request_id, CASE WHEN count(reason) = 0 THEN count(*) ELSE 0 END AS n FROM checked GROUP BY request_id),
e AS (SELECT request_id, CAST(unnest(generate_series(start_date, start_date + days - 1, INTERVAL 1 DAY)) AS DATE) AS event_date
      FROM load_requests WHERE days >= 1),
o AS (SELECT request_id, event_date, count(*) AS ok_loads, CASE WHEN count(loaded_rows) = count(*) THEN sum(loaded_rows)::BIGINT END AS reported
      FROM (""" + LOAD_ATTEMPT_OUTCOMES_SQL + """) WHERE ok GROUP BY request_id, event_date),
j AS (SELECT e.*, coalesce(t.n, 0) AS expected_rows, coalesce(ok_loads, 0) AS ok_loads,
             CASE WHEN ok_loads IS NULL THEN 0 ELSE reported END AS reported_rows
      FROM e LEFT JOIN t USING (request_id) LEFT JOIN o USING (request_id, event_date))
SELECT *, reported_rows - expected_rows AS diff FROM j
"""
