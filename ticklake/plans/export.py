"""Export trades as CSV files by day, in the form that the CSV load accepts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ticklake.schemas import CSV_FIELD_TYPES, TRADE_COLUMNS

#: First line of every file.
HEADER = ",".join(CSV_FIELD_TYPES)


def _not_exportable() -> Column:
    """Why no unquoted line can hold a trade; null if one can."""
    texts = [F.col(name).rlike("[,\r\n]") for name, kind in CSV_FIELD_TYPES.items() if kind == "string"]
    numbers = [F.isnan(name) | (F.abs(name) == float("inf")) for name, kind in CSV_FIELD_TYPES.items() if kind == "double"]
    reason = F.lit(None).cast("string")
    for name, tests in (("not_finite", numbers), ("separator_in_text", texts)):
        for test in tests:
            reason = F.when(test, F.lit(name)).otherwise(reason)
    return reason


def export_trades(trades: DataFrame, path: str) -> DataFrame:
    """Write CSV files to ``path``/files, parted by ``event_date``, and return their data lines.

    Fields are separated by commas, without quotes; null and empty text are both
    an empty field. Trades that such a line can't hold go to ``path``/left-out
    with a ``reason``. ``path`` must be unused. A day's files are loaded again
    with ``load_csv_files``.
    """
    judged = trades.withColumn("reason", _not_exportable())
    judged.where("reason IS NOT NULL").select(*TRADE_COLUMNS, "reason").write.parquet(f"{path}/left-out")
    # A line that starts with the comment sign would be quoted, so the sign is one that no field holds.
    judged.where("reason IS NULL").select("event_date", *CSV_FIELD_TYPES).hint("rebalance", "event_date") \
        .write.partitionBy("event_date").option("comment", "\r").csv(
            f"{path}/files", header=True, quote="", emptyValue="", nullValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return exported_lines(trades.sparkSession, path)


def exported_lines(spark: SparkSession, path: str) -> DataFrame:
    """The data lines that ``export_trades`` wrote to ``path``, with their day."""
    day = F.regexp_extract("_metadata.file_path", "/event_date=([^/]+)/[^/]+$", 1).cast("date")
    return spark.read.text(f"{path}/files", recursiveFileLookup=True) \
        .where(F.col("value") != HEADER).select(day.alias("event_date"), F.col("value").alias("line"))
