"""Table readers.

Tables are Parquet datasets named ``<name>.parquet`` inside a data folder, or
catalog tables. Readers stay lazy so that Catalyst pushes filters and column
pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_trades(spark: SparkSession, source: str) -> DataFrame:
    """Scan a trade table chosen by name: a catalog table, or a Parquet path.

    A source containing a slash is treated as a path; anything else must be a
    table or view known to the session catalog.
    """
    if "/" in source:
        return spark.read.parquet(source)
    return spark.table(source)
