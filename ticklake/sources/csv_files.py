"""Reading trade CSV files with positional columns and no schema inference.

Spark's CSV source does the file handling: input splits, line endings, the
header line of each file and blank lines. It is asked for whole lines (a
separator that never occurs, quoting off, spaces kept), and each line is then
split, typed and checked exactly as the line-table loader does, so both
routes accept and reject the same lines, except that the CSV source skips
lines holding only spaces, which the line-table loader rejects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from ticklake.operators.csv_ingest import CSV_FIELD_TYPES, separator_pattern, type_fields

# A character that never occurs in a text file, used as the reader's field
# separator so that every line arrives as one field.
_WHOLE_LINE = "\u0001"


def read_trade_lines(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The data lines of delimited files (``line``, ``source_file``), header lines skipped."""
    return (spark.read.schema("line string")
            .option("sep", _WHOLE_LINE).option("header", header).option("enforceSchema", True)
            .option("quote", "\u0000").option("escape", "\u0000").option("nullValue", _WHOLE_LINE)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(path)
            .select(F.coalesce("line", F.lit("")).alias("line"),
                    F.col("_metadata.file_path").alias("source_file")))


def read_trade_csv(spark: SparkSession, path: str, columns: Sequence[str] | str, sep: str = ",",
                   header: bool = True) -> DataFrame:
    """Read delimited trade files: fields bind by position to ``columns``.

    ``columns`` is a list of field names, or a comma list (spaces around the
    names are ignored). Header names play no part; ``header`` only skips the
    first line of each file. Returns ``source_file``, ``reason`` (null,
    ``field_count`` or ``bad_number``) and the eight typed trade fields.
    """
    names = [c.strip() for c in (columns.split(",") if isinstance(columns, str) else columns)]
    lines = read_trade_lines(spark, path, header)
    split = F.split("line", separator_pattern(F.lit(sep)), -1)
    fields = lines.select("source_file", F.explode(F.array(split)).alias("_fields"))
    picks = [(F.try_element_at("_fields", F.lit(names.index(n) + 1)) if n in names
              else F.lit(None).cast("string")).alias(f"_raw_{n}") for n in CSV_FIELD_TYPES]
    staged = fields.select("source_file", (F.size("_fields") == F.lit(len(names))).alias("_count_ok"), *picks)
    return type_fields(staged, ["source_file"])


def file_bytes(spark: SparkSession, path: str) -> DataFrame:
    """Size in bytes of each file under ``path`` (``path``, ``length``).

    The binary-file source lists the files; selecting only the length and
    path leaves the file contents unread.
    """
    return spark.read.format("binaryFile").load(path).select("path", "length")
