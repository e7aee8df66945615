"""Carry a table's other columns past operations that add columns of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

USED = ("doc_id", "text")


def set_aside(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one struct, where their names cannot clash."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in USED]
    return documents.select(*USED, F.struct(*others, F.lit(0).alias("_")).alias("_others"))


def put_back(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """The columns of ``documents``, in their order, from rows that ``set_aside`` made."""
    return rows.select(*[F.col(c) if c in USED else F.col(f"_others.`{c}`").alias(c) for c in documents.columns])
