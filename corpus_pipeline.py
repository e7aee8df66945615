"""From raw documents to token ids: the stages that prepare a training corpus.

Toxic documents go, one document of each group of near-duplicates stays,
documents that hold benchmark items go, secrets are blanked out, and the rest is
encoded. Each stage's result is written as Parquet below ``spark.checkpoint.dir``
and read again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from ticklake.llm import decontaminate, near_duplicates, pieces, secret_scan, toxicity
from ticklake.llm.columns import put_back, set_aside
from ticklake.llm.jobs import tokenizer_file
from ticklake.session import fresh_path
from ticklake.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model calls clean."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return put_back(toxicity.score_texts(set_aside(docs), model).where("score < 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word sequences agree to 80 %."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in the text and ``n_chars`` counted anew."""
    found = secret_scan.find_secrets(set_aside(docs))
    clean = put_back(found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets"))), docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document."""
    return pieces.encode_documents(docs.select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", "piece_ids", "n_pieces", "restored")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", blank_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        where = fresh_path(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(where)
        docs = spark.read.parquet(where)
    return docs
