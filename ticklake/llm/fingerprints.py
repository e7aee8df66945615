"""Merkle fingerprints of documents: equal roots mean equal texts, differing branches show where texts differ.

A text is a tree of sections (parted by blank lines), paragraphs (lines) and
clauses. Every node's hash covers its children's hashes, and the fingerprint
writes the tree down: the root, then each section with its paragraphs and
clauses. Separators stay inside the clauses or follow from the tree's shape, so
texts that differ in white space alone have different roots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ticklake.llm.neighbours import beside, row_key, with_neighbours

#: A clause ends behind punctuation that white space follows.
CLAUSE_END = r"(?<=[.,;:!?])(?=\s)"


def _hash(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def fingerprint(text: Column) -> Column:
    """``root|section/paragraph:clause,clause/...|section...``, all hexadecimal; a null text counts as empty."""
    def paragraph(line: Column) -> Column:
        clauses = F.concat_ws(",", F.transform(F.split(line, CLAUSE_END), _hash))
        return F.concat(_hash(clauses), F.lit(":"), clauses)

    def section(block: Column) -> Column:
        paragraphs = F.concat_ws("/", F.transform(F.split(block, "\n"), paragraph))
        return F.concat(_hash(paragraphs), F.lit("/"), paragraphs)

    sections = F.concat_ws("|", F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section))
    return F.concat(F.substring(F.sha2(sections, 256), 1, 32), F.lit("|"), sections)


def likeness(a: Column, b: Column) -> Column:
    """Share of tree nodes that two fingerprints have in common (0 to 1); 1 for equal roots."""
    def nodes(print_: Column) -> Column:
        return F.array_distinct(F.split(F.substring(print_, 34, 2**31 - 1), "[|/:,]"))

    return F.when(F.substring(a, 1, 32) == F.substring(b, 1, 32), F.lit(1.0)).otherwise(
        2.0 * F.size(F.array_intersect(nodes(a), nodes(b))) / (F.size(nodes(a)) + F.size(nodes(b))))


def differing_paragraphs(a: Column, b: Column) -> Column:
    """Positions (from 0) of the paragraphs of ``a`` that no paragraph of ``b`` equals."""
    def paragraphs(print_: Column) -> Column:
        return F.regexp_extract_all(print_, F.lit("([0-9A-F]+):"), F.lit(1))

    numbered = F.transform(paragraphs(a), lambda p, i: F.struct(i.alias("i"), p.alias("p")))
    return F.transform(F.filter(numbered, lambda x: ~F.array_contains(paragraphs(b), x["p"])), lambda x: x["i"])


def edit_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited form of it, and compare both with the original.

    The edit replaces the last half of the text (rounded down) by as many
    characters from the start of the next document in descending ``doc_id``
    order; the last document is followed by the first. A document on its own
    follows itself. Repeated rows share one place in that order, and rows
    without an id come last. Returns one row per input row.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", row_key("doc_id", "text"))
    places = with_neighbours(docs.select("doc_id", "key").distinct(), ["doc_id", "key"], ["doc_id", "key"])
    highest = docs.agg(F.max(F.struct("doc_id", "key"))["key"]).head()[0]
    follows = places.select("key", F.coalesce(F.col("before")["key"], F.lit(highest)).alias("other_key"))
    following = F.col("other")["text"]
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(following, F.lit(1), half))
    prints = (beside(docs, follows, ["text"])
              .select("doc_id", "text", following.alias("next_text"), edited.alias("edited"))
              .select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                      fingerprint(F.col("text")).alias("fingerprint"),
                      fingerprint(F.col("edited")).alias("edited_fingerprint"),
                      fingerprint(F.col("next_text")).alias("next_fingerprint")))
    return prints.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                         likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
