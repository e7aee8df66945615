"""Benchmark items that stand inside documents, by MinHash containment search.

An item is contained when a document holds at least ``threshold`` of the item's
distinct five-word sequences. An item of fewer words is one sequence and is
looked up among the document's runs of its own length. Jaccard similarity says little about a short item
in a long document, so the search is one-sided: an item is represented by its
smallest sequence hashes, and a document answers with all of its sequences.
Items are partitioned by size, which sets how many minima represent them: one
more than an item may miss. Beyond ``MOST_MINIMA`` a contained item is missed
only if all its minima are among the missing sequences, with probability
``(1 - threshold) ** MOST_MINIMA`` at most. Hits are verified on the full sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ticklake.llm.columns import put_back, set_aside
from ticklake.llm.neighbours import row_key
from ticklake.session import reliable_checkpoint

WORDS = 5
THRESHOLD = 0.8
MOST_MINIMA = 16
#: Most rows of item minima that are broadcast (about 32 bytes each); larger sets are shuffled.
BROADCAST_ROWS = 1_000_000


def word_list(text: Column) -> Column:
    """Words between white space, A-Z in lower case; none for a null or blank text."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), upper, lower), r"[\x20\x09-\x0D]+"), "")


def sequences(words: Column, make, lengths: tuple[int, ...] = (WORDS,)) -> Column:
    """``make`` applied to every run of five words, or of each of ``lengths``; a shorter text is one run, an empty one has none."""
    def runs(w: Column, length: int) -> Column:
        last = F.greatest(F.size(w) - length, F.lit(0))
        return F.transform(F.when(F.size(w) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>")),
                           lambda i: make(*[F.get(w, i + k) for k in range(length)]))

    def every(w: Column) -> Column:
        return runs(w, lengths[0]) if len(lengths) == 1 else F.concat(*[runs(w, n) for n in lengths])

    return F.transform(F.array(words), every)[0]  # the words are split once, not for every run


def _joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def contained_items(texts: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``key``, ``item_id``, ``n_shared``, ``n_item``, ``containment`` of every item that a text contains.

    ``texts`` has ``key`` (equal for equal texts) and ``text``; ``items`` has
    ``item_id`` and ``text``. Blank items are never contained. Items under the
    same id are told apart by their text.
    """
    wanted = (items.select("item_id", word_list(F.col("text")).alias("words")).where(F.size("words") > 0)
              .select("item_id", F.least(F.size("words"), F.lit(WORDS)).alias("length"),
                      F.array_distinct(sequences(F.col("words"), _joined)).alias("item_set"),
                      F.array_distinct(sequences(F.col("words"), F.xxhash64)).alias("hashes")).distinct())
    allowed = F.floor(F.size("hashes") * (1 - threshold) + 1e-9).cast("int")
    minima = F.slice(F.array_sort(F.transform("hashes", lambda h: F.struct(F.xxhash64(h).alias("rank"), h.alias("h")))),
                     F.lit(1), F.least(allowed + 1, F.lit(MOST_MINIMA)))
    wanted = reliable_checkpoint(wanted.withColumn("item_key", row_key("item_id", "item_set"))
                                 .withColumn("minima", F.transform(minima, lambda m: m["h"])).drop("hashes"))
    signatures = wanted.select("item_key", F.explode("minima").alias("h"))
    small = signatures.count() <= BROADCAST_ROWS
    lengths = (WORDS, *sorted(r["length"] for r in wanted.where(F.col("length") < WORDS).select("length").distinct().collect()))
    told = texts.select("key", F.explode(sequences(word_list(F.col("text")), F.xxhash64, lengths)).alias("h"))
    hits = (told.join(F.broadcast(signatures) if small else signatures, "h")
            .select("key", "item_key").distinct())
    pairs = hits.join(wanted.drop("minima"), "item_key")
    shared = F.size(F.array_intersect(sequences(word_list(F.col("text")), _joined, lengths), "item_set"))
    return (texts.select("key", "text").join(pairs, "key")
            .select("key", "item_id", shared.alias("n_shared"), F.size("item_set").alias("n_item"))
            .withColumn("containment", F.col("n_shared") / F.col("n_item"))
            .where(F.col("n_shared") >= threshold * F.col("n_item") - 1e-9).distinct())


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains, with the share of the item found."""
    docs = documents.select("doc_id", "text", row_key("text").alias("key"))
    found = contained_items(docs, benchmark)
    return docs.select("doc_id", "key").join(found, "key").select(
        "doc_id", "item_id", "n_shared", "n_item", "containment").distinct()


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item; rows without text stay."""
    found = contained_items(documents.select("text", row_key("text").alias("key")), benchmark)
    clean = set_aside(documents).withColumn("_key", row_key("text")).join(
        found.select(F.col("key").alias("_key")).distinct(), "_key", "left_anti")
    return put_back(clean, documents)
