"""The prefix trie of conversations: which openings are shared, by how many, and what sharing them saves.

Each turn becomes an id (a hash of role and text, with the text's word count),
and a conversation becomes rows of ``BLOCK`` positional id columns. One SQL
ROLLUP over these columns aggregates the prefixes of every length together, and
``grouping_id`` tells their lengths. A long conversation goes on in further
rows, grouped by the node that its earlier turns lead to, so all blocks are
aggregated at once.

Subtree figures need no walk through the tree. The conversation with the
smallest id stands for a node and for all its own later nodes. So a
conversation repeats others exactly up to the first node that it stands for,
and sums over a node's members give the sums over its subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from ticklake.session import fresh_path

#: Positional turn columns in a row.
BLOCK = 4
#: Conversation ids whose list is hashed as one piece.
IDS_A_PIECE = 1000
WORD = r"[^\x20\x09-\x0D]+"

_SLOTS = range(BLOCK)
_NODES_SQL = f"""
SELECT block, prior, {", ".join(f"t{k}" for k in _SLOTS)}, {BLOCK} - bit_count(grouping_id()) AS level,
       count(*) AS n_convs, min(conv_id) AS conv_id, max(n_turns) AS longest,
       sum(repeated) AS repeated, min_by(repeated, conv_id) AS own_repeated, sum(leaf) AS n_leaves
FROM {{blocks}} GROUP BY block, prior, ROLLUP({", ".join(f"t{k}" for k in _SLOTS)})
"""


def _mixed(turn: Column, position: Column) -> list[Column]:
    """Two hashes of a turn id and its position; a prefix is known by their exclusive ors."""
    return [F.xxhash64(F.lit(seed), position.cast("long"), turn["a"], turn["b"]) for seed in (0, 1)]


def turn_blocks(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Rows of ``BLOCK`` turn ids ``t0``, ``t1``, ... with the node that earlier turns lead to (``prior``).

    ``conversations`` lists conversations that may have no turn at all.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "t")
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("conv_id")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.struct(F.xxhash64(F.lit(0), role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                       F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    placed = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", turn_id.alias("t")) \
        .withColumn("at", F.row_number().over(order) - 1)
    a, b = _mixed(F.col("t"), F.col("at"))
    placed = placed.select(
        "conv_id", "at", "t", F.count("*").over(whole).alias("n_turns"), F.sum("t.words").over(whole).alias("n_words"),
        F.struct(*[F.coalesce(c.over(before), F.lit(0)).alias(name) for c, name in (
            (F.bit_xor(a), "a"), (F.bit_xor(b), "b"), (F.sum("t.words"), "words"))]).alias("prior"))
    slot = F.col("at") % BLOCK
    blocks = placed.groupBy("conv_id", F.floor(F.col("at") / BLOCK).alias("block")).agg(
        F.first("n_turns").alias("n_turns"), F.first("n_words").alias("n_words"),
        F.max(F.when(slot == 0, F.col("prior"))).alias("prior"),
        *[F.max(F.when(slot == k, F.col("t"))).alias(f"t{k}") for k in _SLOTS])
    if conversations is None:
        return blocks
    silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct() \
        .join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
    nothing = F.lit(0).cast("long")
    return blocks.unionByName(silent.select(
        "conv_id", nothing.alias("block"), nothing.alias("n_turns"), nothing.alias("n_words"),
        F.struct(*[nothing.alias(c) for c in ("a", "b", "words")]).alias("prior")), allowMissingColumns=True)


def _with_places(rows: DataFrame) -> DataFrame:
    """Add the ``node`` that a row's turns lead to, the ``parent`` before its last turn, and the words up to there."""
    mixed = [_mixed(F.col(f"t{k}"), F.col("block") * BLOCK + k) for k in _SLOTS]
    node, parent = [], []
    for half, name in enumerate(("a", "b")):
        hashes = [F.when(F.col(f"t{k}").isNotNull(), mixed[k][half]) for k in _SLOTS]
        all_, last = F.col(f"prior.{name}"), F.coalesce(*reversed(hashes))
        for h in hashes:
            all_ = all_.bitwiseXOR(F.coalesce(h, F.lit(0)))
        node.append(all_.alias(name))
        parent.append(all_.bitwiseXOR(last).alias(name))
    words = F.col("prior.words")
    for k in _SLOTS:
        words = words + F.coalesce(f"t{k}.words", F.lit(0))
    last_words = F.coalesce(*[F.col(f"t{k}.words") for k in reversed(_SLOTS)], F.lit(0))
    return rows.withColumns({"node": F.struct(*node), "parent": F.struct(*parent), "words_before": words - last_words})


def _nodes(blocks: DataFrame) -> DataFrame:
    """One row per node with aggregates over its members."""
    found = blocks.sparkSession.sql(_NODES_SQL, blocks=blocks)
    ids = F.array(*[F.col(f"t{k}") for k in _SLOTS])
    # A conversation that ends inside a block leaves null ids, and a block's empty prefix is the block before.
    real = F.when(F.col("level") == 0, F.col("block") == 0).otherwise(F.get(ids, F.col("level") - 1).isNotNull())
    return _with_places(found.where(real)).withColumn("depth", F.col("block") * BLOCK + F.col("level"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's id list, whose pieces come one after another."""
    node, running = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
            if (a, b) == node:
                running.update(b",")
            else:
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (a, b), hashlib.sha256()
            running.update(ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, running.hexdigest())], columns=["a", "b", "ends_sha256"])


def end_digests(blocks: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids, in ascending order, of the conversations that end at each ``node``.

    Equal conversations can be very many. Their ids are joined to pieces of at
    most ``IDS_A_PIECE`` first, and one pass over the pieces feeds the hash.
    """
    last = _with_places(blocks.where(F.col("n_turns") <= (F.col("block") + 1) * BLOCK))
    pieces = last.groupBy("node.a", "node.b", F.floor(F.col("conv_id") / IDS_A_PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece") \
        .mapInPandas(_digests, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of conversations, from the empty one (``depth`` 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left out. Turns come in order of ``turn``, null first, and turns under one
    number in a fixed order by their content. Repeated rows are turns of their
    own, a null role or text is empty, and turns without a ``conv_id`` belong to
    no conversation. ``conversations`` may name conversations without turns.

    The opening that a row stands for is the first ``depth`` turns of
    conversation ``conv_id``, its smallest member. ``n_convs`` counts members,
    ``n_children`` the different next turns, ``n_leaves`` the openings below (or
    here) that nothing continues, and ``saved_tokens`` the words that need not be
    processed again when openings from here on are processed once.
    ``ends_sha256`` covers the ids of the conversations that end here.
    """
    spark = turns.sparkSession
    work = fresh_path(spark, "conversation-trie")
    turn_blocks(turns, conversations).write.parquet(f"{work}/blocks")
    blocks = spark.read.parquet(f"{work}/blocks")

    nothing = F.lit(0).cast("long")
    first = _nodes(blocks.withColumns({"repeated": nothing, "leaf": nothing}))
    stands = first.groupBy("conv_id").agg(
        F.min("words_before").alias("repeated"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    known = blocks.join(stands, "conv_id", "left").withColumns({
        "repeated": F.coalesce("repeated", "n_words"), "leaf": F.coalesce("leaf", nothing)})
    _nodes(known).select(
        "node", "parent", "conv_id", F.col("depth").cast("long").alias("depth"), "n_convs", "n_leaves",
        (F.col("repeated") - F.col("own_repeated") - (F.col("n_convs") - 1) * F.col("words_before")).alias("saved_tokens")
    ).write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").join(children, "node", "left").join(end_digests(blocks), "node", "left") \
        .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", nothing).alias("n_children"),
                "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
