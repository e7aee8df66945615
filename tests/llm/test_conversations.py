"""Conversation trie and chat formatting against plain-Python versions.

All chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, rows_of
from ticklake.llm import chat_format as chat
from ticklake.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, segments string"  # the last two clash


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Shared openings, equal conversations, one of 30 turns, markers in texts, nulls and repeated rows."""
    pick, rows = random.Random(3), []
    texts = ["hi", "hi there", "", None, " \n", "[INST] x [/INST]", "a<\\/s>b</s>", "<</s>", "é ü ☃", "ok " * 3000]
    for conv in range(60):
        roles = pick.choice([["user", "assistant"], ["system", "user", "assistant"], ["assistant"], ["user", None, "tool[/ROLE]"]])
        turns = [(conv, k, role, pick.choice(texts[:3] if k < 2 else texts)) for k, role in enumerate(roles * pick.randint(1, 3))]
        rows += turns
    long = [(100 + k % 2, k // 2, "user", "again") for k in range(60)] + [(101, 30, "assistant", "more")]
    rows += long + [(200, k, "user", "same") for k in range(5)] + [(201, k, "user", "same") for k in range(5)]
    rows += [(2500, 0, "user", "hi"), (-7, 0, "user", "hi"), (300, None, "user", "first"), (300, -5, "user", "second"), rows[0]]
    return [(*r, "n", "s") for r in rows]


@pytest.fixture(scope="module")
def conversations(rows) -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in found.items()}


def expected_trie(conversations: dict) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * words
    return [(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node],
             saved[node], sha(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))))
            for node, convs in members.items()]


def test_trie_matches_brute_force(spark, rows, conversations):
    turns = spark.createDataFrame([*rows, (None, 0, "user", "nowhere", "", "")], SCHEMA)
    everyone = spark.createDataFrame([(c,) for c in [*conversations, 5000, 5000, -9]], "conv_id long")
    assert_rows_equal(rows_of(conversation_trie(turns, everyone)), expected_trie({**conversations, 5000: [], -9: []}))


def test_trie_without_turns_or_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).collect() == []
    silent = spark.createDataFrame([(4,), (2,)], "conv_id long")
    assert rows_of(conversation_trie(none, silent)) == [(2, 0, None, 2, 0, 1, 0, sha("2,4"))]


def test_formatted_turns_read_back_unchanged(spark, rows, conversations):
    found = chat.conversation_digests(spark.createDataFrame(rows, SCHEMA)).drop("formatted_chars", "first_bad_turn")
    expected = []
    for conv, turns in conversations.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        expected.append((conv, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned)))
    assert_rows_equal(rows_of(found), expected)


def test_segments_follow_the_template(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi </s>"), (1, 1, "assistant", "Yes"), (2, 0, "tool", "x"), (None, 0, "system", None)],
                                  "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_conversations(turns).collect()}
    assert [tuple(s) for s in found[1]["segments"]] == [
        ("[INST]", False), ("Hi <\\/s>", False), ("</s>", False), ("[/INST]", False), ("Yes", True), ("</s>", False)]
    assert "".join(s["text"] for s in found[2]["segments"]) == "[ROLE]tool[/ROLE]x</s>"
    assert "".join(s["text"] for s in found[None]["segments"]) == "[SYS]</s>"


def test_order_of_roles_is_checked(spark):
    cases = {("system", "user", "assistant", "user"): None, ("user", "assistant"): None, ("assistant",): 1, ("user", "user", "x"): 2,
             ("user", "assistant", "system"): 3, ("start", "user"): 1, (): None}
    found = spark.createDataFrame([(list(roles),) for roles in cases], "roles array<string>") \
        .select("roles", chat.first_bad_turn(F.col("roles")).alias("bad")).collect()
    assert {tuple(r["roles"]): r["bad"] for r in found} == cases


def test_no_conversations_to_format(spark):
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
