"""Distances between sources against a plain-Python version, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_rows_equal, rows_of
from ticklake.llm.source_divergence import _terms, joint_excess, source_divergence

SCHEMA = "doc_id long, lang string, source string, text string, term string, place string"  # the last two clash


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def difference(p: int, q: int) -> int:
    return (p - q) ** 2 // (p + q)


def expected(rows: list[tuple], least: int, top: int = 10) -> list[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang, held in documents.items():
        kept = [term for term, n in held.items() if n >= least]
        here = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(count: Counter) -> dict:
            total = sum(count[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10**9 * (count[term] + 2) // total for term in kept}

        by, all_ = {source: shares(c) for source, c in here.items()}, shares(sum(here.values(), Counter()))
        for source, own in by.items():
            pairs = [(o, sum(difference(own[t], by[o][t]) for t in kept)) for o in by if o != source]
            marks = [(t, difference(own[t], all_[t])) for t in kept if here[source][t] and own[t] > all_[t]]
            for part, items, most in (("pair", pairs, None), ("term", marks, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)]
    return out


@pytest.mark.parametrize("sources, least", [(5, 3), (70, 2), (3, 1000)])
def test_matches_brute_force(spark, sources, least):
    """Few and many sources, and a language without any kept term."""
    pick = random.Random(sources)
    words = ["Wort%s" % "abcdefghijklmnopqrstuvwxyz"[k % 26] * (1 + k // 26) for k in range(60)] + ["é", "É", "日本", "x1y", "It's"]
    rows = [(k, pick.choice(["de", "fr", None]), f"s{pick.randrange(sources)}", " ".join(pick.choices(words, k=pick.choice([0, 3, 40]))), "t", "p")
            for k in range(400)]
    rows += [(None, "de", None, None, None, None), (1, "only", "one", "!!", None, None), rows[0], rows[0],
             (9, "fr", "s1", "lang " * 300_000, None, None)]
    assert_rows_equal(rows_of(source_divergence(spark.createDataFrame(rows, SCHEMA), min_documents=least)), expected(rows, least))


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_quadtree_skips_nothing_that_counts():
    pick = np.random.default_rng(1)
    shares = np.where(pick.random((23, 1500)) < 0.02, pick.integers(1, 10**9, (23, 1500)), 0)
    absent = pick.integers(1, 1000, 23)
    found, full = joint_excess(shares, absent), np.where(shares > 0, shares, absent[:, None])
    for a in range(23):
        for b in range(a + 1, 23):
            whole = sum(difference(int(p), int(q)) for p, q in zip(full[a], full[b]))
            assert found[a, b] == whole - 1500 * difference(int(absent[a]), int(absent[b]))


def test_terms_are_whole_across_slices():
    text = ("Abc déf-" * 50).encode()
    assert [t for part in _terms(text, size=7) for t in part] == ["abc".encode(), "déf".encode()] * 50
