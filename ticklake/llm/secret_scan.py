"""Secrets in texts, found through a trigram index.

Each rule is a regular expression. The trigrams that every match must hold are
derived from it as a Boolean query; postings of those trigrams say which texts
a rule can match at all, and only these run the expression. A rule without
mandatory trigrams, such as a long run of hexadecimal digits, scans every text.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from ticklake.llm.neighbours import row_key


class Rule(NamedTuple):
    """A pattern; a match counts when its ``group`` has at least ``least`` characters.

    ``rest`` goes on behind the pattern as far as it matches and asks for no trigram.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    rest: str = ""


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)
#: Published shapes of keys and tokens that the base rules do not name.
MORE_RULES = (
    # The key runs to its END line. Without one, lines of key characters belong to it.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
         rest=r"(?:[A-Za-z0-9+/=\s:,-]*?-----END [A-Z ]*PRIVATE KEY-----|(?:\s*[A-Za-z0-9+/=]{16,})*+)"),
    Rule("github", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"(xoxb|xoxp|xoxa|xoxr|xoxs)-[A-Za-z0-9-]+", 0, 20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 0, 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+[.]eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES
REPLACEMENT = "<secret>"


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match holds in full; empty if the pattern has none.

    Reads literal runs and groups of literal alternatives, in which ``x?`` may
    be absent. Anything else ends a run and adds no trigram, which only makes
    the query weaker.
    """
    pattern = re.sub(r"\[(?:\\.|[^\]\\])*\][*+?]?|\\x..[*+?]?|\\.[*+?]?", "\0", pattern.replace("[.]", "\0"))
    runs = []
    for piece in re.findall(r"[^\0()*+]*(?:\([^()]*\)[^\0()*+]*)*", pattern.replace("(?i:(", "(").replace("))", ")")):
        parts = [p[1:-1].split("|") if p[0] == "(" else [p] for p in re.findall(r"\([^()]*\)|[^()]+", piece)]
        written = {"".join(choice) for choice in product(*parts)}
        for optional in range(max((w.count("?") for w in written), default=0)):
            written = {form for w in written for form in (re.sub(r".\?", "", w, count=1), w.replace("?", "", 1))}
        runs.append([frozenset(w[i:i + 3].lower() for i in range(len(w) - 2)) for w in written])
    useful = [run for run in runs if all(run)]
    return sorted({frozenset().union(*choice) for choice in product(*useful)} - {frozenset()}, key=sorted)


def candidates(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``key`` and ``rules``: which indexed rules the text under each key can match.

    The postings hold one row for each text and trigram that some rule asks
    for; a choice of a rule's query is met when all its trigrams point to the
    text.
    """
    asked = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in asked.values() for choice in query for t in choice})
    lower = texts.select("key", F.lower("text").alias("text"))
    postings = lower.select("key", F.explode(F.array_compact(F.array(
        *[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))).alias("trigram"))
    found = postings.groupBy("key").agg(F.collect_set("trigram").alias("found"))  # at most one entry a trigram

    def met(query: list[frozenset[str]]) -> Column:
        return reduce(lambda a, b: a | b, [
            F.size(F.array_intersect("found", F.array(*map(F.lit, sorted(choice))))) == len(choice) for choice in query])

    kinds = F.array_compact(F.array(*[F.when(met(query), F.lit(kind)) for kind, query in asked.items() if query]))
    return found.select("key", kinds.alias("rules")).where(F.size("rules") > 0)


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's leftmost non-overlapping matches as (start, order, end, kind), in code points, end exclusive.

    A text is cut at the matches, so each match starts where the pieces and
    matches before it end.
    """
    whole = rule.pattern + rule.rest
    pattern = F.lit(whole)
    found = F.arrays_zip(
        F.transform(F.split(text, whole, -1), lambda x: F.length(x)).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda x: F.length(x)).alias("long"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda x: F.length(x)).alias("counted"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>").alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["long"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(x["counted"] >= rule.least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(found, start, step, lambda state: state["spans"])


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: every rule's matches in ``text``, by start and then by the rules' order.

    Null and empty texts hold none. Every row is returned once, repeated ones
    too; other columns stay as they are.
    """
    docs = documents.withColumn("_key", row_key("text"))
    texts = docs.select(F.col("_key").alias("key"), "text")
    chosen = candidates(texts, rules).withColumnRenamed("key", "_key").withColumnRenamed("rules", "_rules")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    spans = []
    for order, rule in enumerate(rules):
        if trigram_query(rule.pattern):
            able = F.array_contains("_rules", rule.kind)
        else:
            able = F.col("text").rlike(f"(?:{rule.pattern.rstrip('+')}){{{rule.least}}}")
        spans.append(F.when(able, rule_spans(F.col("text"), rule, order)).otherwise(none))
    return (docs.join(chosen, "_key", "left").withColumn("secrets", F.array_sort(F.concat(*spans)))
            .drop("_key", "_rules"))


def redact(text: Column, secrets: Column) -> Column:
    """The text with each found secret, or run of overlapping ones, replaced by ``<secret>``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] < state["at"], state["out"])
                        .otherwise(F.concat(state["out"], gap, F.lit(REPLACEMENT))).alias("out"))

    done = F.aggregate(secrets, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, done).otherwise(text)


def span_list(secrets: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: the number of matches of each base rule, a digest of their places, and all spans."""
    found = find_secrets(documents.select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    return found.select("doc_id", *[count(rule.kind) for rule in BASE_RULES],
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))
