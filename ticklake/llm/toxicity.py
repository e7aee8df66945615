"""Toxicity by multiple-instance learning: sentences are scored, but only documents are labelled.

A document is a bag of sentences. Each sentence with telling words or word
beginnings gets a logistic score from them. Weights are fitted to document
labels alone, by the noisy-or of a document's sentences: the chance that at
least one is toxic. Afterwards the sentence scores show where a text offends,
and a document scores as its most toxic sentence does. The noisy-or would not
do there: small chances add up, so every long text would count as toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

#: Most labelled documents that the classifier is fitted on, chosen by a hash of their id.
MOST_DOCUMENTS = 20_000
#: Least log-likelihood ratio (G) between a feature and the label for the feature to count.
LEAST_G = 20.0
#: Entries of a task's word cache before it starts anew.
CACHE_WORDS = 1_000_000
WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")


class Model(NamedTuple):
    """Feature weights, and the intercept of the score of a sentence with features."""

    weights: dict[str, float]
    bias: float


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings of four to eight letters, which inflected forms share."""
    return ["=" + word, *(word[:n] for n in range(4, 9) if len(word) >= n)]


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text, modulo ``folds``, is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def _feature_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            for feature in {f for w in set(WORD.findall(text.lower())) for f in word_features(w)}:
                counts.setdefault(feature, [0, 0])[toxic] += 1
        yield pd.DataFrame([(f, n, p) for f, (n, p) in counts.items()], columns=["feature", "clean", "toxic"])


def _g_statistic(clean: Column, toxic: Column, n_clean: int, n_toxic: int) -> Column:
    """Log-likelihood ratio of the 2x2 table of feature against label."""
    total, seen = n_clean + n_toxic, clean + toxic

    def cell(count: Column, row: Column, column: int) -> Column:
        return F.when(count > 0, count * F.log(count * total / (row * column))).otherwise(0.0)

    return 2 * (cell(clean, seen, n_clean) + cell(toxic, seen, n_toxic)
                + cell(n_clean - clean, total - seen, n_clean) + cell(n_toxic - toxic, total - seen, n_toxic))


def fit_noisy_or(bags: pd.DataFrame, n_features: int, steps: int = 250, rate: float = 0.1,
                 penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept that maximise the likelihood of document labels (Adam, L2 penalty).

    ``bags`` has ``toxic`` and ``sentences`` (a list of feature-number lists, one
    for each sentence with features) for each document.
    """
    sentence_bag, entry_sentence, entry_feature = [], [], []
    for bag, sentences in enumerate(bags["sentences"]):
        for features in sentences:
            entry_sentence += [len(sentence_bag)] * len(features)
            entry_feature += list(features)
            sentence_bag.append(bag)
    rows, cols, owner = (np.array(x, dtype=np.int64) for x in (entry_sentence, entry_feature, sentence_bag))
    label = bags["toxic"].to_numpy(float)
    at = np.append(np.zeros(n_features), -5.0)
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        z = at[-1] + np.bincount(rows, at[:-1][cols], minlength=len(owner))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(label))
        score = np.clip(-np.expm1(clean), 1e-9, 1)
        pull = np.where(label > 0, (1 - score) / score, -1.0)  # d log-likelihood / d(-log of the clean chance)
        by_sentence = pull[owner] * p
        gradient = np.append(np.bincount(cols, by_sentence[rows], minlength=n_features),
                             by_sentence.sum()) / len(label) - penalty * np.append(at[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        at = at + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return at[:-1], float(at[-1])


def train(documents: DataFrame, labels: DataFrame, most_documents: int = MOST_DOCUMENTS) -> Model:
    """Fit on labelled documents outside the held-out fold, ``most_documents`` of them at most.

    Rows without an id, text or label are left out; a document labelled both
    ways counts as toxic. Without documents of both kinds every score is 0.
    """
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    usable = known.where(~held_out(F.col("doc_id")))
    n = usable.count()
    if n > most_documents:
        usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < int(most_documents * 0.95))
    sample = documents.select("doc_id", "text").where(F.col("text").isNotNull()).join(usable, "doc_id").select("text", "toxic")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Model({}, -30.0)
    counts = (sample.mapInPandas(_feature_counts, "feature string, clean long, toxic long")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    telling = counts.where(F.col("clean") + F.col("toxic") >= 3).where(
        _g_statistic(F.col("clean"), F.col("toxic"), sizes[0], sizes[1]) >= LEAST_G)
    features = {r["feature"]: k for k, r in enumerate(telling.select("feature").orderBy("feature").collect())}

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, list[int]] = {}
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found = []
                for sentence in SENTENCE.findall(text.lower()):
                    own = []
                    for word in set(WORD.findall(sentence)):
                        if word not in seen:
                            seen[word] = [features[f] for f in word_features(word) if f in features]
                        own += seen[word]
                    if own:
                        found.append(own)
                rows.append((toxic, found))
            yield pd.DataFrame(rows, columns=["toxic", "sentences"])

    data = sample.mapInPandas(bags, "toxic int, sentences array<array<int>>").toPandas()
    weights, bias = fit_noisy_or(data, len(features))
    return Model({f: float(weights[k]) for f, k in features.items()}, bias)


def score_texts(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1) and ``offending``: start, end and score of each sentence that is more likely toxic than not.

    ``score`` is that of the most toxic sentence. Texts without a telling word,
    null and empty ones score 0. Other columns and repeated rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a weight for each telling feature

    @F.pandas_udf("score double, offending array<struct<start:int,end:int,score:double>>")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, bias = shared.value
        seen: dict[str, float] = {}
        for texts in parts:
            scores, places = [], []
            for text in texts:
                worst, found = 0.0, []
                for part in SENTENCE.finditer(text or ""):
                    z = 0.0
                    for word in set(WORD.findall(part[0].lower())):
                        weight = seen.get(word)
                        if weight is None:
                            if len(seen) >= CACHE_WORDS:
                                seen.clear()
                            weight = seen[word] = sum(weights.get(f, 0.0) for f in word_features(word))
                        z += weight
                    if z:
                        chance = float(np.exp(-np.logaddexp(0, -z - bias)))
                        worst = max(worst, chance)
                        if z + bias > 0:
                            found.append({"start": part.start(), "end": part.end(), "score": chance})
                scores.append(worst)
                places.append(found)
            yield pd.DataFrame({"score": scores, "offending": places})

    return (documents.withColumn("_scored", score("text"))
            .withColumns({"score": F.col("_scored.score"), "offending": F.col("_scored.offending")}).drop("_scored"))


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that never saw the held-out fifth."""
    scored = score_texts(documents.select("doc_id", "text"), train(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
