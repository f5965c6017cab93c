"""Quality scores from trusted good documents and unlabelled web text.

Positive-unlabelled learning: with a class prior p, the risk of a scorer g is
``p E_pos[l(g)] + max(0, E_unl[l(-g)] - p E_pos[l(-g)])``. With the squared loss and a linear g,
both expectations depend on the data only through feature means and second moments, so the risk is
minimised exactly over all documents after one distributed summation; nothing is sampled. A small
ridge penalty only keeps the solution unique.

Features describe form, not topic: shares of marks and letter cases, repetition of words, pairs
and lines, and how the most common word dominates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written
from tidemark.llm.words import word_hashes

MARKS = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8)
RIDGE = 1e-5
N_FEATURES = len(MARKS) + 12


def features(text: str) -> np.ndarray:
    """Form of a text as numbers from 0 to 1; an empty text has only the constant."""
    out = np.zeros(N_FEATURES, np.float32)
    out[0] = 1
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words = word_hashes(text)
    if not len(raw) or not len(words):
        out[1] = len(raw) > 0
        return out
    counts = np.bincount(raw, minlength=256)
    n = len(words)
    letters = max(1, counts[65:91].sum() + counts[97:123].sum())
    distinct = np.unique(words, return_counts=True)[1]
    pairs = np.unique(words[1:] * np.uint64(31) + words[:-1])
    lines = text.split("\n")
    out[2:12] = (
        min(1, 2 * counts[65:91].sum() / letters), min(1, 10 * counts[48:58].sum() / len(raw)),
        counts[128:].sum() / len(raw), min(1, len(raw) / n / 40), 1 / np.sqrt(n),
        distinct.max() / n if n > 20 else 0, 1 - len(distinct) / n,
        1 - len(pairs) / (n - 1) if n > 1 else 0, np.mean(words[1:] == words[:-1]) if n > 1 else 0,
        1 - len(set(lines)) / len(lines))
    out[12:] = np.minimum(1, 4 * counts[MARKS] / n)
    return out


def featurize(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the features of its whole text; a null text counts as empty."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "x": [features(t) for t in batch["text"].fillna("")]})

    return docs.select("doc_id", "text").mapInPandas(describe, "doc_id long, x array<float>")


def _moments(rows: DataFrame) -> dict[int, np.ndarray]:
    """Sums of x x' over rows with ``part`` 0 (unlabelled) and 1 (trusted), added up in tasks first."""

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, N_FEATURES, N_FEATURES))
        for batch in batches:
            if len(batch):
                x, trusted = np.stack(batch["x"].to_numpy()).astype(float), batch["trusted"].to_numpy(bool)
                sums += (x.T @ x, x[trusted].T @ x[trusted])
        flat = sums.ravel()
        yield pd.DataFrame({"cell": np.arange(len(flat)), "value": flat})

    cells = rows.mapInPandas(total, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    sums = np.zeros(2 * N_FEATURES * N_FEATURES)
    for cell, value in cells.collect():
        sums[cell] = value
    return dict(enumerate(sums.reshape(2, N_FEATURES, N_FEATURES)))


def minimise_risk(unlabelled: np.ndarray, good: np.ndarray, prior: float) -> np.ndarray:
    """Weights with the least non-negative risk, given the mean x x' of unlabelled and good rows.

    The risk is the larger of two convex quadratics, the risk of the good class alone and the
    unclamped sum. Its minimum is that of a blend of both: the sum itself where the estimated risk
    of the bad class is not negative there, else the blend at which that risk is zero.
    """
    penalty = RIDGE * np.eye(N_FEATURES)
    penalty[0, 0] = 1e-9

    def least(blend: float) -> np.ndarray:
        moments = blend * unlabelled + (1 - blend) * prior * good + penalty
        return np.linalg.solve(moments, (1 + blend) * prior * good[0] - blend * unlabelled[0])

    def bad_risk(w: np.ndarray) -> float:
        of_all, of_good = ((w @ m @ w + 2 * w @ m[0] + 1) / 4 for m in (unlabelled, good))
        return of_all - prior * of_good

    low, high = 0.0, 1.0
    if bad_risk(least(high)) >= 0:
        return least(high)
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if bad_risk(least(middle)) >= 0 else (low, middle)
    return least(low)


def fit(rows: DataFrame, prior: float) -> np.ndarray:
    """Weights of the scorer that minimises the non-negative risk over ``rows`` (x, trusted)."""
    moments = _moments(rows)
    unlabelled, good = (moments[i] / max(1.0, moments[i][0, 0]) for i in (0, 1))
    return minimise_risk(unlabelled, good, prior)


def score_documents(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """Score every document: ``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for trusted good documents). Only labels of rows
    where ``usable``, a condition on ``doc_id``, holds are read, and only those documents count as
    unlabelled text. The class prior is the smoothed share of good documents among usable labels;
    with no labels it is one half and so is every score. Repeated documents keep one row each.
    """
    spark = docs.sparkSession
    rows = written(spark, featurize(docs), "quality-features")
    known = (labels.filter(usable & F.col("quality").isNotNull()).groupBy("doc_id")
             .agg(F.max("quality").alias("quality")))
    counts = known.agg(F.sum(F.col("quality")).alias("good"), F.count(F.lit(1)).alias("n")).first()
    good = counts["good"] or 0
    prior = (good + 1) / (counts["n"] + 2)
    weights = fit(rows.filter(usable).join(known.filter("quality = 1"), "doc_id", "left")
                  .select("x", F.col("quality").isNotNull().alias("trusted")), prior) if good else np.zeros(N_FEATURES)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                value = np.clip((np.stack(batch["x"].to_numpy()) @ weights + 1) / 2, 0, 1)
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": value,
                                    "predicted": (value >= 0.5).astype(int)})

    return rows.mapInPandas(score, "doc_id long, score double, predicted int")
