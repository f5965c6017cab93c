"""Toxicity by a classifier chain over word stems.

The categories are predicted one after the other. Each link is a logistic model on the presence
of word stems plus the probabilities of all earlier categories; in training those probabilities
come from models that have not seen the row (out-of-fold), so a link learns to trust its
predecessors as much as they deserve on new text. Stems of four to seven bytes catch inflected
forms in any language.

Labels say only whether a document is toxic. The two earlier categories are told apart by common
English words for each (below) within documents labelled toxic; the last link, the overall
verdict, learns from the labels alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written
from tidemark.llm.words import stem_codes

# Words that mark a kind of abuse in a document already labelled toxic.
SEEDS = {
    "name_calling": ("clown", "fool", "idiot", "loser", "moron", "scum"),
    "contempt": ("disgusting", "pathetic", "stupid", "trash", "worthless"),
}
CATEGORIES = (*SEEDS, "toxic")
STEM_BYTES = (4, 5, 6, 7)
FOLDS, STEPS = 4, 200


def _stems(text: str) -> np.ndarray:
    return np.concatenate([stem_codes(text, n) for n in STEM_BYTES])


def _places(vocabulary: np.ndarray, text: str) -> np.ndarray:
    """Where in the sorted vocabulary the stems of ``text`` are."""
    stems = _stems(text)
    at = np.minimum(np.searchsorted(vocabulary, stems), len(vocabulary) - 1)
    return at[vocabulary[at] == stems]


def _telling_stems(sample: DataFrame, toxic: int, clean: int, terms: int) -> np.ndarray:
    """The stems whose presence says most, for or against: log odds, shrunk for rare stems."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for is_toxic, texts in batch["text"].fillna("").groupby(batch["toxic"] > 0):
                code, n = np.unique(np.concatenate([_stems(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"code": code, "hits": n * is_toxic, "misses": n * (not is_toxic)})

    counts = (sample.mapInPandas(count, "code long, hits long, misses long").groupBy("code")
              .agg(F.sum("hits").alias("hits"), F.sum("misses").alias("misses")))
    odds = F.log((F.col("hits") + 0.5) / (toxic + 1)) - F.log((F.col("misses") + 0.5) / (clean + 1))
    worth = F.abs(odds) * F.sqrt(F.col("hits") + F.least("misses", F.col("hits") + 10))
    return np.sort([row["code"] for row in counts.orderBy(worth.desc(), "code").limit(terms).collect()])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4) -> np.ndarray:
    """Weights (the last one is the bias) by accelerated gradient descent on the balanced log loss."""
    x = np.hstack((x, np.ones((len(x), 1), np.float32)))
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    weight = (np.where(y > 0, np.sqrt(1 / share), np.sqrt(1 / (1 - share))) / len(y)).astype(np.float32)
    weight /= weight.sum()
    # Power iteration bounds the curvature, which sets the step.
    v = np.ones(x.shape[1], np.float32)
    for _ in range(12):
        v = x.T @ (weight * (x @ v))
        v /= np.linalg.norm(v) + 1e-12
    step = 1 / (np.linalg.norm(x.T @ (weight * (x @ v))) / 4 + ridge)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(STEPS):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        grad = x.T @ (weight * (p - y)) + ridge * ahead
        grad[-1] -= ridge * ahead[-1]
        new = (ahead - step * grad).astype(np.float32)
        ahead = new + (i / (i + 3)) * (new - w)
        w = new
    return w


def _predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


class ToxicityChain:
    """Vocabulary of telling stems and one weight vector per category."""

    def __init__(self, vocabulary: np.ndarray, links: list[np.ndarray]):
        self.vocabulary, self.links = vocabulary, links

    @classmethod
    def fit(cls, vocabulary: np.ndarray, present: np.ndarray, categories: np.ndarray) -> ToxicityChain:
        """``present`` tells which stems each row has, ``categories`` has one 0/1 column each, in chain order."""
        terms = len(vocabulary)
        x = np.hstack((present, np.zeros((len(present), categories.shape[1] - 1)))).astype(np.float32)
        fold = np.arange(len(x)) % FOLDS
        links = []
        for k in range(categories.shape[1]):
            y, seen = categories[:, k].astype(np.float32), x[:, :terms + k]
            links.append(_logistic(seen, y))
            if k < categories.shape[1] - 1:
                for f in range(FOLDS):
                    x[fold == f, terms + k] = _predict(seen[fold == f], _logistic(seen[fold != f], y[fold != f]))
        return cls(vocabulary, links)

    def predict(self, texts: list[str]) -> np.ndarray:
        """Probability of each category for each text."""
        x = np.zeros((len(texts), len(self.vocabulary) + len(self.links) - 1), np.float32)
        for i, text in enumerate(texts):
            x[i, _places(self.vocabulary, text)] = 1
        out = np.empty((len(texts), len(self.links)))
        for k, w in enumerate(self.links):
            out[:, k] = _predict(x[:, :len(self.vocabulary) + k], w)
            if k < len(self.links) - 1:
                x[:, len(self.vocabulary) + k] = out[:, k]
        return out


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, terms: int = 300) -> ToxicityChain | None:
    """Fit the chain on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Returns nothing if no labelled document is toxic or none is clean.
    """
    chosen = (labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # The sample is bounded by ``max_rows``, so it can go to every task.
    sample = written(docs.sparkSession, docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    counts = {row["toxic"]: row["count"] for row in sample.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    if len(counts) < 2:
        return None
    vocabulary = _telling_stems(sample, counts[True], counts[False], terms)
    seeds = [np.concatenate([stem_codes(w, max(STEM_BYTES)) for w in words]) for words in SEEDS.values()]

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, toxic = batch["text"].fillna(""), batch["toxic"] > 0
            kinds = [[bool(np.isin(_stems(t), s).any()) for s in seeds] if y else [False] * len(seeds)
                     for t, y in zip(texts, toxic)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "places": [_places(vocabulary, t) for t in texts],
                                "categories": [[*k, y] for k, y in zip(kinds, toxic)]})

    rows = (sample.mapInPandas(mark, "doc_id long, places array<int>, categories array<boolean>")
            .toPandas().sort_values("doc_id"))
    present = np.zeros((len(rows), len(vocabulary)), np.float32)
    for i, places in enumerate(rows["places"]):
        present[i, places] = 1
    return ToxicityChain.fit(vocabulary, present, np.stack(rows["categories"].to_numpy()))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per document: doc_id, a probability for each category, and ``is_toxic``.

    Reads whole texts. Null and empty texts have no words and are never toxic, nor is anything when
    the labels hold only one class. Every input row gives one output row, repeated ids included.
    """
    chain = train(docs, labels)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            p = chain.predict(texts) if chain and texts else np.zeros((len(texts), len(CATEGORIES)))
            p[[not t.strip() for t in texts]] = 0
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), **dict(zip(CATEGORIES, p.T)),
                                "is_toxic": p[:, -1] >= threshold})

    schema = "doc_id long, " + ", ".join(f"{c} double" for c in CATEGORIES) + ", is_toxic boolean"
    return docs.select("doc_id", "text").mapInPandas(score, schema)
