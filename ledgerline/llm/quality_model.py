"""Document quality by co-training a text view and a metadata view.

Two logistic models start from the labelled documents: one sees hashed
words and character habits of the text, the other source, language and
length. In each round either model labels the unlabelled documents it is
surest of for the other. Their calibrated probabilities are combined to
score all documents.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_SIZE, META_SIZE = 1024, 256
SYMBOL = re.compile(r"[#*$%&|<>!{}\[\]=~^]")


def text_view(text: str) -> np.ndarray:
    """Hashed word frequencies and shares of symbols, capitals, digits and repeated words and lines."""
    x = np.zeros(TEXT_SIZE + 10, np.float32)
    words = text.split()
    if words:
        distinct: dict[str, int] = {}
        for w in words:
            distinct[w] = distinct.get(w, 0) + 1
        for w, n in distinct.items():
            x[zlib.crc32(w.lower().encode("utf-8", "replace")) % TEXT_SIZE] += n
        x[:TEXT_SIZE] = np.sqrt(x[:TEXT_SIZE] / len(words))
        lines = [s for s in text.split("\n") if s.strip()]
        x[TEXT_SIZE:-1] = (
            10 * len(SYMBOL.findall(text)) / len(text),
            3 * sum(map(str.isupper, text)) / len(text),
            5 * sum(map(str.isdigit, text)) / len(text),
            2 * len(distinct) / len(words),
            2 * (1 - len(set(lines)) / len(lines)),
            np.log1p(len(words)) / 4,
            len(text) / len(words) / 10,
            len(words) < 20,
            max(distinct.values()) / len(words),
        )
    x[-1] = 1
    return x


def metadata_view(source: str | None, lang: str | None, n_chars: int | None) -> np.ndarray:
    """Hashed source, language and length class."""
    x = np.zeros(META_SIZE, np.float32)
    length = -1 if n_chars is None or n_chars != n_chars else int(np.log2(max(n_chars, 0) + 1))
    for value in (f"source={source}", f"lang={lang}", f"length={length}", f"{lang}/{length}"):
        x[zlib.crc32(value.encode("utf-8", "replace")) % (META_SIZE - 1)] = 1
    x[-1] = 1
    return x


def _fit_logistic(x, y, penalty=1e-3, steps=200):
    """Weights of a logistic model by accelerated gradient descent."""
    weights = look = np.zeros(x.shape[1])
    rate = 4 / max((x**2).sum(1).max(), 1e-9)
    for step in range(steps):
        grad = x.T @ (_probability(x, look) - y) / len(y) + penalty * look
        after = look - rate * grad
        look = after + step / (step + 3) * (after - weights)
        weights = after
    return weights


def _probability(x, weights):
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


class CoTrained:
    """Both views' models and the weights that combine their log-odds."""

    def __init__(self, text, meta, labels, rounds=5, per_round=0.05):
        known = labels >= 0
        fit, held = known.copy(), known & (np.arange(len(labels)) % 5 == 0)
        fit[held] = False
        views, guesses = (text, meta), [labels.copy(), labels.copy()]
        models = [np.zeros(v.shape[1]) for v in views]
        for turn in range(rounds + 1):
            for v, x in enumerate(views):
                rows = (guesses[v] >= 0) & ~held
                if rows.any():
                    models[v] = _fit_logistic(x[rows], guesses[v][rows])
            if turn == rounds:
                break
            for v, x in enumerate(views):
                free = np.flatnonzero(guesses[1 - v] < 0)
                p = _probability(x[free], models[v])
                n = int(len(labels) * per_round)
                for label, order in ((1, np.argsort(-p, kind="stable")), (0, np.argsort(p, kind="stable"))):
                    sure = [i for i in order[:n] if (p[i] > 0.9 if label else p[i] < 0.1)]
                    guesses[1 - v][free[sure]] = label
        self.models = models
        # Held-back labels show how far to trust each view.
        self.mix = np.array([0.5, 0.5, 0.0])
        if len(set(labels[held])) == 2:
            self.mix = _fit_logistic(self._odds(text[held], meta[held]), labels[held], 1e-2, 500)

    def _odds(self, text, meta):
        odds = [np.clip(x @ m, -8, 8) for x, m in zip((text, meta), self.models)]
        return np.stack([*odds, np.ones(len(text))], axis=1)

    def score(self, text, meta):
        return _probability(self._odds(text, meta), self.mix)


def _views(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    text = np.stack([text_view(t) for t in batch["text"]])
    meta = np.stack(
        [metadata_view(*row) for row in zip(batch["source"], batch["lang"], batch["n_chars"])]
    )
    return text, meta


def _inputs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "source", "lang", "n_chars")


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> CoTrained:
    """Train on at most ``max_rows`` labelled documents and as many unlabelled, the first by hash of id."""
    known = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(
        F.max("quality").alias("label")
    )
    ids = docs.select("doc_id").filter("doc_id IS NOT NULL").distinct().join(known, "doc_id", "left")
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = (
        ids.filter("label IS NOT NULL").orderBy(*order).limit(max_rows)
        .unionByName(ids.filter("label IS NULL").orderBy(*order).limit(max_rows))
    )

    def view(batches):
        for batch in batches:
            if len(batch):
                text, meta = _views(batch)
                yield pd.DataFrame(
                    {"doc_id": batch["doc_id"], "label": batch["label"].fillna(-1).astype(int),
                     "x": [row.tobytes() for row in np.concatenate([text, meta], axis=1)]}
                )

    rows = (
        _inputs(docs).join(F.broadcast(chosen), "doc_id")
        .mapInPandas(view, "doc_id long, label int, x binary")
        .orderBy("doc_id", "x").toPandas()
    )
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), TEXT_SIZE + 10 + META_SIZE)
    return CoTrained(x[:, : TEXT_SIZE + 10], x[:, TEXT_SIZE + 10 :], rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: CoTrained, threshold: float = 0.5) -> DataFrame:
    """Per row: ``doc_id``, ``score`` (probability of good quality) and ``kept``.

    Null texts count as empty and null metadata as values of their own.
    Repeated rows get equal scores; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"].array, "score": shared.value.score(*_views(part))}
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _inputs(docs).mapInPandas(score, f"doc_id {id_type}, score double").withColumn(
        "kept", F.col("score") >= threshold
    )
