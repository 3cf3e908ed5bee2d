"""Toxicity scores from the nearest labelled examples.

Examples are TF-IDF vectors over all terms of their texts, in an inverted
index, and terms are known by 64-bit hashes. A term weighs more the more surely its texts carry the label, so
that a few telling words decide over the rest of a long text. Every
document is compared with every example that shares a term with it, so the
neighbours are exact. Their votes, weighted by similarity, are calibrated
on the examples themselves, each scored in Spark tasks without its own vote.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

TERM = re.compile(r"[^\W\d_]+")
# The same terms in lower-case ASCII text, found several times faster.
ASCII_TERM = re.compile("[a-z]+")
# So many of the commonest terms are held as a dense matrix, the others as lists.
COMMON = 1024
BATCH = 256


class ExampleIndex:
    """Labelled example vectors with exact nearest-neighbour search.

    ``terms`` are the ascending keys of all terms of the examples, with
    their ``weights``. ``examples`` gives id, term keys, counts and label.
    """

    def __init__(self, examples: Iterable[tuple], terms: np.ndarray, weights: np.ndarray, k: int):
        self.k = k
        self.terms, self.weights = terms, weights.astype(np.float32)
        self.votes, self.rates = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        rows = [(example, label, *self.vector(keys, counts)) for example, keys, counts, label in examples]
        ids, labels, places, values = zip(*rows) if rows else [()] * 4
        self.hold(
            np.array(ids, np.int64), np.array(labels, float), np.array([len(at) for at in places], np.int64),
            np.concatenate([np.empty(0, np.int32), *places]), np.concatenate([np.empty(0, np.float32), *values]),
        )

    def hold(
        self, ids: np.ndarray, labels: np.ndarray, sizes: np.ndarray, places: np.ndarray, values: np.ndarray
    ) -> None:
        """Take examples given as vectors of ``sizes`` entries that lie end to end; they replace those held before."""
        spoken = sizes > 0
        self.silent_rate = 0.0 if spoken.all() else float(labels[~spoken].mean())
        self.ids, self.labels = ids[spoken].tolist(), labels[spoken]
        self.rows = places.astype(np.int32, copy=False), values.astype(np.float32, copy=False)
        self.ends = np.concatenate([[0], np.cumsum(sizes[spoken])]).tolist()
        self.dense = None

    def own_votes(self, places: np.ndarray) -> list[float]:
        """The votes of the examples at ``places``, each without its own."""
        found = self._nearest([self._row(i) for i in places], self.k + 1)
        return [self._vote(p[p != i][: self.k], c[p != i][: self.k])[0] for i, (p, c) in zip(places, found)]

    def __getstate__(self) -> dict:
        """Only the rows are sent to executors; each inverts them again."""
        inverted = {"column", "places", "values", "starts"}
        return {name: value for name, value in self.__dict__.items() if name not in inverted} | {"dense": None}

    def _invert(self) -> None:
        found = np.zeros(len(self.terms), np.int64)
        for i in range(len(self.ids)):
            found[self._row(i)[0]] += 1
        common = np.argsort(-found, kind="stable")[:COMMON]
        self.column = np.full(len(found), -1, np.int32)
        self.column[common] = np.arange(len(common))
        self.dense = np.zeros((len(common), len(self.ids)), np.float32)
        found[common] = 0
        self.starts = np.concatenate([[0], np.cumsum(found)])
        self.places = np.empty(self.starts[-1], np.min_scalar_type(len(self.ids)))
        self.values = np.empty(self.starts[-1], np.float32)
        # Example by example, so that no second copy of all entries is ever held.
        free = self.starts[:-1].copy()
        for i in range(len(self.ids)):
            terms, values = self._row(i)
            columns = self.column[terms]
            listed = columns < 0
            self.dense[columns[~listed], i] = values[~listed]
            at = free[terms[listed]]
            self.places[at], self.values[at] = i, values[listed]
            free[terms[listed]] += 1

    def _row(self, example: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.ends[example], self.ends[example + 1])
        return self.rows[0][at], self.rows[1][at]

    def vector(self, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of a text's known terms and their values, scaled to length 1."""
        at = np.searchsorted(self.terms, keys)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == keys[known]
        values = (1 + np.log(counts[known])) * self.weights[at[known]]
        return at[known], values / max(np.sqrt(values @ values), 1e-300)

    def nearest(self, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples, ties by position."""
        return next(self._nearest([self.vector(keys, counts)], self.k))

    def _nearest(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int):
        """Sums in single precision find the candidates, sums in double precision rank them."""
        if self.dense is None:  # on first use, so never on the driver
            self._invert()
        full = np.zeros(len(self.terms))
        for first in range(0, len(queries), BATCH):
            batch = queries[first : first + BATCH]
            common = np.zeros((len(batch), len(self.dense)), np.float32)
            for row, (terms, values) in zip(common, batch):
                columns = self.column[terms]
                row[columns[columns >= 0]] = values[columns >= 0]
            for (terms, values), cosines in zip(batch, common @ self.dense):
                starts, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
                at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
                weights = np.repeat(values, sizes) * self.values[at]
                cosines = cosines + np.bincount(self.places[at], weights, len(cosines))
                least = np.partition(cosines, -k)[-k] - 1e-5 if len(cosines) > k else 0
                places = np.flatnonzero(cosines >= least) if least > 0 else np.flatnonzero(cosines)
                full[terms] = values
                exact = np.array([full[t] @ v for t, v in map(self._row, places)])
                full[terms] = 0
                best = np.lexsort((places, -exact.round(12)))[:k]
                yield places[best], exact[best]

    def _vote(self, places: np.ndarray, cosines: np.ndarray) -> tuple[float, list[int]]:
        if not len(places):
            return self.silent_rate, []
        vote = float(np.average(self.labels[places], weights=cosines))
        return vote, [self.ids[p] for p in places[:3]]

    def calibrate(self, votes: list[float]) -> None:
        """Rates of the label that rise with the vote (pooled adjacent violators)."""
        pools: list[list[float]] = []
        for vote, label in sorted(zip(votes, self.labels)):
            pools.append([label, 1, vote])
            while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
                label_sum, n, at = pools.pop()
                last = pools[-1]
                last[2] = (last[2] * last[1] + at * n) / (last[1] + n)
                last[0], last[1] = last[0] + label_sum, last[1] + n
        self.votes = np.array([p[2] for p in pools])
        self.rates = np.array([(p[0] + 0.5) / (p[1] + 1) for p in pools])

    def scores(self, texts: list[str]) -> list[tuple[float, list[int]]]:
        """Per text: calibrated probability of the label, and the ids of the nearest examples."""
        found = [(self.silent_rate, [])] * len(texts)
        for first in range(0, len(texts), BATCH):
            # Terms of no example would only scale all cosines of a text alike.
            vectors = [self.vector(*_term_counts(text)) for text in texts[first : first + BATCH]]
            spoken = [i for i, (at, _) in enumerate(vectors) if len(at)]
            for i, near in zip(spoken, self._nearest([vectors[i] for i in spoken], self.k)):
                vote, evidence = self._vote(*near)
                found[first + i] = float(np.interp(vote, self.votes, self.rates)), evidence
        return found


def _term_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys (64-bit hashes) of a text's terms and how often each occurs."""
    term = ASCII_TERM if text.isascii() else TERM
    counts = Counter(term.findall(text.lower()))
    keys = [xxhash.xxh64_intdigest(t) for t in counts]
    return np.array(keys, np.uint64).view(np.int64), np.fromiter(counts.values(), np.int64, len(counts))


def _counted(docs: DataFrame) -> DataFrame:
    def count(batches):
        for batch in batches:
            counts = [_term_counts(t) for t in batch["text"]]
            frame = batch[["id", "label", "content"]].copy()
            frame["terms"] = [keys for keys, _ in counts]
            frame["counts"] = [n for _, n in counts]
            yield frame

    return docs.mapInPandas(count, "id long, label int, content long, terms array<long>, counts array<long>")


def _term_weights(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all terms, ascending, and their weights: its IDF, times one plus the odds that a text with it has the label.

    The odds are those at the lower end of the rate's confidence interval,
    so they are near 0 for terms of few texts. Copies of a text count once.
    """
    texts = counted.groupBy("content").agg(F.max("label").alias("label"), F.first("terms").alias("terms"))
    total = counted.select("content").distinct().count()
    found = (
        texts.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits"))
        .withColumn("p", F.col("hits") / F.col("n"))
        # Wilson interval of two deviations.
        .withColumn("rate", F.expr("(p + 2 / n - 2 * sqrt(p * (1 - p) / n + 1 / (n * n))) / (1 + 4 / n)"))
        .select("term", (F.log((1 + F.lit(total)) / F.col("n")) / (1 - F.col("rate"))).alias("weight"))
        .orderBy("term")
        .toArrow()
    )
    return found["term"].to_numpy(), found["weight"].to_numpy()


def fit_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 20_000,
    k: int = 15,
) -> ExampleIndex:
    """Index of at most ``max_examples`` labelled documents, the first by hash of their id."""
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen), "doc_id"
    )
    counted = staged(
        _counted(
            examples.select(F.col("doc_id").alias("id"), "label", F.xxhash64("text").alias("content"), "text")
        ),
        "toxicity-examples",
    )
    terms, weights = _term_weights(counted)
    index = ExampleIndex([], terms, weights, k)
    known = docs.sparkSession.sparkContext.broadcast(index)

    def weigh(batches):
        for batch in batches:
            vectors = [known.value.vector(*row) for row in zip(batch["terms"], batch["counts"])]
            frame = batch[["id", "label", "content"]].copy()
            frame["places"] = [at.astype(np.int32) for at, _ in vectors]
            frame["values"] = [values.astype(np.float32) for _, values in vectors]
            yield frame

    # Vectors are made in tasks: the driver only lays them end to end, at half the size of keys and counts.
    vectors = counted.mapInPandas(weigh, "id long, label int, content long, places array<int>, values array<float>")
    rows = vectors.orderBy("id", "label", "content").drop("content").toArrow()
    known.destroy()
    index.hold(
        rows["id"].to_numpy(), rows["label"].to_numpy().astype(float), pc.list_value_length(rows["places"]).to_numpy(),
        pc.list_flatten(rows["places"]).to_numpy(), pc.list_flatten(rows["values"]).to_numpy(),
    )
    del rows
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def vote(batches):
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "vote": shared.value.own_votes(batch["id"].to_numpy())})

    places = docs.sparkSession.range(len(index.ids)).mapInPandas(vote, "id long, vote double")
    index.calibrate(places.orderBy("id").toArrow()["vote"].to_pylist())
    shared.destroy()
    return index


def _scorer(docs: DataFrame, index: ExampleIndex):
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        examples = shared.value
        different = list(dict.fromkeys(texts))
        known = dict(zip(different, examples.scores(different)))
        rows = [known[text] for text in texts]
        return pd.DataFrame(rows, columns=["score", "evidence"])

    return score(F.coalesce("text", F.lit("")))


def score_toxicity(docs: DataFrame, index: ExampleIndex, threshold: float = 0.5) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``score``, ``predicted`` and ``evidence`` (example ids).

    Texts without a term of any example, null and empty ones included, get
    the label's rate among examples without terms; without any that is 0.
    Repeated rows get equal scores; other columns are ignored.
    """
    return docs.select("doc_id", _scorer(docs, index).alias("s")).select(
        "doc_id", "s.score", (F.col("s.score") >= threshold).cast("int").alias("predicted"), "s.evidence"
    )


def drop_toxic(docs: DataFrame, index: ExampleIndex, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(_scorer(docs, index)["score"] < threshold)
