"""Token counts of documents under a SentencePiece model.

No piece of the model continues past the start of a new word, so the
count of a text is the sum of the counts of its space-led pre-tokens.
Counts are looked up where the text is read: first in a broadcast table
of the corpus' most frequent pre-tokens, then in a cache of the worker,
and only then by encoding. Pre-tokens are never shuffled; only each
task's short list of frequent ones is.
"""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRE_TOKEN = re.compile(r" *[^ ]+| +\Z")
SPACE_SYMBOL = "▁"


def pre_tokens(text: str) -> list[str]:
    """Split at word starts; every part begins with the space that the model puts before it."""
    return PRE_TOKEN.findall(" " + text.replace(SPACE_SYMBOL, " ")) if text else []


class _Encoded(dict):
    """Pre-token lengths computed on demand; emptied when it reaches ``max_entries``."""

    def __init__(self, model: bytes, max_entries: int = 500_000):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.max_entries = max_entries

    def __missing__(self, part: str) -> int:
        if len(self) >= self.max_entries:
            self.clear()
        # Encoding adds the leading space again.
        n = len(self.processor.encode(part[1:])) if len(part) > 1 else 1
        self[part] = n
        return n


class _TwoTier(dict):
    """The broadcast table, falling back on the worker's cache."""

    def __init__(self, frequent: dict[str, int], rest: _Encoded):
        super().__init__(frequent)
        self.rest = rest

    def __missing__(self, part: str) -> int:
        return self.rest[part]


def check_separable(model: bytes) -> None:
    """Raise if a piece of the model spans a word start, as counts would not add up then."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    for i in range(processor.vocab_size()):
        if SPACE_SYMBOL in processor.id_to_piece(i).lstrip(SPACE_SYMBOL):
            raise ValueError(f"piece {i} spans a word start; pre-token counts cannot be added")


def frequent_pre_tokens(texts: DataFrame, per_task: int, size: int) -> list[str]:
    """The ``size`` pre-tokens most frequent over all of ``texts``, from each task's top ones."""

    def top(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(pre_tokens(text))
                if len(counts) > 50 * per_task:
                    counts = Counter(dict(counts.most_common(10 * per_task)))
        best = [(p, n) for p, n in counts.most_common(per_task) if len(p) <= 64]
        yield pd.DataFrame(best, columns=["part", "n"])

    rows = (
        texts.mapInPandas(top, "part string, n long")
        .groupBy("part")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "part")
        .limit(size)
        .collect()
    )
    return [r["part"] for r in rows]


def count_tokens(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_tokens: int = 4096,
    table_size: int = 16_384,
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Null and empty texts have no tokens. Repeated rows are counted
    separately; other columns of ``docs`` are ignored. ``table_size``
    bounds the broadcast table and does not influence the counts.
    """
    model = Path(model_path).read_bytes()
    check_separable(model)
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    encoded = _Encoded(model)
    frequent = frequent_pre_tokens(texts.select("text"), table_size // 4, table_size)
    shared = docs.sparkSession.sparkContext.broadcast((model, {p: encoded[p] for p in frequent}))

    def count(batches):
        model_bytes, table = shared.value
        lengths = _TwoTier(table, _Encoded(model_bytes)).__getitem__
        for batch in batches:
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "n_bytes": batch["n_bytes"],
                    "n_tokens": [sum(map(lengths, pre_tokens(t))) for t in batch["text"]],
                }
            )

    id_type = texts.schema["id"].dataType.simpleString()
    return (
        texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
        .mapInPandas(count, f"id {id_type}, n_bytes long, n_tokens long")
        .select(
            F.col("id").alias(id_col),
            "n_bytes",
            "n_tokens",
            (F.col("n_tokens") > max_tokens).alias("over_limit"),
        )
    )
