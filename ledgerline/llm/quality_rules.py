"""Quality rules for documents: repetition within a text and lines repeated across a host.

Lines are normalised and hashed, and for each host the documents with a
line are counted, copies of one text once. Lines above the limit are
boilerplate and are removed. A document that loses most of its words with
them is rejected, as is one that fails the rules on its own text.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.operators.joins import attach_small

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8  # a power of two
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``WINDOW`` words that occur twice or more in ``words``."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    step = 1
    while step < WINDOW:  # number the windows of 2, 4 and 8 words
        ids = np.unique(ids[:-step] * len(words) + ids[step:], return_inverse=True)[1]
        step *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def line_key(words: list[bytes]) -> int:
    """Hash of a line's words; case and spacing do not count."""
    return xxhash.xxh64_intdigest(b" ".join(words).lower()) - (1 << 63)


def without_lines(text: str, keys: set[int]) -> str:
    """``text`` without the lines that have one of the ``keys``."""
    lines = ((line, line.encode().split()) for line in text.split("\n"))
    return "\n".join(line for line, words in lines if not words or line_key(words) not in keys)


def measure(text: bytes) -> tuple:
    """The ``MEASURES`` of a text, then the keys of its distinct lines and the words each key stands for."""
    words = text.split()
    seen, repeats, lines = set(), 0, {}
    for line in text.split(b"\n"):
        parts = line.split()
        if parts:
            repeats += line in seen
            seen.add(line)
            key = line_key(parts)
            lines[key] = lines.get(key, 0) + len(parts)
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        repeats,
        repeated_words(words),
        list(lines),
        list(lines.values()),
    )


def _content(host_col: str) -> Column:
    """Digest of a document's host and text, alike for exact copies within a host."""
    return F.xxhash64(F.col(host_col).isNull(), host_col, "text")


def judge_quality(
    docs: DataFrame,
    host_col: str = "source",
    min_words: int = 20,
    max_repeated: int = 30,
    min_line_docs: int = 20,
    max_line_share: float = 0.02,
    min_left: float = 0.3,
) -> DataFrame:
    """Per row: ``doc_id``, the ``MEASURES``, ``base_failed``, ``kept``, ``n_line_words``, and its
    boilerplate ``lines`` with a digest of its ``content``.

    A line is boilerplate if more than ``min_line_docs`` different texts of
    its host have it and more than ``max_line_share`` of them. A document is
    kept if it passes the base rules and at least ``min_left`` of its words
    are left without such lines (``n_line_words`` are lost). Null and empty
    texts fail; null is a host of its own; repeated rows get equal results;
    other columns are ignored. Texts are read once and neither stored nor
    shuffled; ``remove_lines`` takes the lines out.
    """

    def measured(batches):
        for batch in batches:
            frame = pd.DataFrame(
                [measure((t or "").encode()) for t in batch["text"]], columns=[*MEASURES, "lines", "sizes"]
            )
            for name in ("content", "host", "doc_id"):
                frame.insert(0, name, batch[name].array)
            yield frame

    types = {c: docs.schema[c].dataType.simpleString() for c in ("doc_id", host_col)}
    rows = docs.select("doc_id", F.col(host_col).alias("host"), _content(host_col).alias("content"), "text")
    schema = f"doc_id {types['doc_id']}, host {types[host_col]}, content long, "
    schema += ", ".join(f"{m} long" for m in MEASURES) + ", lines array<long>, sizes array<int>"
    rows = rows.mapInPandas(measured, schema).withColumn("row", F.monotonically_increasing_id())
    rows = staged(rows, "measured-texts")

    # The host is part of a line's key, so that no join is on the host.
    line = F.xxhash64(F.col("host").isNull(), "host", "key")
    found = rows.select("row", "host", "content", F.explode(F.arrays_zip("lines", "sizes")).alias("l"))
    found = found.select("row", "host", "content", F.col("l.lines").alias("key"), F.col("l.sizes").alias("size"))
    found = found.withColumn("line", line)
    hosts = rows.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("n_texts"))
    counts = found.select("line", "host", "content").distinct().groupBy("line", "host").agg(F.count("*").alias("n_docs"))
    frequent = (
        counts.filter(F.col("n_docs") > min_line_docs)
        .alias("l")
        .join(hosts.alias("h"), F.expr("l.host <=> h.host"))
        .filter(F.col("n_docs") > F.col("n_texts") * max_line_share)
        .select("line", F.lit(True).alias("boilerplate"))
    )
    lost = attach_small(found.select("row", "line", "key", "size"), frequent, ["line"], salt_by=["row"], null_safe=False)
    lost = lost.filter("boilerplate").groupBy("row").agg(
        F.sum("size").alias("n_line_words"), F.collect_list("key").alias("boilerplate")
    )
    failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated
    )
    n_lost = F.coalesce("n_line_words", F.lit(0))
    left = F.col("n_words") - n_lost
    return rows.drop("lines").join(lost, "row", "left").select(
        "doc_id", *MEASURES, failed.alias("base_failed"),
        (~failed & (left >= F.col("n_words") * min_left)).alias("kept"),
        n_lost.alias("n_line_words"), F.col("boilerplate").alias("lines"), "content",
    )


def remove_lines(docs: DataFrame, judged: DataFrame, host_col: str = "source") -> DataFrame:
    """``docs`` with the boilerplate lines that ``judge_quality`` found taken out of their texts.

    The lines come to the texts, once per different text; texts are only
    shuffled where the lines are too many to broadcast, and then copies of
    one text are spread.
    """
    lines = judged.filter(F.col("lines").isNotNull()).groupBy("content").agg(F.first("lines").alias("lines"))
    written = lines.select("content", F.array_join("lines", " ").alias("lines"))

    @F.pandas_udf("string")
    def strip(texts: pd.Series, lines: pd.Series) -> pd.Series:
        left = [None if t is None else without_lines(t, set(map(int, keys.split()))) for t, keys in zip(texts, lines)]
        return pd.Series(left, dtype=object)

    rows = docs.select(F.struct(*docs.columns).alias("row"), _content(host_col).alias("content"))
    rows = attach_small(rows.withColumn("salt_id", F.monotonically_increasing_id()), written, ["content"],
                        salt_by=["salt_id"], null_safe=False)
    # Only texts that lose lines are sent to Python.
    text = F.coalesce(strip(F.when(F.col("lines").isNotNull(), F.col("row.text")), "lines"), "row.text")
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
