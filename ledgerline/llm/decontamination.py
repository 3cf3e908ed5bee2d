"""Documents that contain benchmark items, found by SimHash windows of the items' sizes.

Each item is compared with windows of as many words as it has. Windows
are laid where a document shares a word shingle with the item, at the
place that aligns the two, since a window without a common shingle has no
similarity at all. Every window is held against all items of its size; the
search radius follows from the similarity asked for, and exact similarity
of the weighted shingles then decides. Everything is a DataFrame expression.
"""

from __future__ import annotations

from math import acos, ceil, pi, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

WORD = r"[\p{L}\p{N}]+"
# Items' shingles, 40 bytes each, are broadcast up to this many rows (about 40 MB).
BROADCAST_ROWS = 1_000_000


def _words(text: str) -> Column:
    """Hashes of the words of a text in lower case; punctuation and spacing do not count."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return F.transform(found, lambda w: F.xxhash64(w))


def _shingles(words: Column, width: int) -> Column:
    """Hash of the ``width`` words from each position on; a shorter text is one shingle."""
    return F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.least(F.size(words), F.lit(1)))),
        lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, width))),
    )


def _fingerprint(shingles: str) -> Column:
    """SimHash: each bit is the majority of that bit over all shingles, repeats counted."""
    return F.expr(
        f"""aggregate(sequence(0, 63), 0L, (bits, i) -> bits | if(
            aggregate({shingles}, 0, (n, s) -> n + if(getbit(s, i) = 1, 1, -1)) > 0,
            shiftleft(1L, i), 0L))"""
    )


def search_radius(threshold: float) -> int:
    """Bits in which fingerprints of texts at the similarity ``threshold`` may differ.

    A bit differs with the angle between the texts' shingle vectors; five
    standard deviations are added to the mean.
    """
    differs = acos(min(1.0, 2 * threshold / (1 + threshold))) / pi
    return min(64, ceil(64 * differs + 5 * sqrt(64 * differs * (1 - differs))))


def _similarity() -> Column:
    """Weighted Jaccard similarity: a shingle weighs as often as it occurs."""
    count = "size(filter({}, x -> x = s))"
    a, b = count.format("w.shingles"), count.format("i.shingles")
    total = "aggregate(array_union(w.shingles, i.shingles), 0, (n, s) -> n + {}({}, {}))"
    return F.expr(f"{total.format('least', a, b)} / {total.format('greatest', a, b)}")


def contaminated_windows(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Windows of ``docs`` that match an item: ``doc_id``, ``item_id``, ``start``, ``n_words``,
    ``similarity``.

    ``start`` counts words from 0. Null, empty and word-free texts match
    nothing, nor do rows without an id. Repeated rows give one result;
    other columns of both tables are ignored.
    """
    items = staged(
        benchmark.select("item_id", _words("text").alias("words"))
        .filter("size(words) > 0")
        .distinct()
        .withColumn("shingles", _shingles(F.col("words"), width))
        .select("item_id", F.size("words").alias("n_words"), "shingles")
        .withColumn("print", _fingerprint("shingles")),
        "items",
    )
    places = items.select("n_words", F.posexplode("shingles").alias("at", "shingle")).distinct()
    n_shingles = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    if n_shingles <= BROADCAST_ROWS:
        places = F.broadcast(places)
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", _words("text").alias("words"))
    # The items' shingles of fewer words only occur in items that are as short.
    found = texts.select(
        "doc_id", F.size("words").alias("size"), F.posexplode(_shingles(F.col("words"), width)).alias("pos", "shingle")
    )
    starts = staged(
        found.join(places, "shingle")
        .select(
            "doc_id",
            "n_words",
            F.greatest(F.least(F.col("pos") - F.col("at"), F.col("size") - F.col("n_words")), F.lit(0)).alias("start"),
        )
        .distinct(),
        "window-starts",
    )
    windows = staged(
        starts.join(texts, "doc_id")
        .withColumn("words", F.expr("slice(words, start + 1, n_words)"))
        .withColumn("shingles", _shingles(F.col("words"), width))
        .drop("words")
        .distinct()
        .withColumn("print", _fingerprint("shingles")),
        "windows",
    )
    # Equal windows are searched once.
    prints = windows.select("n_words", "print", "shingles").distinct()
    w = prints.alias("w")
    i = (F.broadcast(items) if n_shingles <= BROADCAST_ROWS else items).alias("i")
    matches = (
        w.join(
            i,
            F.expr(
                "w.n_words = i.n_words"
                f" AND bit_count(w.print ^ i.print) <= {search_radius(threshold)}"
            ),
        )
        .withColumn("similarity", _similarity())
        .filter(F.col("similarity") >= threshold)
        .select("w.n_words", "w.print", "w.shingles", "item_id", "similarity")
        .distinct()
    )
    return windows.join(matches, ["n_words", "print", "shingles"]).select(
        "doc_id", "item_id", "start", "n_words", "similarity"
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Contaminated documents, one row each: ``doc_id``, sorted ``item_ids``, ``similarity``."""
    return (
        contaminated_windows(docs, benchmark, **options)
        .groupBy("doc_id")
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
