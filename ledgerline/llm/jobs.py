"""Text preparation jobs over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    alignment,
    chat,
    decontamination,
    html_text,
    mixing,
    near_duplicates,
    packing,
    pii,
    quality_model,
    quality_rules,
    token_counts,
    toxicity,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer's vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _not_held_out(labels: DataFrame) -> DataFrame:
    return labels.filter(~_held_out())


def _held_out():
    """Every fifth document by checksum of its id never takes part in training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.contamination_report(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document."""
    model = tokenizer_file("piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, folder, "documents"), model)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken to bring the sources to their weights."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by the co-trained models."""
    docs = _table(spark, folder, "documents")
    model = quality_model.fit_quality(docs, _not_held_out(_table(spark, folder, "labels")))
    return quality_model.score_quality(docs, model)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = _table(spark, folder, "documents")
    return pii.find_personal_data(docs, pii.fit_tagger(docs))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules applied to every document."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those never used as examples."""
    docs = _table(spark, folder, "documents")
    index = toxicity.fit_examples(docs, _not_held_out(_table(spark, folder, "labels")))
    return toxicity.score_toxicity(docs, index).withColumn("held_out", _held_out())


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their training format."""
    formatted = chat.format_conversations(conversations, tokenizer_file("byte_bpe_50k.json"))
    return chat.conversation_digests(formatted)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    docs = _table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return packing.pack(pieces, capacity=2048).select(*columns)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding.

    Entries are counted in steps of 1/1024 from a base of 100,000, which
    makes their sums exact. ``deviation`` is the squared distance from the
    mean times ``n`` squared, null where a long can't hold it.
    """
    rows = whitening.finite_vectors(_table(spark, folder, "embeddings"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    rows = rows.select("vec_id", steps.alias("x"))
    n, sums = whitening.column_totals(rows, "x")
    gaps = F.zip_with(
        "x",
        F.array(*[F.lit(s).cast("long") for s in sums]),
        lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n).cast("long")), s),
    )
    squares = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, g: F.try_add(total, F.try_multiply(g, g)))
    rows = rows.withColumn("n", F.lit(n).cast("long")).withColumn("deviation", squares)
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return whitening.whiten(rows, "x", components=8).select(*columns)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return alignment.align_tokenizers(
        _table(spark, folder, "documents"),
        tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"),
    )
