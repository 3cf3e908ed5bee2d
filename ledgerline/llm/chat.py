"""Conversations as training text with a loss mask over the assistant's tokens.

A turn is written as ``[INST]role[/INST]text</s>``. Control strings that
occur inside a role or text get a backslash after their first character,
one more than they have already, so that parsing gives back the original.
The whole conversation is encoded once with character offsets, and each
assistant turn finds its tokens in the sorted offsets by binary search.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/s>)")
ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/s>)")
TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the sorted spans of the assistant's texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = OPEN + escape(role) + CLOSE, escape(text)
        if role == "assistant" and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def load_tokenizer(definition: str):
    """A tokenizer that keeps the template's marks as tokens and reports untrimmed offsets."""
    from tokenizers import AddedToken, Tokenizer
    from tokenizers.processors import ByteLevel

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(t, normalized=False) for t in (OPEN, CLOSE, END)])
    return tokenizer


def mask_tokens(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges of token indices, end exclusive, that cover each span of characters."""
    starts, ends = [s for s, _ in offsets], [e for _, e in offsets]
    return [(bisect_right(ends, start), bisect_left(starts, end)) for start, end in spans]


def format_conversations(
    conversations: DataFrame,
    tokenizer_path: str,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Per conversation: ``formatted`` text, ``token_ids`` and ``loss_ranges`` over the tokens.

    ``loss_spans`` gives the same ranges as characters, from the tokens'
    offsets. Null roles and texts count as empty. Turns are ordered by turn
    number, nulls first, then role and text, so repeated turns stay. Rows
    with a null id form one conversation; other columns are ignored.
    """
    definition = conversations.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    empty = F.lit("")
    grouped = (
        conversations.select(
            F.col(id_col).alias("id"),
            F.struct(
                F.col(turn_col).alias("turn"),
                F.coalesce(F.col(role_col), empty).alias("role"),
                F.coalesce(F.col(text_col), empty).alias("text"),
            ).alias("row"),
        )
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select("id", F.col("rows.role").alias("roles"), F.col("rows.text").alias("texts"))
    )

    def encode(batches):
        tokenizer = load_tokenizer(definition.value)
        for batch in batches:
            rows = []
            for key, roles, texts in zip(batch["id"], batch["roles"], batch["texts"]):
                formatted, spans = render(list(zip(roles, texts)))
                encoding = tokenizer.encode(formatted, add_special_tokens=False)
                offsets = encoding.offsets
                ranges = mask_tokens(offsets, spans)
                chars = [(offsets[a][0], offsets[b - 1][1]) for a, b in ranges]
                rows.append((key, formatted, encoding.ids, ranges, chars))
            frame = pd.DataFrame(
                rows, columns=["id", "formatted", "token_ids", "loss_ranges", "loss_spans"]
            )
            frame["id"] = batch["id"].array
            frame["loss_ranges"] = [[list(r) for r in x] for x in frame["loss_ranges"]]
            frame["loss_spans"] = [[list(r) for r in x] for x in frame["loss_spans"]]
            yield frame

    id_type = grouped.schema["id"].dataType.simpleString()
    return grouped.mapInPandas(
        encode,
        f"id {id_type}, formatted string, token_ids array<int>,"
        " loss_ranges array<array<int>>, loss_spans array<array<int>>",
    ).withColumnRenamed("id", id_col)


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Read formatted conversations back: turn count, digests of all turns and of the loss text."""

    @F.pandas_udf(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ranges in zip(texts, spans):
            turns = parse(text)
            loss = "".join(unescape(text[a:b]) for a, b in ranges)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append(
                (
                    len(turns),
                    hashlib.sha256(whole.encode()).hexdigest(),
                    len(loss),
                    hashlib.sha256(loss.encode()).hexdigest(),
                    len(text),
                )
            )
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pd.DataFrame(rows, columns=names)

    return formatted.select(id_col, digest("formatted", "loss_spans").alias("d")).select(id_col, "d.*")
