"""Alignment of two tokenizers' tokens over the same texts, and corpus-wide counts of aligned ids.

Both tokenizers cut a text into runs of bytes. Places where both cut divide
it into groups; tokens of one group are linked with each other. Groups are
found by pointer jumping: every token points to the farthest-right token it
overlaps, and pointers are doubled until each token points to the last token
of its group.

Neither tokenizer joins anything across a single space between two
characters, so texts are aligned fragment by fragment and every worker
remembers the fragments it has met. The counts of frequent id pairs come back
as a table of bounded size; links whose pair is not in it meet their counts
in a join.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.staging import staged
from ledgerline.llm.token_counts import SPACE_SYMBOL, check_separable

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
ADJACENT_SPACES = re.compile(r"\s\s")
ID_BITS = 32


def fragments(text: str) -> list[str]:
    """Split at single spaces between two characters that aren't white space."""
    if text[:1].isspace() or text[-1:].isspace() or ADJACENT_SPACES.search(text):
        return SAFE_SPACE.split(text)
    return text.split(" ")


def byte_level_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; the other bytes
    are numbered from 256 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of two tilings of the same bytes, the last a-token of its group.

    ``a_ends`` and ``b_ends`` are the tokens' end offsets. Pointers only lead
    to the right, and only a token that ends with its partner keeps its own.
    """
    n = len(a_ends)
    b_last = np.searchsorted(b_ends, a_ends)  # the token that holds the last byte
    a_last = np.searchsorted(a_ends, b_ends)
    own = np.arange(n)
    pointer = np.concatenate([np.where(b_ends[b_last] > a_ends, n + b_last, own), a_last])
    while True:
        farther = pointer[pointer]
        if np.array_equal(farther, pointer):
            return pointer[:n], pointer[n:]
        pointer = farther


class Aligned(NamedTuple):
    """Groups and links of several fragments."""

    valid: np.ndarray  # per fragment: both tokenizers reproduce it
    sizes: np.ndarray  # per fragment: a-tokens, b-tokens, groups, links
    tokens: tuple[np.ndarray, ...]  # group and id of every a-token, then of every b-token
    fragment: np.ndarray  # per distinct pair of a fragment, ascending
    pair: np.ndarray  # the a-id above the b-id
    links: np.ndarray


class Aligner:
    """Encodes fragments with both tokenizers and aligns them."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        # Spark runs a worker for every core; each further thread would keep memory of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        value = byte_level_values()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(value.get(c, 0) for c in token)
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:-1], 16)])
            if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace(SPACE_SYMBOL, " ").encode()
            for i in range(self.b.vocab_size())
        ]
        # Every id with each mark that may follow it.
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.marked = [f"{i}{mark}" for i in ids for mark in ",|;"]
        self.a_size = np.array(list(map(len, self.a_bytes)))
        self.b_size = np.array(list(map(len, self.b_bytes)))

    def encode(self, texts: list[str]) -> tuple[list[int], list[int], bool]:
        """Ids of all ``texts``, one after the other, and whether they reproduce the texts."""
        joined, chars, edge = [], 0, True
        for text in texts:
            # Fragments may share a call where the space between them is safe again.
            if edge or text[0].isspace() or chars > 20_000:
                joined.append([])
                chars = 0
            joined[-1].append(text)
            chars += len(text)
            edge = text[-1].isspace()
        calls = [" ".join(part) for part in joined]
        encoded = self.a.encode_batch_fast([" " + c for c in calls], add_special_tokens=False)
        a = [i for e in encoded for i in e.ids]
        b = [i for ids in self.b.encode(calls, num_threads=1) for i in ids]
        want = "".join(" " + c for c in calls).encode()
        same = b"".join(map(self.a_bytes.__getitem__, a)) == want
        return a, b, same and b"".join(map(self.b_bytes.__getitem__, b)) == want

    def align(self, texts: list[str]) -> Aligned:
        a, b, same = self.encode(texts)
        valid = np.ones(len(texts), bool)
        if not same:
            valid = np.array([self.encode([t])[2] for t in texts])
            a, b, _ = self.encode([t for t, ok in zip(texts, valid) if ok])
        ends = np.cumsum([(len(t.encode()) + 1) * ok for t, ok in zip(texts, valid.tolist())])
        a_ids, b_ids = np.array(a, np.int64), np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(self.a_size[a_ids]), np.cumsum(self.b_size[b_ids])
        a_last, b_last = group_ends(a_ends, b_ends)
        last, a_group = np.unique(a_last, return_inverse=True)
        b_group = np.searchsorted(last, b_last)
        of_group = np.searchsorted(ends, a_ends[last])

        links = np.bincount(a_group, minlength=len(last)) * np.bincount(b_group, minlength=len(last))
        sizes = np.zeros((len(texts), 4), np.int64)
        for column, (groups, n) in enumerate([(a_group, 1), (b_group, 1), (slice(None), 1), (slice(None), links)]):
            np.add.at(sizes[:, column], of_group[groups], n)
        group, pair, times = _pairs(a_group, a_ids, b_group, b_ids, len(last))
        tokens = (a_group, a_ids, b_group, b_ids)
        return Aligned(valid, sizes, tokens, of_group[group], pair, times)

    def written(self, found: Aligned) -> list[str]:
        """Each fragment's groups as ``a1,a2|b1;a3|b2``."""
        a_group, a_ids, b_group, b_ids = found.tokens
        side = np.concatenate([a_group * 2, b_group * 2 + 1])
        order = np.argsort(side, kind="stable")
        side, ids = side[order], np.concatenate([a_ids, b_ids])[order]
        ends_list = np.append(side[1:] != side[:-1], True)[: len(side)]
        marks = np.where(ends_list, np.where(side % 2, 2, 1), 0)
        parts = list(map(self.marked.__getitem__, (3 * ids + marks).tolist()))
        cuts = np.concatenate([[0], np.cumsum(found.sizes[:, 0] + found.sizes[:, 1])]).tolist()
        return ["".join(parts[i:j])[:-1] for i, j in zip(cuts, cuts[1:])]


def _pairs(a_group, a_ids, b_group, b_ids, n_groups: int):
    """Distinct (group, a-id, b-id) with their number of links.

    Equal ids of a group are counted before they are combined, so a long
    group of a few repeated tokens stays small.
    """
    a_key, a_times = np.unique((a_group << ID_BITS) + a_ids, return_counts=True)
    b_key, b_times = np.unique((b_group << ID_BITS) + b_ids, return_counts=True)
    starts = np.searchsorted(b_key, np.arange(n_groups + 1) << ID_BITS)
    group = a_key >> ID_BITS
    partners = (starts[1:] - starts[:-1])[group]
    i = np.repeat(np.arange(len(a_key)), partners)
    first = np.repeat(np.cumsum(partners) - partners, partners)
    j = starts[group[i]] + np.arange(len(i)) - first
    low = (1 << ID_BITS) - 1
    return group[i], ((a_key[i] & low) << ID_BITS) + (b_key[j] & low), a_times[i] * b_times[j]


class Seen(dict):
    """Numbers of the fragments a worker has met; forgets all after ``max_chars`` characters."""

    def __init__(self, max_chars: int = 2_000_000):
        self.max_chars = max_chars
        self.chars = 0

    def add(self, texts: list[list[str]]) -> tuple[list[str], bool]:
        """Number the unknown fragments of ``texts`` and return them, and whether all else was forgotten."""
        forgot = self.chars > self.max_chars
        if forgot:
            self.clear()
            self.chars = 0
        new = list({f for parts in texts for f in parts if f not in self})
        for f in new:
            self[f] = len(self)
            self.chars += len(f) + 8
        return new, forgot


def _slices(texts, max_chars: int = 500_000) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``max_chars`` characters."""
    part, chars = [], 0
    for text in texts:
        part.append(text)
        chars += len(text)
        if chars > max_chars:
            yield part
            part, chars = [], 0
    if part:
        yield part


class Memory:
    """What a worker knows of the fragments it has met: sizes, written groups and linked pairs.

    Learns the fragments of one list of texts at a time and forgets all
    after ``max_chars`` characters.
    """

    def __init__(self, aligner: Aligner, max_chars: int = 3_000_000):
        self.aligner = aligner
        self.max_chars = max_chars
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.chars = 0
        self.sizes = np.zeros((0, 4), np.int64)
        self.written: list[str] = []
        self.broken: set[int] = set()
        # Fragment i links pairs[starts[i]:starts[i + 1]].
        self.starts, self.pairs, self.links = (np.zeros(n, np.int64) for n in (1, 0, 0))

    def numbers(self, texts: list[list[str]]) -> list[list[int]]:
        """The number of each fragment of each text, learning those not met before."""
        if self.chars > self.max_chars:
            self.forget()
        new = list({f for parts in texts for f in parts if f not in self.number})
        if new:
            first = len(self.number)
            self.number.update(zip(new, range(first, first + len(new))))
            self.chars += sum(map(len, new)) + 8 * len(new)
            found = self.aligner.align(new)
            self.sizes = np.concatenate([self.sizes, found.sizes])
            self.written += self.aligner.written(found)
            self.broken.update((first + np.flatnonzero(~found.valid)).tolist())
            ends = np.searchsorted(found.fragment, np.arange(len(new)), "right")
            self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
            self.pairs = np.concatenate([self.pairs, found.pair])
            self.links = np.concatenate([self.links, found.links])
        return [list(map(self.number.__getitem__, parts)) for parts in texts]

    def linked(self, numbers: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's distinct pairs, in the order of the texts: text, pair, links."""
        text = np.repeat(np.arange(len(numbers)), list(map(len, numbers)))
        fragment = np.fromiter(chain.from_iterable(numbers), np.int64, len(text))
        start = self.starts[fragment]
        n = self.starts[fragment + 1] - start
        at = np.arange(n.sum()) + np.repeat(start - (np.cumsum(n) - n), n)
        distinct, code = np.unique(self.pairs[at], return_inverse=True)
        held, where = np.unique(np.repeat(text, n) * len(distinct) + code, return_inverse=True)
        links = np.bincount(where, self.links[at], len(held)).astype(np.int64)
        text, code = np.divmod(held, max(len(distinct), 1))
        return text, distinct[code], links


def _slices(texts, max_chars: int = 500_000) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``max_chars`` characters."""
    part, chars = [], 0
    for text in texts:
        part.append(text)
        chars += len(text)
        if chars > max_chars:
            yield part
            part, chars = [], 0
    if part:
        yield part


def linked_texts(texts: DataFrame, tokenizers) -> DataFrame:
    """Token, group and link counts of each text, its groups' digest, and its distinct linked pairs."""
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"]

    def measure(batches):
        memory = Memory(Aligner(*tokenizers.value))
        for batch in batches:
            done = 0
            for part in _slices(batch["text"]):
                numbers = memory.numbers([fragments(t) if t else [] for t in part])
                numbers = [n if memory.broken.isdisjoint(n) else [] for n in numbers]
                text, pairs, links = memory.linked(numbers)
                cuts = np.searchsorted(text, np.arange(len(part) + 1)).tolist()
                rows = []
                for n, i, j in zip(numbers, cuts, cuts[1:]):
                    written = ";".join(map(memory.written.__getitem__, n))
                    digest = sha256(written.encode()).hexdigest() if n else ""
                    rows.append((*memory.sizes[n].sum(axis=0).tolist(), digest, pairs[i:j], links[i:j]))
                out = pd.DataFrame(rows, columns=names)
                out.insert(0, "id", batch["id"].array[done : done + len(part)])
                done += len(part)
                yield out

    id_type = texts.schema["id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in names[:4])
    schema = f"id {id_type}, {counts}, groups_sha256 string, pairs array<long>, links array<long>"
    return texts.mapInPandas(measure, schema)


def pair_counts(linked: DataFrame) -> DataFrame:
    """How many texts hold each pair of linked ids: ``pair``, ``n`` and ``best``.

    ``best`` marks the a-id's most frequent pairs, ties included.
    """
    sums = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    sums = staged(sums, "pair-sums").withColumn("a", F.shiftright("pair", ID_BITS))
    # One row for each id of the vocabulary.
    top = sums.groupBy("a").agg(F.max("n").alias("top"))
    return sums.join(top, "a").select("pair", "n", (F.col("n") == F.col("top")).alias("best"))


def frequent_pairs(counts: DataFrame, size: int) -> DataFrame:
    """The most frequent pairs, at most ``size`` of them; equally frequent ones go together."""
    # Eight steps for each power of two: a few hundred rows at most.
    step = F.floor(F.log2("n") * 8)
    steps = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    total, least = 0, None
    for row in steps:
        total += row["count"]
        if total > size:
            break
        least = row["step"]
    return counts.filter(step >= least) if least is not None else counts.limit(0)


def _with_table_sums(linked: DataFrame, frequent: DataFrame) -> DataFrame:
    """Sum the counts of each text's links where ``frequent`` has their pair; leave the other pairs."""
    known = frequent.toArrow().sort_by("pair")
    columns = tuple(known.column(c).to_numpy() for c in ("pair", "n", "best"))
    table = linked.sparkSession.sparkContext.broadcast(columns)

    def look_up(batches):
        known, n, best = table.value
        for batch in batches:
            pairs, links = batch.column("pairs"), batch.column("links")
            text = np.repeat(np.arange(batch.num_rows), np.diff(pairs.offsets.to_numpy()))
            pairs, links = pairs.flatten().to_numpy(), links.flatten().to_numpy()
            at = np.searchsorted(known, pairs)
            hit = at < len(known)
            hit[hit] = known[at[hit]] == pairs[hit]
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], text[hit], links[hit] * best[at[hit]])
            np.add.at(sums[1], text[hit], links[hit] * n[at[hit]])
            offsets = np.searchsorted(text[~hit], np.arange(batch.num_rows + 1)).astype(np.int32)
            rest = [pa.ListArray.from_arrays(offsets, x[~hit]) for x in (pairs, links)]
            kept = [batch.column(c) for c in names[:-4]]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, sums), *rest], names)

    kept = [f for f in linked.schema if f.name not in ("pairs", "links")]
    added = [StructField("n_best", LongType()), StructField("count_sum", LongType())]
    schema = StructType([*kept, *added, linked.schema["pairs"], linked.schema["links"]])
    names = schema.names
    return linked.mapInArrow(look_up, schema)


def align_tokenizers(
    docs: DataFrame,
    byte_level_path: str,
    pieces_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    table_size: int = 524_288,
) -> DataFrame:
    """Align a byte-level BPE (a) and a SentencePiece BPE (b) over every text.

    Per row of ``docs``: its id, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links``, ``n_best`` (links whose id pair is in the most texts that
    any pair of its a-id is in), ``count_sum`` (over links, the number of
    texts that hold the pair) and ``groups_sha256``, a digest of the groups'
    ids. Null and empty texts, and texts that a tokenizer does not reproduce
    byte by byte (the piece model has no way to write its own space symbol),
    give zeros and an empty digest. Repeated rows count separately; other
    columns are ignored. ``table_size`` bounds the broadcast table of pairs
    and does not influence the results.
    """
    model = Path(pieces_path).read_bytes()
    check_separable(model)
    tokenizers = (Path(byte_level_path).read_text("utf-8"), model)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    linked = linked_texts(texts, docs.sparkSession.sparkContext.broadcast(tokenizers))
    linked = staged(linked.withColumn("row", F.monotonically_increasing_id()), "linked-texts")
    counts = staged(pair_counts(linked), "pair-counts")
    summed = staged(_with_table_sums(linked, frequent_pairs(counts, table_size)), "summed-links")

    rare = summed.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("r"))
    rare = rare.select("row", F.col("r.pairs").alias("pair"), F.col("r.links").alias("links"))
    found = rare.join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("links") * F.col("best").cast("long")).alias("rare_best"),
        F.sum(F.col("links") * F.col("n")).alias("rare_sum"),
    )
    return summed.join(found, "row", "left").select(
        F.col("id").alias(id_col),
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
