"""Best-fit packing of token sequences after a dominance reduction.

Lengths are whole numbers up to the capacity, so an instance of any size is
a short table of how many pieces have each length. The plan is made on that
table; Spark cuts, numbers and places the pieces themselves, so neither the
driver nor a task ever holds more than the table and the plan.

The reduction (after Martello and Toth) looks for pieces whose sequence can
be settled for good: a set of partners dominates if the members of every
other possible set fit into the places of its own. What is left is packed by
best fit, longest pieces first.
"""

from __future__ import annotations

import json
import re
import sys
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.alignment import byte_level_values
from ledgerline.llm.staging import staged

# Workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

END_ID = 0
# Control characters that Python takes for white space and tokenizers do not.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
# Words whose characters are all visible ASCII or Latin-1 letters, as the letters they begin with and the
# rest: these need no composing.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-~À-ÖØ-öø-ÿ]*)")
# How special tokens begin; they must be found before anything is split.
SPECIAL = "<|"
RANK_BITS = 44


class PartIds(dict):
    """Token ids of a tokenizer's pre-tokens as little-endian bytes, computed on demand; forgotten beyond ``max_parts``."""

    def __init__(self, model, max_parts: int):
        self.model = model
        self.max_parts = max_parts
        self.chars = {value: char for char, value in byte_level_values().items()}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.max_parts:
            self.clear()
        written = part if part.isascii() else "".join(map(self.chars.__getitem__, part.encode()))
        ids = self[part] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(written)])
        return ids


class WordIds(dict):
    """Token ids of white-space-free words as little-endian bytes, computed on demand.

    For a byte-level BPE that lower-cases, splits by a pattern that keeps
    runs of letters whole, and drops white space. Words of plain Latin
    letters, digits and punctuation are split here, so that their parts are
    encoded once; the tokenizer takes all others whole. Long words are never
    kept, and all are forgotten once ``max_words`` are held.
    """

    def __init__(self, tokenizer: str, max_words: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        steps = json.loads(tokenizer)["pre_tokenizer"]["pretokenizers"]
        self.parts = regex.compile(steps[0]["pattern"]["Regex"])
        self.part_ids = PartIds(self.tokenizer.model, max_words)
        self.max_words = max_words

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(word) > 40:
            return self.encode(word)
        if len(self) >= self.max_words:
            self.clear()
        plain = PLAIN.fullmatch(word)
        if not plain or SPECIAL in word:
            ids = self.encode(word)
        elif plain[1]:
            ids = self.part_ids[plain[1].lower()]
            if plain[2]:
                ids += self[plain[2]]
        else:
            ids = b"".join(map(self.part_ids.__getitem__, self.parts.findall(word.lower())))
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if any(c in text for c in NOT_SPACE):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Encode each text, end it with id 0 and cut it where it is longer than ``capacity``.

    The tokenizer is of the kind that ``WordIds`` describes. One row per piece: ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``
    and, on request, the ``ids``. Null and empty texts are the end id alone;
    repeated rows are encoded separately; other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    end = np.array([END_ID], "<u4").tobytes()
    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def cut(batches):
        words = WordIds(tokenizer.value)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = words.of_text(text) + end
                for start in range(0, len(ids) // 4, capacity):
                    part = ids[4 * start : 4 * (start + capacity)]
                    row = (key, start // capacity, start, len(part) // 4, zlib.crc32(part))
                    rows.append(row + (np.frombuffer(part, "<u4").astype("i4"),) * keep_ids)
            yield pd.DataFrame(rows, columns=names)

    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length long, ids_crc32 long"
    pieces = texts.mapInPandas(cut, schema + ", ids array<int>" * keep_ids)
    return pieces.withColumnRenamed("id", id_col)


def dominating_partners(left: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Partners for one piece of ``length`` that no other choice can beat, if such exist.

    ``left[n]`` counts the pieces of length ``n``, this one included.
    """
    room = len(left) - 1 - length
    others = left[: room + 1].copy()
    if length <= room:
        others[length] -= 1
    fits = np.flatnonzero(others)
    if not len(fits):
        return ()
    longest = int(fits[-1])
    shortest = np.repeat(fits[:3], np.minimum(others[fits[:3]], 3))[:3]
    if longest == room or shortest[:2].sum() > room or len(shortest) == 1:
        return (longest,)
    if len(shortest) == 3 and shortest.sum() <= room:
        return None
    # At most two partners fit. Partner each length with the longest and the next longer one.
    single = others[fits] == 1
    at = np.arange(len(fits))
    below = np.searchsorted(fits, room - fits, "right") - 1
    below -= (below == at) & single
    pair_sum = np.where(below >= 0, fits + fits[below], 0).max()
    if longest >= pair_sum:
        return (longest,)
    above = np.minimum(at + single, len(fits) - 1)
    paired = (fits + fits[above] <= room) & ~((above == at) & single)
    others[longest] -= 1
    second = np.flatnonzero(others[: room - longest + 1])
    if len(second) and second[-1] >= fits[paired].max():
        return (longest, int(second[-1]))
    return None


def reduce_instance(left: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Settle all dominated pieces: sets of lengths and how often each is used.

    Takes the settled pieces out of ``left``. Repeats until nothing more can
    be settled, as each set taken out can make another one dominate.
    """
    settled = []
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(left)[::-1].tolist():
            while left[length] and (partners := dominating_partners(left, length)) is not None:
                members = Counter((length, *partners))
                times = min(int(left[m]) // k for m, k in members.items())
                for m, k in members.items():
                    left[m] -= times * k
                settled.append((dict(members), times))
                changed = True
    return settled


def best_fit(left: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Best fit, longest first; equally filled sequences are handled together."""
    capacity = len(left) - 1
    by_room = defaultdict(list)  # free room -> [members, number of sequences]
    rooms: list[int] = []

    def put(members, times, room):
        if times:
            if not by_room[room]:
                insort(rooms, room)
            by_room[room].append((members, times))

    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            i = bisect_left(rooms, length)
            if i < len(rooms):
                room = rooms[i]
                members, times = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(i)
            else:
                room, members, times = capacity, {}, n
            each = room // length
            full = min(times, n // each)
            n -= full * each
            put(members | {length: each}, full, room - each * length)
            times -= full
            if times and n:
                put(members | {length: n}, 1, room - n * length)
                times, n = times - 1, 0
            if members:
                put(members, times, room)
    return [group for groups in by_room.values() for group in groups]


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as runs of ranks.

    Each run (first key, first rank, first sequence, pieces per sequence,
    offset) covers consecutive ranks of one length; the key joins length and
    rank. The number of runs depends on the capacity, not on the pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    ranks: Counter = Counter()
    runs, sequence = [], 0
    for members, times in reduce_instance(left) + best_fit(left):
        offset = 0
        for length, each in members.items():
            rank = ranks[length]
            runs.append(((length << RANK_BITS) + rank, rank, sequence, each, offset))
            ranks[length] += times * each
            offset += length * each
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    Pieces of a sequence lie side by side from offset 0. Rows whose length
    is null, below 1 or above ``capacity`` can't be placed and get nulls.
    Equal rows are placed separately. Existing columns of the two names are
    replaced.
    """
    spark = pieces.sparkSession
    usable = F.when(F.col(length_col).between(1, capacity), F.col(length_col)).otherwise(0)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*kept).alias("row"), usable.cast("long").alias("size"))

    def number(batches):
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            order = np.argsort(sizes, kind="stable")
            ordered = sizes[order]
            nth = np.empty_like(sizes)
            nth[order] = np.arange(len(sizes)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(sizes, minlength=capacity + 1)
            columns = [*batch.columns, pa.array(np.full(len(sizes), task)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "size", "task", "nth"])

    schema = StructType([*rows.schema, StructField("task", LongType()), StructField("nth", LongType())])
    numbered = staged(rows.mapInArrow(number, schema), "numbered-pieces")
    per_task = staged(numbered.groupBy("size", "task").agg(F.count("*").alias("n")), "piece-counts")
    totals = per_task.filter("size > 0").groupBy("size").agg(F.sum("n").alias("n")).collect()
    plan = spark.sparkContext.broadcast(packing_plan({r["size"]: r["n"] for r in totals}, capacity))

    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("size", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key, first, sequence, each, offset = plan.value.T
        size, rank = size.to_numpy(), rank.to_numpy()
        run = np.searchsorted(key, (size << RANK_BITS) + rank, "right") - 1
        nth = rank - first[run]
        placed = {
            "sequence_id": sequence[run] + nth // each[run],
            "offset": offset[run] + nth % each[run] * size,
        }
        return pd.DataFrame(placed)

    ranked = numbered.join(before, ["size", "task"]).withColumn("rank", F.col("nth") + F.col("before"))
    placed = ranked.filter("size > 0").withColumn("at", place("size", "rank")).select("row.*", "at.*")
    left_out = ranked.filter("size = 0").select(
        "row.*", F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset")
    )
    return placed.unionAll(left_out)


def packed_ids(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces that kept their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
