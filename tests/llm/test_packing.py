"""Packing: token pieces against the tokenizer, dominance and best fit against brute force."""

import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pytest

from ledgerline.llm import packing

TOKENIZER = "word_bpe_49k.json"


def least_sequences(lengths, capacity):
    """Fewest sequences that hold all lengths, by trying every set for the longest one."""

    @lru_cache(None)
    def solve(left):
        if not left:
            return 0
        first, rest = left[-1], left[:-1]

        def fill(i, room, kept):
            if i < 0:
                yield tuple(reversed(kept))
                return
            if rest[i] <= room:
                yield from fill(i - 1, room - rest[i], kept)
            yield from fill(i - 1, room, kept + [rest[i]])

        return 1 + min(solve(k) for k in set(fill(len(rest) - 1, capacity - first, [])))

    return solve(tuple(sorted(lengths)))


def counted(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1)


def best_fit_rooms(lengths, capacity):
    """Free room of every sequence after best fit, one piece at a time, longest first."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting) if fitting else capacity
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return sorted(rooms)


@pytest.mark.parametrize("capacity", [7, 12, 20])
def test_reduction_never_costs_a_sequence(capacity):
    rng = random.Random(capacity)
    reduced = 0
    for _ in range(250):
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]
        left = counted(lengths, capacity)
        settled = packing.reduce_instance(left)
        rest = np.repeat(np.arange(capacity + 1), left).tolist()
        n = sum(times for _, times in settled)
        assert all(sum(m * k for m, k in members.items()) <= capacity for members, _ in settled)
        assert n + least_sequences(rest, capacity) == least_sequences(lengths, capacity)
        reduced += len(rest) < len(lengths)
    assert reduced > 200


def test_best_fit_equals_one_piece_at_a_time():
    rng = random.Random(1)
    capacity = 50
    for _ in range(100):
        lengths = [rng.randint(1, 40) for _ in range(60)]
        groups = packing.best_fit(counted(lengths, capacity))
        got = [capacity - sum(m * k for m, k in g.items()) for g, times in groups for _ in range(times)]
        assert sorted(got) == best_fit_rooms(lengths, capacity)


def test_pack_places_every_row_once(spark):
    rng = random.Random(2)
    # Lengths that cannot be placed, a length shared by a third of the rows, and repeated rows.
    lengths = [None, 0, -3, 101, 100, 1] + [37] * 400 + [rng.randint(1, 100) for _ in range(800)]
    rows = [(i // 2, n, "x", 5) for i, n in enumerate(lengths)]
    table = spark.createDataFrame(rows, "id long, length long, size string, offset int").repartition(5)
    packed = packing.pack(table, capacity=100)
    assert packed.columns == ["id", "length", "size", "sequence_id", "offset"]
    got = packed.collect()
    assert sorted((r["id"], r["length"] or 0) for r in got) == sorted((r[0], r[1] or 0) for r in rows)
    sequences = {}
    for r in got:
        if r["length"] is None or not 1 <= r["length"] <= 100:
            assert r["sequence_id"] is None and r["offset"] is None
        else:
            sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) <= len(best_fit_rooms([n for n in lengths if n and 1 <= n <= 100], 100))
    assert packing.pack(table.limit(0), capacity=100).count() == 0


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    texts = [
        None, "", " \n", "Don't   STOP<|endoftext|>now", "a\x1cb \x1f c", "é É ΟΔΟΣ ΟΔΟΣ. İ", "日本語　テスト 😀",
        "word " * 500, "x" * 3000, "same", "same",
    ]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int")
    pieces = packing.token_pieces(docs, path, capacity=64, keep_ids=True)
    got = {}
    for r in sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        ids = got.setdefault(r["doc_id"], [])
        assert (r["start"], r["length"]) == (len(ids), len(r["ids"])) and r["length"] <= 64
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        ids += r["ids"]
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    assert got == want

    packed = packing.pack(pieces, capacity=64)
    sequences = {r["sequence_id"]: r["ids"] for r in packing.packed_ids(packed).collect()}
    for r in packed.collect():
        held = sequences[r["sequence_id"]]
        assert held[r["offset"] : r["offset"] + r["length"]] == r["ids"]


def test_parts_stay_known_when_words_are_forgotten():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        words = packing.WordIds(file.read(), max_words=4)
    texts = ["Stem, stem. Don't DON'T's l'été's été!été 'll x'llé", "a1b22 ×÷ <|x STEM<|endoftext|>stem 'S''s, ß.ÿ", "stem? stem;"]
    for text in texts * 2:
        assert words.of_text(text) == words.encode(text)
    words.part_ids.clear()
    words.of_text("stem")
    known = words.part_ids["stem"]
    words.of_text("Stem sTem stEm steM STem stEM")
    assert len(words) < 7 and words.part_ids["stem"] is known
