"""Aligned tokens of two tokenizers against a plain walk over whole texts."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from ledgerline.llm import alignment

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL, PIECES)]


def whole_text_groups(texts):
    """Groups (a-ids, b-ids) of each text, encoded in one go."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_path, b_path = paths()
    a, b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    value = alignment.byte_level_values()
    for text in texts:
        if not text:
            yield []
            continue
        encoded = a.encode(" " + text, add_special_tokens=False)
        left = [(i, bytes(value[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
        right = []
        for i in b.encode(text):
            piece = b.id_to_piece(i)
            right.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        want = (" " + text).encode()
        if b"".join(t for _, t in left) != want or b"".join(t for _, t in right) != want:
            yield []
            continue
        ends = [set(), set()]
        for side, tokens in zip(ends, (left, right)):
            at = 0
            for _, t in tokens:
                at += len(t)
                side.add(at)
        cuts = sorted(ends[0] & ends[1])
        groups = [([], []) for _ in cuts]
        for side, tokens in enumerate((left, right)):
            at = group = 0
            for i, t in tokens:
                at += len(t)
                groups[group][side].append(i)
                group += at == cuts[group]
        yield groups


def brute_force(texts):
    groups = list(whole_text_groups(texts))
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    counts = Counter(pair for held in links for pair in held)
    top = defaultdict(int)
    for (x, _), n in counts.items():
        top[x] = max(top[x], n)
    for g, held in zip(groups, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        yield (
            sum(len(a) for a, _ in g),
            sum(len(b) for _, b in g),
            len(g),
            sum(held.values()),
            sum(n for p, n in held.items() if counts[p] == top[p[0]]),
            sum(n * counts[p] for p, n in held.items()),
            sha256(written.encode()).hexdigest() if g else "",
        )


def odd_texts():
    rng = random.Random(5)
    alphabet = [" ", " ", "\n", "\t", "a", "the", "Ing", "0", "'s", "é", "日本", "😀", " ", "\x1c", "<s>", "\r\n", "ha", "="]
    mixed = ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(300)]
    fixed = [
        None, "", " ", "\n", "a", " a", "a ", "a  b", "a\n  b", "x ▁ y", "<|endoftext|> </s>", "\0 zero",
        "same text twice", "same text twice", "haha" * 2000, "word " * 3000,
    ]
    return fixed + mixed


@pytest.mark.parametrize("table_size", [0, 40, 1_000_000])
def test_alignment_equals_brute_force(spark, table_size):
    texts = odd_texts()
    rows = [(i, t, "x", 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string, row int").repartition(4)
    got = alignment.align_tokenizers(docs, *paths(), table_size=table_size).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == list(brute_force(texts))
    assert alignment.align_tokenizers(docs.limit(0), *paths()).count() == 0
