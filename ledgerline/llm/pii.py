"""Personal data in texts: pattern rules plus a character tagger trained on what they find.

The rules give exact spans of e-mail addresses, IP addresses, card and
phone numbers. A bidirectional LSTM with CRF transitions learns them by
their characters and surroundings and adds spans that the rules miss,
such as numbers in another notation. It reads overlapping windows; a
span counts where it lies furthest from its window's edges.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
USER = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
SIGNAL = re.compile(r"[@0-9]")
# Texts worth training on: they hold an address or enough digits in a row.
LIKELY = r"@[A-Za-z0-9-]+\.|[0-9]\.[0-9]+\.[0-9]|[0-9]([ ().-]{0,2}[0-9]){8}"


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return 9 <= len(digits) <= 15


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses, searched from each @ backwards so that long words cost no more than short ones."""
    found, last = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in USER:
            start -= 1
        if start < m.start():
            found.append((start, m.end()))
            last = m.end()
    return found


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of every valid pattern match, by kind and start."""
    if not SIGNAL.search(text):
        return []
    return [(0, a, b) for a, b in _emails(text)] + [
        (KINDS.index(kind), m.start(), m.end())
        for kind, pattern in PATTERNS.items()
        for m in pattern.finditer(text)
        if _valid(kind, m.group())
    ]


# Character classes: letters by case, digits and each mark that occurs in personal data.
MARKS = "@.-+()_%: /,\n"
N_CHARS = 5 + len(MARKS)
N_TAGS = 1 + 2 * len(KINDS)  # outside, then begin and inside of each kind
CODES = np.full(0x250, 4, np.int64)
for _c in range(0x250):
    _s = chr(_c)
    if _s in MARKS:
        CODES[_c] = 5 + MARKS.index(_s)
    elif _s.isdigit():
        CODES[_c] = 1
    elif _s.isalpha():
        CODES[_c] = 2 if _s.islower() else 3


def encode(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return CODES[np.minimum(points, 0x24F)]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsum(x, axis):
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class Tagger:
    """Bidirectional LSTM over character classes with a linear-chain CRF on top."""

    def __init__(self, hidden: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {"out": rng.normal(0, 0.2, (2 * hidden, N_TAGS)), "bias": np.zeros(N_TAGS),
                  "move": np.zeros((N_TAGS, N_TAGS))}
        for way in "fb":
            self.p["in" + way] = rng.normal(0, 0.4, (N_CHARS, 4 * hidden))
            self.p["re" + way] = rng.normal(0, 0.25, (hidden, 4 * hidden))
            self.p["in" + way][:, hidden : 2 * hidden] += 1.0  # remember at first

    def _read(self, codes, way, keep=None):
        """Hidden states (time, batch, hidden) of one direction; ``keep`` collects what training needs."""
        size = self.hidden
        h = c = np.zeros((codes.shape[1], size))
        states = np.empty((*codes.shape, size))
        order = range(len(codes)) if way == "f" else range(len(codes) - 1, -1, -1)
        for t in order:
            z = self.p["in" + way][codes[t]] + h @ self.p["re" + way]
            gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
            i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
            before, last = c, h
            c = f * c + i * new
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            if keep is not None:
                keep.append((t, i, f, o, new, before, squashed, last))
        return states

    def _learn(self, codes, way, steps, d_states, grads):
        """Back-propagate through one direction."""
        dh = dc = 0.0
        for t, i, f, o, new, before, squashed, last in reversed(steps):
            dh = dh + d_states[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate(
                [dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                 dc * i * (1 - new**2)], axis=1)
            np.add.at(grads["in" + way], codes[t], dz)
            grads["re" + way] += last.T @ dz
            dh, dc = dz @ self.p["re" + way].T, dc * f

    def gradients(self, codes, tags):
        """Mean negative log-likelihood of ``tags`` (time, batch) and its gradients."""
        steps_f, steps_b = [], []
        states = np.concatenate(
            [self._read(codes, "f", steps_f), self._read(codes, "b", steps_b)], axis=2)
        scores, move = states @ self.p["out"] + self.p["bias"], self.p["move"]
        length, batch = codes.shape
        ahead, behind = [scores[0]], [np.zeros((batch, N_TAGS))]
        for t in range(1, length):
            ahead.append(scores[t] + _logsum(ahead[-1][:, :, None] + move, 1))
            behind.append(_logsum(move + (scores[-t] + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _logsum(ahead[-1], 1)
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        d = np.exp(np.array(ahead) + np.array(behind) - total[:, None])
        rows = np.arange(batch)
        gold = 0.0
        for t in range(length):
            d[t, rows, tags[t]] -= 1
            gold = gold + scores[t, rows, tags[t]]
            if t:
                gold = gold + move[tags[t - 1], tags[t]]
                pair = ahead[t - 1][:, :, None] + move + (scores[t] + behind[t])[:, None, :]
                grads["move"] += np.exp(pair - total[:, None, None]).sum(0)
                np.add.at(grads["move"], (tags[t - 1], tags[t]), -1)
        grads["out"] = np.einsum("tbh,tbk->hk", states, d)
        grads["bias"] = d.sum((0, 1))
        d_states = d @ self.p["out"].T
        self._learn(codes, "f", steps_f, d_states[:, :, : self.hidden], grads)
        self._learn(codes, "b", steps_b, d_states[:, :, self.hidden :], grads)
        return float((total - gold).mean()), {k: g / batch for k, g in grads.items()}

    def fit(self, codes, tags, steps=150, batch=48, rate=0.02, seed=5):
        """Adam on random batches of windows (window, time)."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(codes), batch)
            _, grads = self.gradients(codes[rows].T, tags[rows].T)
            for k, g in grads.items():
                g = np.clip(g, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                step_size = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
                self.p[k] -= step_size * mean[k] / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def decode(self, codes):
        """Most likely tags (window, time) by the Viterbi algorithm."""
        codes = codes.T
        states = np.concatenate([self._read(codes, "f"), self._read(codes, "b")], axis=2)
        scores = states @ self.p["out"] + self.p["bias"]
        best, back = scores[0], []
        for t in range(1, len(codes)):
            paths = best[:, :, None] + self.p["move"]
            back.append(paths.argmax(1))
            best = scores[t] + paths.max(1)
        tags = np.empty(codes.shape, np.int64)
        tags[-1] = best.argmax(1)
        for t in range(len(codes) - 2, -1, -1):
            tags[t] = back[t][np.arange(codes.shape[1]), tags[t + 1]]
        return tags.T


WINDOW, STEP = 64, 32


def windows(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an @, which all personal data has."""
    last = -1
    starts = set()
    for m in SIGNAL.finditer(text):
        slot = m.start() // STEP
        if slot != last:
            starts.update((max(slot - 1, 0) * STEP, slot * STEP))
            last = slot
    return sorted(starts)


def _window_codes(text: str, starts: list[int]) -> np.ndarray:
    codes = np.concatenate([encode(text), np.zeros(WINDOW, np.int64)])
    return np.stack([codes[s : s + WINDOW] for s in starts])


def tagged_spans(tags: np.ndarray, starts: list[int], length: int) -> list[tuple[int, int, int]]:
    """Spans of all windows of a text; of overlapping ones the one furthest from its window's edges."""
    found = []
    for row, start in zip(tags, starts):
        at = 0
        while at < WINDOW:
            tag = row[at]
            if tag % 2 == 1:  # begins a span
                end = at + 1
                while end < WINDOW and row[end] == tag + 1:
                    end += 1
                cut = (at == 0 and start > 0) or (end == WINDOW and start + end < length)
                if not cut and start + end <= length:
                    found.append((-min(at, WINDOW - end), start + at, start + end, tag // 2))
                at = end
            else:
                at += 1
    kept: list[tuple[int, int, int]] = []
    taken = np.zeros(length, bool)
    for _, start, end, kind in sorted(found):
        if not taken[start:end].any():
            taken[start:end] = True
            kept.append((kind, start, end))
    return sorted(kept)


def _plausible(kind: int, found: str) -> bool:
    """Whether a tagged span has what its kind cannot lack."""
    digits = sum(c.isdigit() for c in found)
    if KINDS[kind] == "email":
        return "@" in found[1:-1] and not re.search(r"\s", found)
    least, most = {"ip": (4, 12), "card": (13, 19), "phone": (9, 15)}[KINDS[kind]]
    if KINDS[kind] == "card" and not _luhn(re.sub(r"[^0-9]", "", found)):
        return False
    return least <= digits <= most and found[-1].isdigit() and not re.search(r"[^\W\d_]", found)


def _training_windows(starts: list[int], tags: np.ndarray, most: int) -> list[int]:
    """Up to ``most`` windows from anywhere in a text: three in four with spans, if there are so many."""
    order = np.random.default_rng(len(tags)).permutation(starts).tolist()
    marked = [s for s in order if tags[s : s + WINDOW].any()]
    plain = [s for s in order if not tags[s : s + WINDOW].any()]
    first = marked[: max(most * 3 // 4, most - len(plain))]
    return sorted(first + plain[: most - len(first)])


def fit_tagger(docs: DataFrame, max_texts: int = 2000, max_windows: int = 8, **training) -> Tagger:
    """Train on a bounded sample: ``max_windows`` windows of each of ``max_texts`` texts with rule spans.

    The texts are the first by hash, their windows come from anywhere in them.
    """

    @F.pandas_udf("array<array<long>>")
    def labelled(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            spans = rule_spans(text)
            tags = np.zeros(len(text) + WINDOW, np.int64)
            for kind, a, b in spans:
                tags[a:b] = 2 * kind + 2
                tags[a] = 2 * kind + 1
            starts = _training_windows(windows(text), tags, max_windows)
            rows.append(
                [np.concatenate([c, tags[s : s + WINDOW]]) for s, c in zip(starts, _window_codes(text, starts))]
                if spans
                else []
            )
        return pd.Series(rows)

    chosen = (
        docs.select("text", F.xxhash64("text").alias("order")).filter(F.col("text").rlike(LIKELY))
        .dropDuplicates(["order"]).orderBy("order").limit(max_texts)
        .select("order", labelled("text").alias("rows")).orderBy("order").collect()
    )
    rows = np.array([w for r in chosen for w in r["rows"]], np.int64)
    tagger = Tagger()
    return tagger.fit(rows[:, :WINDOW], rows[:, WINDOW:], **training) if len(rows) else tagger


def find_spans(text: str, tagger: Tagger | None) -> list[tuple[int, int, int]]:
    """Rule spans and the tagger's further ones, by kind and start."""
    spans = rule_spans(text)
    starts = windows(text) if tagger else []
    if starts:
        codes = _window_codes(text, starts)
        tags = np.concatenate([tagger.decode(codes[i : i + 512]) for i in range(0, len(codes), 512)])
        covered = np.zeros(len(text) + 1, bool)
        for _, a, b in spans:
            covered[a:b] = True
        spans = spans + [
            (k, a, b)
            for k, a, b in tagged_spans(tags, starts, len(text))
            if not covered[a:b].any() and _plausible(k, text[a:b])
        ]
    return sorted(spans)


def _joined(spans) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Per row: ``doc_id``, rule matches per kind, ``base_sha256`` of their spans, and all ``spans``.

    Spans are ``kind:start:end`` in code points, end exclusive. Null and
    empty texts have none. Rows are read one by one, so repeated rows give
    equal results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    counts = [f"n_{k}" for k in KINDS]

    @F.pandas_udf(", ".join(f"{c} long" for c in counts) + ", base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base = rule_spans(text)
            kinds = [k for k, _, _ in base]
            digest = hashlib.sha256(_joined(base).encode()).hexdigest()
            found = _joined(find_spans(text, shared.value))
            rows.append((*(kinds.count(k) for k in range(len(KINDS))), digest, found))
        return pd.DataFrame(rows, columns=[*counts, "base_sha256", "spans"])

    return docs.select("doc_id", find(F.coalesce("text", F.lit(""))).alias("f")).select("doc_id", "f.*")


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``[EMAIL]``; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        cleaned = []
        for text in texts:
            if text is not None:
                parts, at = [], 0
                for a, b, kind in sorted((a, b, k) for k, a, b in find_spans(text, shared.value)):
                    if b > at:
                        parts += [text[at:a], f"[{KINDS[kind].upper()}]"] if a >= at else []
                        at = b
                text = "".join(parts) + text[at:]
            cleaned.append(text)
        return pd.Series(cleaned, dtype=object)

    return docs.withColumn("text", clean("text"))
