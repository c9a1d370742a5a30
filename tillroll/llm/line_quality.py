"""Quality rules for documents: counts over the whole text, and lines labelled as content or boilerplate.

The lines of a text are labelled together by a linear-chain conditional random
field: each line's features speak for or against boilerplate, and neighbouring
lines tend to be of one kind. Viterbi decoding finds the best labels, and a
document stays if enough of its words lie in content.

The field is trained on documents that are labelled as good or poor. All lines
of good ones are content. Which lines of a poor one are to blame is not known:
first all are taken to be, then those that the features alone call boilerplate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labels import labelled_sample

TRAIN_ROWS = 8_000  # labelled documents that the field is trained on, about
TRAIN_LINES = 1_000  # of a text; this bounds what the driver collects
CHAIN_LINES = 64  # longer documents are cut into chains of so many lines for training
BLANKS = " \t\n\x0b\f\r"
#: `str.split` also splits at these; here they are part of a word.
OTHER_BLANKS = re.compile("[" + "".join(chr(i) for i in range(0x3001) if chr(i).isspace() and chr(i) not in BLANKS) + "]")
SYMBOLS = "#*$%&|<>"
STEPS = (0.02, 0.05, 0.1, 0.2, 0.35, 0.6)  # shares count anew above each of these
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: What a code point is, as bits: blank, symbol, upper case, lower case, digit, line end, ends a sentence, exclaims.
KINDS = np.zeros(0x110000, np.uint8)
KINDS[[ord(c) for c in BLANKS]] |= 1
KINDS[[ord(c) for c in SYMBOLS]] |= 2
KINDS[:0x2000] |= np.array([(chr(i).isupper() << 2) | (chr(i).islower() << 3) | (chr(i).isdigit() << 4) for i in range(0x2000)], np.uint8)
KINDS[10] |= 32
KINDS[[ord(c) for c in ".?:;…。！？"]] |= 64
KINDS[ord("!")] |= 128


def measure(text: str | None) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The counts named in COUNTS, and each line's number of words and shares of what KINDS and repetition say.

    Words are runs of anything but blanks. Equal words are recognised by 64-bit hashes.
    """
    text = text or ""
    kinds = KINDS[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    words = (OTHER_BLANKS.sub("\ufffd", text) if OTHER_BLANKS.search(text) else text).split()
    n = len(words)
    ends = np.append(np.flatnonzero(kinds & 32), len(kinds))
    starts = np.concatenate(([0], ends[:-1] + 1))

    def per_line(has: np.ndarray) -> np.ndarray:
        upto = np.concatenate(([0], np.cumsum(has, dtype=np.int64)))
        return upto[ends] - upto[starts]

    inside = kinds & 1 == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    line_words = per_line(first)
    hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    again = np.zeros(n + 2, bool)
    if n > 2:
        mix = np.uint64(0x9E3779B97F4A7C15)
        windows = (hashes[:-2] * mix + hashes[1:-1]) * mix + hashes[2:]
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        twice = np.zeros(n - 2, bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        again[:n] = np.concatenate((twice, [False] * 2)) | np.concatenate(([False], twice, [False])) | np.concatenate(([False] * 2, twice))
    again = again[:n]
    echo = np.zeros(n, bool)
    echo[1:] = hashes[1:] == hashes[:-1]
    lines = [line for line, k in zip(text.split("\n"), line_words.tolist(), strict=True) if k]
    counts = [n, int(inside.sum()), int((kinds & 2 > 0).sum()), len(lines) - len(set(lines)), int(again.sum())]
    word_ends = np.cumsum(line_words)

    def per_line_of_words(has: np.ndarray) -> np.ndarray:
        upto = np.concatenate(([0], np.cumsum(has, dtype=np.int64)))
        return upto[word_ends] - upto[word_ends - line_words]

    chars, upper = per_line(inside), per_line(kinds & 4 > 0)
    letters, some = upper + per_line(kinds & 8 > 0), np.maximum(line_words, 1)
    shares = np.stack([
        per_line(kinds & 2 > 0) / np.maximum(chars, 1), upper / np.maximum(letters, 1), per_line(kinds & 16 > 0) / np.maximum(chars, 1),
        np.minimum(per_line(kinds & 128 > 0) / some, 1), np.minimum(per_line(kinds & 64 > 0) / some, 1),
        per_line_of_words(again) / some, per_line_of_words(echo) / some,
    ], 1)
    return counts, line_words, shares


def line_features(line_words: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The features of lines: each share on its own and against STEPS, and whether the line is short."""
    steps = (shares[:, :, None] > np.array(STEPS)).reshape(len(shares), -1)
    sizes = line_words[:, None] < np.array([1, 4, 12, 1 << 62])  # the last is always true
    return np.concatenate((shares, steps, sizes), 1)


@dataclass
class LineField:
    """A linear-chain conditional random field with two labels, 0 for content and 1 for boilerplate."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a document's lines (Viterbi)."""
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        first, *others = (features @ self.weights).tolist()
        best0, best1, back = 0.0, first, []
        for score in others:
            back.append((best1 + to0 > best0 + stay0, best1 + stay1 > best0 + to1))
            best0, best1 = max(best0 + stay0, best1 + to0), max(best0 + to1, best1 + stay1) + score
        out = np.full(len(features), best1 > best0, np.int64)
        for i in range(len(back) - 1, -1, -1):
            out[i] = back[i][out[i + 1]]
        return out

    @classmethod
    def fit(cls, chains: list[np.ndarray], poor: np.ndarray) -> LineField:
        """Train on the line features of documents, of which `poor` says whether they are."""
        cut = [(c[i : i + CHAIN_LINES], p) for c, p in zip(chains, poor, strict=True) for i in range(0, len(c), CHAIN_LINES)]
        cut.sort(key=lambda c: -len(c[0]))
        x = np.concatenate([c for c, _ in cut])
        lengths = np.array([len(c) for c, _ in cut])
        blamed = np.repeat([bool(p) for _, p in cut], lengths)
        field = cls(np.zeros(x.shape[1]), np.zeros((2, 2)))
        field._climb(x, lengths, blamed, chained=False)
        for _ in range(2):
            field._climb(x, lengths, blamed & (x @ field.weights > 0), chained=True)
        return field

    def _climb(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray, chained: bool, rounds: int = 150) -> None:
        """Maximise the labels' likelihood, with Adam. `lengths` are those of the chains in `x`, the longest first."""
        y = labels.astype(np.int64)
        inner = np.ones(len(y), bool)
        inner[np.cumsum(lengths) - lengths] = False
        pairs = np.bincount(2 * y[np.flatnonzero(inner) - 1] + y[inner], minlength=4)
        params = np.concatenate((self.weights, self.moves.ravel()))
        mean, square = np.zeros_like(params), np.zeros_like(params)
        for t in range(1, rounds + 1):
            scores, moved = x @ params[:-4], np.zeros(4)
            if chained:
                likely, moved = chain_marginals(scores, lengths, params[-4:].reshape(2, 2))
            else:
                likely = 1 / (1 + np.exp(-scores.clip(-30, 30)))
            slope = np.concatenate(((y - likely) @ x, (pairs - moved) * chained)) / len(y) - 1e-4 * params
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            params = params + 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
        self.weights, self.moves = params[:-4], params[-4:].reshape(2, 2)


def chain_marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of label 1, and the expected moves between labels (forward-backward).

    `lengths` are those of the chains that `scores` holds one after another, the longest first.
    """
    local, step, starts = np.exp(np.stack((-scores / 2, scores / 2), 1).clip(-30, 30)), np.exp(moves), np.cumsum(lengths) - lengths
    ahead, behind = local.copy(), np.ones_like(local)
    places = [starts[: np.searchsorted(-lengths, -t, "left")] + t for t in range(1, lengths[0])]
    for at in places:
        now = (ahead[at - 1] @ step) * local[at]
        ahead[at] = now / now.sum(1, keepdims=True)
    for at in reversed(places):
        now = (local[at] * behind[at]) @ step.T
        behind[at - 1] = now / now.sum(1, keepdims=True)
    both = ahead * behind
    at = np.concatenate([*places, np.zeros(0, np.int64)]).astype(np.int64)
    pair = ahead[at - 1][:, :, None] * step * (local * behind)[at][:, None, :]
    return both[:, 1] / both.sum(1), (pair / pair.sum((1, 2), keepdims=True)).sum(0).ravel()


def train_line_field(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> LineField | None:
    """A field fitted on the first TRAIN_LINES lines of about `rows` of the documents that `labels` (`doc_id`, `quality`: 1 is good) covers.

    None if they are all of one kind; then nothing can be told apart.
    """

    def of_texts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [[x[:TRAIN_LINES] for x in measure(t)[1:]] for t in part["text"]]
            yield pd.DataFrame({
                "good": part["label"], "words": [w.astype("<i4").tobytes() for w, _ in found], "shares": [s.astype("<f4").tobytes() for _, s in found],
            })

    sample = labelled_sample(docs, labels, "quality", rows).mapInPandas(of_texts, "good int, words binary, shares binary").toPandas()
    if sample["good"].nunique() < 2:
        return None
    chains = [
        line_features(w, np.frombuffer(s, "<f4").reshape(len(w), -1))
        for w, s in zip((np.frombuffer(w, "<i4") for w in sample["words"]), sample["shares"], strict=True)
    ]
    return LineField.fit(chains, sample["good"].to_numpy() == 0)


def judge_documents(docs: DataFrame, field: LineField | None, least_words: int = 50, least_content: float = 0.5) -> DataFrame:
    """`docs` with the COUNTS, `base_failed`, `content_share` and `kept`; these replace columns of the same names.

    `base_failed`: fewer than `least_words` words, or more than half of them in
    repeated windows of three. Other documents are kept if at least
    `least_content` of their words lie in content lines. A null text counts as empty.
    """
    shape = ", ".join(f"{c}: bigint" for c in COUNTS)

    @F.pandas_udf(f"struct<{shape}, content_share: double>")
    def judge(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            rows = []
            for text in texts:
                counts, line_words, shares = measure(text)
                content = line_words.sum()
                if field is not None:
                    content = line_words[field.decode(line_features(line_words, shares)) == 0].sum()
                rows.append((*counts, content / max(1, counts[0])))
            yield pd.DataFrame(rows, columns=[*COUNTS, "content_share"])

    name = "__line_quality"
    found = docs.withColumn(name, judge("text"))
    found = found.withColumns({c: F.col(f"{name}.{c}") for c in (*COUNTS, "content_share")}).drop(name)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= least_content))


def drop_poor(docs: DataFrame, field: LineField | None, least_words: int = 50, least_content: float = 0.5) -> DataFrame:
    """The documents that `judge_documents` keeps, with their own columns only."""
    judged = judge_documents(docs.select(F.struct(*docs.columns).alias("__row"), "text"), field, least_words, least_content)
    return judged.where("kept").select("__row.*")
