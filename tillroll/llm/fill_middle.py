"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut between lines into prefix, middle and suffix, and the middle moves to
the end. Finding the k-th line's end in a long text takes no scan of its lines: the
text lies in fixed blocks, Fenwick trees hold the blocks' counts of line ends and
code points, one descent finds the block, and only that block is searched.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4096
MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle


class BlockCounts:
    """Line ends and code points of a UTF-8 text, as Fenwick trees over blocks of `size` bytes."""

    def __init__(self, text: bytes, size: int = BLOCK_BYTES):
        self.text, self.size = np.frombuffer(text, np.uint8), size
        starts = range(0, len(text), size)
        sums = np.zeros((len(starts) + 1, 2), np.int64)
        for i, start in enumerate(starts):
            block = self.text[start : start + size]
            sums[i + 1] = np.count_nonzero(block == 10), self._chars(block)
        np.cumsum(sums, axis=0, out=sums)
        self.ends, self.chars = sums[-1].tolist()
        #: Lines: each ends with its \n, the last one perhaps with the text.
        self.lines = self.ends + (len(text) > 0 and text[-1] != 10)
        i = np.arange(len(sums))
        self.tree = (sums - sums[i - (i & -i)]).tolist()

    @staticmethod
    def _chars(part: np.ndarray) -> int:
        return int(np.count_nonzero((part & 0xC0) != 0x80))  # other bytes continue a code point

    def after_line(self, k: int) -> tuple[int, int]:
        """Bytes and code points up to the end of the k-th line."""
        if k > self.ends or k == self.lines:
            return len(self.text), self.chars
        if k == 0:
            return 0, 0
        block, chars, step = 0, 0, 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and self.tree[block + step][0] < k:
                block += step
                k, chars = k - self.tree[block][0], chars + self.tree[block][1]
        start = block * self.size
        here = self.text[start : start + self.size]
        cut = int(np.flatnonzero(here == 10)[k - 1]) + 1
        return start + cut, chars + self._chars(here[:cut])


def rearrange(
    name: str, text: bytes, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50, marks: tuple[str, str, str] = MARKS
) -> tuple[int, str, int | None, int | None, bytes]:
    """Lines, form, code points of prefix and middle, and the rearranged text.

    Forms: `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle) or `plain`
    (unchanged: empty, not chosen, or holding one of `marks`). All choices are fixed by seed and name.
    """
    blocks = BlockCounts(text)
    drawn = hashlib.sha256(f"{seed}:{name}".encode()).digest()
    first, second, chosen, order = (int.from_bytes(drawn[i : i + 4]) for i in range(0, 16, 4))
    p, s, m = (x.encode() for x in marks)
    if not text or chosen % 100 >= percent or any(x in text for x in (p, s, m)):
        return blocks.lines, "plain", None, None, text
    low, high = sorted((first % (blocks.lines + 1), second % (blocks.lines + 1)))
    (a, a_chars), (b, b_chars) = blocks.after_line(low), blocks.after_line(high)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first_percent:
        return blocks.lines, "spm", a_chars, b_chars - a_chars, b"".join((s, suffix, p, prefix, m, middle))
    return blocks.lines, "psm", a_chars, b_chars - a_chars, b"".join((p, prefix, s, suffix, m, middle))


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """`doc_id`, `n` (lines), `form`, `prefix_chars`, `middle_chars` and `output` of every row of `docs`.

    See `rearrange` for the forms. A null text counts as empty, a null id as the text
    "null"; rows with equal ids are cut alike. Other columns are not read. Each mark is
    one `<`, other characters and one `>`, so that marks can't arise where parts meet.
    """
    columns = ["n", "form", "prefix_chars", "middle_chars", "output"]

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output binary")
    def cut(names: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [rearrange(name, text or b"", seed, percent, suffix_first_percent, marks) for name, text in zip(names, texts, strict=True)]
        return pd.DataFrame(rows, columns=columns).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))
    found = docs.select("doc_id", cut(name, F.col("text").cast("binary")).alias("cut")).select("doc_id", "cut.*")
    return found.withColumn("output", F.col("output").cast("string"))


def original_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that `fill_in_middle` rearranged, from its output and form alone."""
    parts = F.split(output, "|".join(f"\\Q{m}\\E" for m in marks), -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
