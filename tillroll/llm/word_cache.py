"""Fast exact tokenization: every distinct word of a text is encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

#: Characters with the Unicode property White_Space.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
OTHER_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: White space and the word after it. No token of the split patterns in use
#: reaches over the end of a word, so these parts encode independently.
SPACED_WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WORD_END = re.compile(f"[^{SPACE}](?=[{SPACE}])")
#: Kinds of bytes: blanks, marks that end a word in every split pattern, and letters.
BLANK, STOP, LETTER = 1, 2, 3
KINDS = np.zeros(256, np.uint8)
KINDS[list(b"\t\n\x0b\f\r ")], KINDS[list(b".,;:!?")] = BLANK, STOP
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
CACHED_WORDS = 1_000_000  # per worker; then the cache starts anew
BATCH_CHARS = 1 << 22  # texts encoded together look up each of their words once; takes some 100 MB


def spaced_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The SPACED_WORDS of all texts, mostly without the marks that end them, and how many such parts each text has."""
    joined = "".join(texts)
    if not joined.isascii() and OTHER_SPACE.search(joined):
        parts = [SPACED_WORDS.findall(t) for t in texts]
        return pa.array(chain.from_iterable(parts), pa.string()), np.array([len(p) for p in parts])
    # A word ends before a blank or, as more texts share words than sentences' ends, a mark. The array points into the joined text.
    data = joined.encode()
    sizes = np.array([len(t) if t.isascii() else len(t.encode()) for t in texts])
    ends = np.cumsum(sizes)
    kind = KINDS[np.frombuffer(data, np.uint8)]
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = (kind[1:] == BLANK) & (kind[:-1] != BLANK) | (kind[1:] == STOP) & (kind[:-1] == LETTER)
    begins[ends - sizes] = begins[ends] = True
    offsets = np.flatnonzero(begins).astype(np.int32)
    words = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
    before = np.searchsorted(offsets, np.append(0, ends))
    return words, np.diff(before)


class WordCache:
    """Encodes texts word by word, remembering each word's ids (little-endian, 32 bits)."""

    def __init__(self, encode: Callable[[list[str]], Iterator[bytes]]):
        self.encode, self.known = encode, {}

    def ids(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text; none for a null text. Very long texts go through in pieces."""
        waiting, size = [], 0
        for text in texts:
            text = text or ""
            if size + len(text) > BATCH_CHARS:
                yield from self._encoded(waiting)
                waiting, size = [], 0
            if len(text) > BATCH_CHARS:
                yield b"".join(found for piece in self._pieces(text) for found in self._encoded([piece]))
            else:
                waiting.append(text)
                size += len(text)
        yield from self._encoded(waiting)

    @staticmethod
    def _pieces(text: str) -> Iterator[str]:
        start = 0
        while start < len(text):
            end = WORD_END.search(text, start + BATCH_CHARS)
            end = end.end() if end else len(text)
            yield text[start:end]
            start = end

    def _encoded(self, texts: list[str]) -> Iterator[bytes]:
        if not any(texts):
            return iter([b""] * len(texts))
        words, counts = spaced_words(texts)
        words = words.dictionary_encode()
        distinct, code = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
        self._learn(distinct)
        found = [self.known[w] for w in distinct]
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.array([len(f) for f in found]) // 4
        first, sizes = (np.cumsum(sizes) - sizes)[code], sizes[code]
        ends = np.cumsum(sizes)
        out = ids[np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)].tobytes()
        cuts = 4 * np.append(0, ends)[np.append(0, np.cumsum(counts))]
        return (out[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, self.encode(new), strict=True))


@lru_cache
def library_encoder(path: str) -> WordCache:
    """Encoder of a `tokenizers` file, without special tokens; their strings count as ordinary text.

    One thread a worker: Spark runs a worker for each core.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(words: list[str]) -> Iterator[bytes]:
        for found in tokenizer.encode_batch_fast(words, add_special_tokens=False):
            yield array("I", found.ids).tobytes()

    return WordCache(encode)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names on every machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
