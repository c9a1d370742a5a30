"""Byte-level BPE by dynamic programming over prefixes, for encoding, appending and editing.

For every prefix of a word exactly one token can be the last of its encoding: the
one that ends there and stands next to the last token of what comes before it.
Two tokens stand next to each other if BPE, undone merge by merge, would at no
time have joined them. The table of last tokens gives the encoding of every
prefix, is extended by appending, and after an edit is only computed anew until
it agrees with the old one again.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import regex

from tillroll.llm.word_cache import SPACE, WordCache

#: Split pattern of the vocabularies in use; white space is spelled out.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^SPACE\p{L}\p{N}]+|[SPACE]+(?![^SPACE])|[SPACE]+".replace("SPACE", SPACE)
)


class PrefixBpe:
    """A vocabulary of byte strings by rank; a lower rank is merged earlier, and ranks are the ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.halves: dict[int, tuple[int, int]] = {}  # the two tokens each token is merged from
        self.merged: dict[tuple[int, int], int] = {}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.made = {t: i for t, i in ranks.items() if len(t) == 1}  # tokens that merging can reach
        for token, i in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) > 1 and len(last := self.encode_word(token)) == 2:
                self.halves[i], self.merged[last[0], last[1]] = (last[0], last[1]), i
                self.made[token] = i
                self.fitting.clear()

    def fits(self, a: int, b: int) -> bool:
        """Whether BPE leaves token a before token b as they are."""
        known = self.fitting.get((a, b))
        if known is None:
            known = self.fitting[a, b] = self._fits(a, b)
        return known

    def _fits(self, a: int, b: int) -> bool:
        halves, limit = self.halves, len(self.ranks) + (1 << 32)
        while True:
            if self.merged.get((a, b), limit) < limit:
                return False
            # Undo the later of the two merges next to the border. At equal rank the left one came first.
            last_a, last_b = a if a in halves else -1, b if b in halves else -1
            if last_a > last_b:
                limit, a = a, halves[a][1]
            elif last_b >= 0:
                limit, b = b + 1, halves[b][0]
            else:
                return True

    def extend(self, word: bytes, last: list[int], stop: int) -> None:
        """Add the last tokens of longer prefixes up to word[:stop]; last[i] is that of word[:i + 1]."""
        made, fitting = self.made, self.fitting
        for end in range(len(last) + 1, stop + 1):
            for start in range(max(0, end - self.longest), end):
                token = made.get(word[start:end])
                if token is not None:
                    if start == 0:
                        break
                    pair = last[start - 1], token
                    fits = fitting.get(pair)
                    if fits or fits is None and self.fits(*pair):
                        break
            else:
                raise ValueError("the vocabulary lacks a byte of this text")
            last.append(token)

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word, that is one match of the split pattern."""
        whole = self.made.get(word)
        if whole is not None:
            return [whole]
        return Prefixes(self, word).ids()

    def encode(self, text: str) -> list[int]:
        """Ids of a text."""
        return [i for word in self.split(text) for i in self.encode_match(word)]

    def encode_match(self, word: str) -> list[int]:
        """Ids of one match of the split pattern. If the vocabulary has all of it, that is one token."""
        data = word.encode("utf-8")
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self.encode_word(data)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Prefixes:
    """The encodings of all prefixes of a word that changes."""

    def __init__(self, bpe: PrefixBpe, word: bytes = b""):
        self.bpe, self.word, self.last = bpe, b"", []
        self.append(word)

    def append(self, more: bytes) -> None:
        self.word += more
        self.bpe.extend(self.word, self.last, len(self.word))

    def change_to(self, word: bytes) -> None:
        """Make this the table of `word`, keeping what holds for the first bytes that both share."""
        same = 0
        for a, b in zip(self.word, word, strict=False):
            if a != b:
                break
            same += 1
        self.word = word
        del self.last[same:]
        self.bpe.extend(word, self.last, len(word))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put `new` in place of word[start:end]; returns how many prefixes were computed anew."""
        old, shift = self.last, len(new) - (end - start)
        self.word = self.word[:start] + new + self.word[end:]
        self.last, same = old[:start], 0
        for at in range(start + 1, len(self.word) + 1):
            self.bpe.extend(self.word, self.last, at)
            same = same + 1 if at > start + len(new) and self.last[-1] == old[at - shift - 1] else 0
            if same >= self.bpe.longest:  # no later token sees further back
                self.last += old[at - shift :]
                return at - start
        return len(self.word) - start

    def ids(self, end: int | None = None) -> list[int]:
        """Ids of word[:end], by default of the whole word."""
        end, out, last, tokens = len(self.word) if end is None else end, [], self.last, self.bpe.tokens
        while end:
            out.append(last[end - 1])
            end -= len(tokens[out[-1]])
        return out[::-1]


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a .tiktoken file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache
def file_encoder(path: str) -> tuple[PrefixBpe, WordCache]:
    """The vocabulary of a file, and an encoder that remembers the words it has seen."""
    bpe = PrefixBpe(read_ranks(path))

    def encode(parts: list[str]) -> Iterator[bytes]:
        # The parts hold white space and punctuation; many share their words.
        split = [bpe.split(part) for part in parts]
        words, row = {}, Prefixes(bpe)
        for word in sorted(set().union(*split)):  # neighbours share their first bytes, and so their table
            data = word.encode("utf-8")
            token = bpe.ranks.get(data)
            if token is None:
                row.change_to(data)
            words[word] = array("I", row.ids() if token is None else [token]).tobytes()
        return (b"".join(map(words.__getitem__, found)) for found in split)

    return bpe, WordCache(encode)
