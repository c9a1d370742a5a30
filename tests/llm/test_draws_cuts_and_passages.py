"""Resampling, fill-in-middle and repeated passages against plain re-computations, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import repeated_passages
from tillroll.llm.fill_middle import BlockCounts, fill_in_middle, original_text
from tillroll.llm.repeated_passages import drop_repeated_passages
from tillroll.llm.resampling import cutoff_key, draw_like_target

rng = random.Random(3)
WORDS = ["river", "Stone", "été", "42", "<P>", "x-y", "日本", "old", "field", "\x1c", "_", "A1b"]
SCHEMA = "doc_id long, text string, rank int, text_hash string"  # extra columns with names that operators also use


def prose(n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", ", ", "\n"]) for _ in range(n))


TEXTS = [None, "", " ", "\n", "\n\nend", "one line", "ends\n", *(prose(rng.randrange(1, 90)) for _ in range(80)), prose(40_000)]
TEXTS += TEXTS[-5:]
DOCS = [(i * 7 % 1009, t, 1, None) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*DOCS, (None, "no id " * 30, 1, None), (None, "no id " * 30, 1, None)], SCHEMA).repartition(5)


def features(text: str | None, longest: int) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 500 for r in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents_are_those_with_the_highest_scores(spark, docs, longest):
    target = ["old river, old stone", "été 42 river", None, "river " * 50]
    found = draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"), 25, 20, 500, longest, 9)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    have = Counter(b for _, t in rows for b in features(t, longest)[1])
    want = Counter(b for t in target for b in features(t, longest)[1])
    s, t = have.total(), want.total()
    expected, eligible = [], []
    for doc_id, text in rows:
        words, found_here = features(text, longest)
        gains = [math.floor(1000 * math.log((want[b] + 1) * (s + 500) / ((have[b] + 1) * (t + 500)))) for b in found_here]
        weight = sum(gains) // max(1, len(gains))
        h = int(hashlib.sha256(f"9:{'null' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        row = [doc_id, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        expected.append(row)
        if words >= 20:
            eligible.append(row)
    eligible.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    for place, row in enumerate(eligible[: len(eligible) * 25 // 100], 1):
        row[4] = place
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr(tuple(r)) for r in expected)


def test_the_cutoff_needs_no_sort_of_all_rows(spark):
    keys = [(rng.randrange(30), rng.randrange(4), 0) for _ in range(900)]
    table = spark.createDataFrame(keys, "loss long, id long, tie long").repartition(7)
    for k in (1, 2, 450, 899, 900):
        assert cutoff_key(table, k, finish_rows=3) == sorted(keys)[k - 1]


def test_nothing_to_draw(spark, docs):
    target = spark.createDataFrame([("x",)], "text string")
    assert draw_like_target(docs.limit(0), target).count() == 0
    assert {r["rank"] for r in draw_like_target(docs, target.limit(0), least_words=10**6).collect()} == {None}


def test_middles_are_cut_between_lines_and_can_be_put_back(docs):
    found = fill_in_middle(docs).withColumn("back", original_text(F.col("output"), F.col("form")))
    given = Counter((r["doc_id"], r["text"] or "") for r in docs.collect())
    assert Counter((r["doc_id"], r["back"]) for r in found.collect()) == given
    expected = Counter()
    for (doc_id, text), times in given.items():
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        row = ("spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else ("psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")
        row = ("plain", None, None, text) if not text or re.search("<[PSM]>", text) else row
        expected[(doc_id, len(lines), *row)] += times
    assert Counter(map(tuple, found.drop("back").collect())) == expected
    assert {r["form"] for r in found.collect()} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
    assert {r["form"] for r in fill_in_middle(docs, percent=0).collect()} == {"plain"}


def test_line_ends_are_found_in_blocks_of_any_size():
    for text in ("", "\n", "é\n\nab\n日本", "x" * 50 + "\n", "\n".join("é" * rng.randrange(9) for _ in range(200))):
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        for size in (1, 3, 16, 4096):
            blocks = BlockCounts(text.encode(), size)
            assert blocks.lines == len(lines)
            for k in range(len(lines) + 1):
                head = "".join(lines[:k])
                assert blocks.after_line(k) == (len(head.encode()), len(head))


def random_text(n: int, letters: str = "abcdé \n") -> str:
    return "".join(rng.choice(letters) for _ in range(n))


def without_repeats(rows: list[tuple[int, str]], least: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = text.encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - least + 1):
            if data[i : i + least] in seen:
                gone[i : i + least] = True
            seen.add(data[i : i + least])
        spans = int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))).sum()) if data else 0
        out[doc_id] = (len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone, strict=False) if not g))
    return out


@pytest.mark.parametrize("many", [20_000, 1])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, many):
    """`many` = 1 compares every window by itself, as for passages that very many documents hold."""
    monkeypatch.setattr(repeated_passages, "MANY_STRETCHES", many)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 3_000)
    passage, other = random_text(300), random_text(64)
    rows = [random_text(rng.randrange(500)) for _ in range(20)]
    rows += [random_text(rng.randrange(90)) + passage[rng.randrange(100) :] + random_text(rng.randrange(90)) for _ in range(30)]
    rows += [other[1:] + random_text(30), random_text(30) + other[:63], random_text(9) + other + "x", other, other]
    rows += ["ab" * 2_000, "a" * 5_000, "\x00" * 200, "", "", rows[25], rows[25], rows[26][:150] + "#" + rows[26][150:], random_text(9_000)]
    rows = [(i * 31 % 101, text) for i, text in enumerate(rows)]
    table = spark.createDataFrame([(i, t, None, 1) for i, t in rows], "doc_id long, text string, doc string, tie int").repartition(4)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in drop_repeated_passages(table, 64).collect()}
    assert found == without_repeats(rows, 64)


def test_a_passage_in_very_many_surroundings():
    """More text than two million bytes can share a key."""
    passage = random_text(90, "abcdefgh").encode()
    texts = [random_text(25, "abcdefgh").encode() + passage + random_text(25, "abcdefgh").encode() for _ in range(15_500)]
    texts[-1] = texts[7]
    row, first, windows = repeated_passages.later_windows(texts, np.arange(len(texts)) << 40, 100)
    assert (row[-1], first[-1], windows[-1]) == (15_499, 0, 41)
    seen, late = set(), 0
    for text in texts:
        found = {text[i : i + 100] for i in range(41)}
        late += len(found & seen)
        seen |= found
    assert windows.sum() == late


def test_passages_of_odd_rows(spark):
    text = random_text(150)
    rows = [(5, text), (5, text), (None, text), (3, None), (None, None), (None, "x" + text)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"]) for r in drop_repeated_passages(table).collect())
    n = len(text.encode())
    assert found == sorted([("5", n, 0), ("5", n, 0), ("None", n, n), ("3", 0, 0), ("None", 0, 0), ("None", n + 1, n)])
    assert drop_repeated_passages(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        drop_repeated_passages(table, 10)
