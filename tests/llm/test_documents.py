"""Text operators against plain re-computations, on small rows made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tillroll.llm import line_quality, prefix_bpe, token_files, word_cache
from tillroll.llm.line_dedup import dedupe_lines
from tillroll.llm.packing import pack_documents
from tillroll.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tillroll.llm.toxicity import ToxicityModel, drop_toxic
from tillroll.llm.word_cache import tokenizer_path
from tillroll.session import shared_dir

rng = random.Random(5)
WORDS = ["alpha", "beta", "Gamma", "delta's", "ÉTÉ", "12", "x--y", "日本語", "<|endoftext|>", "a b", "fin."]


def prose(n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(n))


LONG = prose(30_000)
TEXTS = [None, "", " ", "\n\n", "one", LONG, LONG, *(prose(rng.randrange(1, 400)) for _ in range(60)), "Same line here\nsame LINE here \nx"] * 2
ROWS = [(i, t, 1) for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, fp int"  # an extra column with a name that operators also use


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(5)


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_token_files_return_what_the_library_encodes(spark, docs):
    path = tokenizer_path("byte_bpe_50k.json")
    folder = token_files.new_folder(shared_dir(spark))
    token_files.write_token_files(docs, path, 0, folder)
    library, at, expected = Tokenizer.from_file(path), 0, []
    library.encode_special_tokens = True
    for i, text, _ in ROWS:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((i, at, len(ids), ids.tobytes()))
        at += len(ids)
    found = token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", "ids").collect()
    assert sorted((a, b, c, bytes(d)) for a, b, c, d in found) == expected


def test_words_hold_values_of_every_width():
    values = np.array([rng.getrandbits(rng.choice([0, 1, 2, 3, 7, 12, 20, 31, 60, 64])) for _ in range(5_000)] + [0] * 200, np.uint64)
    assert (token_files.unpack_words(token_files.pack_words(values)) == values).all()
    assert len(token_files.unpack_words(token_files.pack_words(values[:0]))) == 0


def test_prefix_encoding_equals_the_library_also_after_edits():
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    bpe, words = prefix_bpe.file_encoder(path)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for text, ids in zip(TEXTS[:70], words.ids(TEXTS[:70]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bpe.decode(np.frombuffer(ids, "<u4").tolist()) == (text or "").encode()
    word = bytes(rng.choice(b"abcdeinrst") for _ in range(300))
    table = prefix_bpe.Prefixes(bpe, word)
    for _ in range(30):
        start = rng.randrange(len(table.word))
        table.replace(start, start + rng.randrange(3), bytes(rng.choice(b"abcdeinrst") for _ in range(rng.randrange(4))))
        assert table.last == prefix_bpe.Prefixes(bpe, table.word).last


def test_packing_places_every_token_once(docs):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    found = pack_documents(docs, path, end_id=1, length=512).toPandas()
    for i, text, _ in ROWS:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        pieces = found[found["doc_id"] == i].sort_values("start")
        assert b"".join(map(bytes, pieces["ids"])) == ids
        assert (pieces["ids_crc32"] == [zlib.crc32(x) for x in pieces["ids"]]).all()
    filled = 0
    for _, sequence in found.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 512
        filled += 512
    assert found["length"].sum() > 0.95 * filled


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_lines_stay_in_the_first_document_only(docs):
    def key(line):
        return lower(line.strip(" \t\n\x0b\f\r"))

    owner = {}
    for i, text, _ in ROWS:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                owner.setdefault(key(line), i)
    expected = []
    for i, text, _ in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if owner.get(key(x), i) == i]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept), 1))
    assert rows_of(dedupe_lines(docs), "doc_id", "n_lines", "n_dropped", "text", "fp") == expected


def test_simhash_groups_equal_brute_force(docs):
    prints = []
    for _, text, _ in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(ROWS)))
    for _ in range(len(ROWS)):
        new = [min(group[j] for j in range(len(ROWS)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(ROWS))]
        if new == group:
            break
        group = new
    assert rows_of(near_duplicate_groups(docs), "doc_id", "fingerprint", "component_id") == [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert rows_of(kept, "doc_id") == [(i,) for i in sorted(set(group))]


def test_quality_counts_equal_plain_ones():
    for text in [*TEXTS[:70], "a b c a b c a\n# $\na b\na b\n", "a\x1cb c"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        times = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)]
        assert line_quality.measure(text)[0] == expected


def sentence() -> str:
    return " ".join(rng.choice("the river runs past old stone houses and green fields where people walk".split()) for _ in range(rng.randrange(8, 20))) + "."


def test_the_line_field_finds_boilerplate_between_content(spark):
    rows = []
    for i in range(300):
        lines = [sentence() for _ in range(8)]
        if i % 3 == 0:  # poor: mostly menus
            lines[1:7] = ["Home | About | Contact | Terms | Login | Help | News | Shop | Cart"] * 3 + ["*** $$$ BUY %%% NOW *** $$$ CHEAP &&& BUY"] * 3
        rows.append((i, "\n".join(lines), int(i % 3 != 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = line_quality.train_line_field(table.drop("quality"), table.drop("text").where("doc_id % 2 = 0"))
    judged = line_quality.judge_documents(table.where("doc_id % 2 = 1"), field, least_words=10).select("quality", "content_share").collect()
    assert all((r["content_share"] > 0.9) == (r["quality"] == 1) for r in judged)
    assert line_quality.train_line_field(table, table.where("quality = 1")) is None
    assert line_quality.drop_poor(table.limit(0), field).columns == table.columns


def test_viterbi_finds_the_best_path():
    field = line_quality.LineField(np.array([1.0]), np.array([[0.7, -0.4], [-0.2, 0.9]]))
    for _ in range(20):
        x = np.array([[rng.gauss(0, 1.5)] for _ in range(7)])

        def worth(path, x=x):
            return sum(x[i, 0] for i, p in enumerate(path) if p) + sum(field.moves[a, b] for a, b in zip(path, path[1:], strict=False))

        best = max((tuple(n >> i & 1 for i in range(7)) for n in range(128)), key=worth)
        assert worth(tuple(field.decode(x))) == pytest.approx(worth(best))


def test_toxicity_on_held_out_texts(spark):
    """`zorgle` stands for an insult that only the labels reveal."""
    rows = []
    for i in range(900):
        words = " ".join(sentence() for _ in range(5)).split()
        if i % 5 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["zorgle", "zorglish", "you idiot", "m0ron"]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, toxic int")
    model = ToxicityModel.fit(table.drop("toxic"), table.where("doc_id % 3 = 0").drop("text"))
    scored = model.score(table.where("doc_id % 3 = 1 or doc_id is null")).collect()
    right = sum((r["toxicity"] >= 0.7) == (r["toxic"] == 1) for r in scored)
    assert right >= 0.97 * len(scored) and all(0 <= r["toxicity"] <= 1 for r in scored)
    assert drop_toxic(table.limit(0), model).columns == table.columns
    unlabelled = ToxicityModel.fit(table, table.limit(0))
    assert {r["toxicity"] for r in unlabelled.score(table.limit(3)).collect()} == {0.0}


def test_empty_tables_give_empty_results(spark, docs):
    none = spark.createDataFrame([], SCHEMA)
    path = tokenizer_path("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])
    for result in (dedupe_lines(none), near_duplicate_groups(none), drop_near_duplicates(none), pack_documents(none, path, 1)):
        assert result.count() == 0


def test_words_of_long_and_odd_texts_encode_as_in_their_text(monkeypatch):
    """Blanks outside ASCII, marks between letters, contractions, and texts longer than a batch."""
    monkeypatch.setattr(word_cache, "BATCH_CHARS", 400)
    parts = ["a", "B ", "\xa0", "  ", "\n", "é", "日本", "'s", "\x1c", "12", ". ", ".b", "?!", "\x85", "\t", "é"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", "".join(rng.choice(parts) for _ in range(9_000)), "x" * 3_000, "word. " * 900]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        library = Tokenizer.from_file(tokenizer_path(name))
        library.encode_special_tokens = True
        for text, ids in zip(texts, word_cache.library_encoder(tokenizer_path(name)).ids(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_texts_of_some_megabytes_look_up_their_words_once(monkeypatch):
    cache, seen, spaced_words = word_cache.WordCache(lambda words: (b"\1\0\0\0" for _ in words)), [], word_cache.spaced_words
    monkeypatch.setattr(word_cache, "spaced_words", lambda texts: seen.append(len(texts)) or spaced_words(texts))
    assert [len(ids) for ids in cache.ids(["word " * 20_000] * 30)] == [80_004] * 30
    assert seen == [30]
