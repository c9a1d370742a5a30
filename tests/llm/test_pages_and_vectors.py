"""Web pages, archives and embeddings, on small rows made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid

import numpy as np

from tillroll.llm import jobs
from tillroll.llm.html_text import extract_main_text, main_text
from tillroll.llm.vector_links import similar_vectors
from tillroll.llm.warc import open_folder, read_warc, record, write_warc
from tillroll.session import shared_dir

BODY = "<p>The first &amp; longest paragraph, with commas, tells\n most of   the story.</p><p>A second one, also long, goes on<br>and on &eacute;.</p>"
STORY = "The first & longest paragraph, with commas, tells most of the story.\nA second one, also long, goes on and on é."


def test_main_text_leaves_out_what_surrounds_the_article():
    menu = "<nav><a href=/>Home</a></nav><div class='sidebar'><p>Read this, too, and that, now.</p></div>"
    end = "<div id=comments><p>Nice, very nice, I agree, thanks.</p></div><footer>All rights reserved</footer><script>var a='<p>x</p>'</script>"
    for page in (f"<article>{BODY}</article>", f"<div>{BODY}</div>", f"<section><div>{BODY}"):
        assert main_text(f"<html><head><title>T</title></head><body>{menu}{page}{end}") == STORY
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("plain text") == "plain text"
    assert main_text("<div>" * 5_000 + "<p>deep") == "deep"


def test_extraction_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, None), (2, f"<div>{BODY}</div>"), (2, f"<div>{BODY}</div>")], "page_id long, html string")
    assert sorted(map(tuple, extract_main_text(pages).collect())) == [(1, ""), (2, STORY), (2, STORY)]


def test_archives_return_every_payload(spark):
    texts = [(1, "u1", "same"), (2, "u\r\n2", "same"), (3, None, None), (4, "u4", ""), (5, "u5", "WARC/1.1\r\n\r\né" * 1000), (None, "u6", "alone")]
    folder = f"{shared_dir(spark)}/warc_{uuid.uuid4().hex}"
    write_warc(spark.createDataFrame(texts, "page_id long, url string, html string").repartition(3), folder)
    found = {r["payload_digest"] + r["record_type"]: r for r in read_warc(spark, folder).collect()}
    for page_id, _, html in texts:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert bytes(found[digest + "response"]["payload"]) == data
        assert (digest + "revisit" in found) == (page_id in (1, 2, 3, 4))
    same = base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert found[same + "revisit"]["refers_to"] == found[same + "response"]["record_id"] == "urn:page:2"
    assert found[same + "revisit"]["payload_bytes"] == 4
    assert read_warc(spark, folder, payload=False).where("record_type = 'revisit'").count() == 2


def test_lengths_and_digests_are_those_of_the_payloads_read(spark, tmp_path, monkeypatch):
    def write_damaged(pages, folder):  # a changed byte and a cut end, made up for the test
        fs, path = open_folder(folder)
        fs.create_dir(path)
        whole = [record(f"urn:page:{i}", f"u{i}", b"text %d" % i, None, "2020-01-01T00:00:00Z") for i in range(3)]
        with fs.open_output_stream(f"{path}/a.warc") as out:
            out.write(whole[0] + whole[1].replace(b"text 1", b"test 1") + whole[2].removesuffix(b"t 2\r\n\r\n"))

    spark.createDataFrame([(1, "u1", "same"), (2, "u2", "same")], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    same = base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    found = jobs.archived_pages(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(1, 4, same, "revisit", 2, "u1"), (2, 4, same, "response", None, "u2")]
    monkeypatch.setattr(jobs.warc, "write_warc", write_damaged)
    found = jobs.archived_pages(spark, str(tmp_path)).select("page_id", "payload_bytes", "payload_digest").collect()
    read = [b"text 0", b"test 1", b"tex"]
    assert sorted(map(tuple, found)) == [(i, len(b), base64.b32encode(hashlib.sha1(b).digest()).decode()) for i, b in enumerate(read)]


def test_archives_of_other_programs_are_read(spark, tmp_path):
    plain = b"".join(record(f"urn:x:{i}", "u" * 3_000, b"text %d" % i, None, "2020-01-01T00:00:00Z") for i in range(3))
    (tmp_path / "a.warc").write_bytes(plain)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(plain))
    found = read_warc(spark, str(tmp_path)).where("record_id <> 'urn:x:1'").collect()
    assert sorted(bytes(r["payload"]) for r in found) == [b"text 0", b"text 0", b"text 2", b"text 2"]


def brute_force_links(vectors: list[list[float]]) -> list[tuple[int, int, int]]:
    """Position, number of links and smallest linked position of each vector."""
    x = np.array(vectors)
    x /= np.sqrt((x**2).sum(1))[:, None]
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, True)
    group = np.arange(len(x))
    while True:
        new = np.array([group[row].min() for row in linked])
        if (new == group).all():
            return [(i, int(linked[i].sum()) - 1, int(group[i])) for i in range(len(x))]
        group = new


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(700, 24))
    near = [base[i % 40] + rng.normal(size=24) * rng.choice([0.02, 0.15, 0.3]) for i in range(300)]
    vectors = [v.tolist() for v in (*base, *near)] + [base[0].tolist()] * 30
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23]
    rows = [(i, v) for i, v in enumerate([*vectors, *odd])]
    expected = brute_force_links(vectors) + [(len(vectors) + i, 0, len(vectors) + i) for i in range(len(odd))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, similar_vectors(table).collect())) == expected
    assert similar_vectors(table.limit(0)).count() == 0


def test_vector_links_are_found_along_the_directions_that_separate_lists(spark):
    rng = np.random.default_rng(5)
    x = np.zeros((600, 200))
    x[:, :3] = rng.normal(size=(600, 3))
    x += rng.normal(size=x.shape) * 0.002
    x = np.vstack([x, x[:20]])  # copies count at both ends of a link
    found = similar_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, found.collect())) == brute_force_links(x.tolist())


def test_wrappers_titles_and_broken_markup_keep_the_article():
    side = "<div class=sidebar>Read this, too.</div>"
    assert main_text(f"<div class='layout with-sidebar'><article>{BODY}</article>{side}</div>") == STORY
    assert main_text(f"<form id=page><div>{BODY}</div><input></form>") == STORY
    assert main_text(f"<body class=comments-open><div>{BODY}</div><div class=comments>{BODY * 5}</div>") == STORY
    links = "<ul><li><a href=/a>one</a><li><a href=/b>two</a></ul>"
    assert main_text(f"<article><div class=entry-header><h1>Title</h1></div><div>{BODY}{links}</div></article>") == f"Title\n{STORY}\none\ntwo"
    for odd in ("<![foo[x]]>", "<![ >", "<![CDATA[x]]>", "<![if !IE]><![endif]>", "<!>"):
        assert main_text(f"<article>{odd}{BODY}</article>").endswith(STORY)


def test_the_score_chooses_among_containers_also_in_articles():
    teaser = "<div><a href=/next>Another story, about something else</a></div>"
    assert main_text(f"<article><section>{BODY}</section><section>The end.</section>{teaser}</article>") == f"{STORY}\nThe end."
    assert main_text(f"<main><div>{BODY}</div><div class=box><b>Other story</b></div></main>") == STORY
    assert main_text(f"<div class=ad>Buy this long and wordy thing now, or never again.</div><article><p>Short.</article>") == "Short."


def test_extraction_of_odd_tables(spark):
    pages = spark.createDataFrame([(1, f"<div>{BODY}</div>", 7), (1, f"<div>{BODY}</div>", 7), (2, None, None)], "page_id long, text string, html int")
    found = extract_main_text(pages, html_col="text")
    assert found.columns == pages.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, spark.createDataFrame([(1, STORY, 7), (1, STORY, 7), (2, "", None)], pages.schema).collect()))
    assert extract_main_text(pages.limit(0), html_col="text").count() == 0
    long = "word, " * 300_000
    assert main_text(f"<div><p>{long}</p></div>") == " ".join(long.split())


def test_null_ids_link_but_name_no_component(spark):
    east, near, north, west = [1.0, 0.0], [1.0, 0.1], [0.0, 1.0], [-1.0, 0.0]
    rows = [(None, east), (7, near), (5, near), (None, north), (None, north), (3, west), (None, None)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, component_id int")
    found = sorted(map(tuple, similar_vectors(table).collect()), key=repr)
    expected = [(None, 2, 5), (7, 2, 5), (5, 2, 5), (None, 1, None), (None, 1, None), (3, 0, 3), (None, 0, None)]
    assert found == sorted(expected, key=repr)
