import base64
import gzip
import hashlib

import numpy as np
import pytest

from adlens.llm.jobs import archived_pages
from adlens.llm.neighbours import hilbert_keys, nearest
from adlens.llm.url_filter import judge_pages, page_links
from adlens.llm.warc import read_archives, record, salvage, write_archives
from adlens.session import work_dir

PAGES = "page_id long, url string, html string, rule string"


def test_archives_round_trip(spark):
    rows = [(1, "http://a.b/ c\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n" + "x" * 100_000), (None, "u", "<p>é</p>")]
    folder = work_dir(spark, "archives")
    assert write_archives(spark.createDataFrame([(*r, "clash") for r in rows], PAGES), folder, archive_bytes=300) == 6
    found = {r.headers["warc-record-id"]: r for r in read_archives(spark, folder).collect()}
    assert {k: (r.headers["warc-type"], r.headers.get("warc-refers-to"), int(r.http["content-length"])) for k, r in found.items()} == {
        "<urn:page:1>": ("response", None, 9), "<urn:page:2>": ("revisit", "<urn:page:1>", 9), "<urn:page:3>": ("response", None, 0),
        "<urn:page:4>": ("revisit", "<urn:page:3>", 0), "<urn:page:5>": ("response", None, 100_012), "<urn:page:>": ("response", None, 9),
    }
    assert bytes(found["<urn:page:5>"].payload).decode() == rows[4][2]
    empty = work_dir(spark, "archives")
    assert write_archives(spark.createDataFrame([], PAGES), empty) == 0 and read_archives(spark, empty).count() == 0


def test_salvage_after_damage():
    # the archive is damaged on purpose
    records = [record(i, "u", bytes([65 + i]) * 500, None) for i in range(6)]
    data = bytearray(b"".join(records))
    starts = np.cumsum([0, *map(len, records)]).tolist()
    data[starts[1] + 30] ^= 255
    data[starts[3] : starts[3] + 3] = b"\0\0\0"
    parts = list(salvage(bytes(data[:-5])))
    assert [(at, length) for at, length, found, _ in parts if found] == [(starts[i], len(records[i])) for i in (0, 2, 4)]
    assert [(at, length) for at, length, found, problem in parts if problem] == [(starts[1], len(records[1])), (starts[3], len(records[3])), (starts[5], len(records[5]) - 5)]


def test_whole_file_compression_and_altered_payloads(spark, tmp_path):
    # one payload is altered on purpose
    plain = b"".join(gzip.decompress(record(i, "u", bytes([65 + i]) * 50, None)) for i in range(4))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(plain))
    (tmp_path / "altered.warc").write_bytes(plain.replace(b"CCCC", b"CCcC", 1))
    found = {(r.file.rsplit("/")[-1], r.headers["warc-record-id"]): (bytes(r.payload)[:1], r.problem) for r in read_archives(spark, str(tmp_path)).collect()}
    fault = "a payload does not match its digest"
    assert found == {(name, f"<urn:page:{i}>"): (bytes([65 + i]), fault if (name, i) == ("altered.warc", 2) else None) for name in ("whole.warc.gz", "altered.warc") for i in range(4)}


def test_archived_pages_like_brute_force(spark, small_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    expected = {
        (i, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(), "response" if first[html] == i else "revisit", None if first[html] == i else first[html])
        for i, html in pages.items()
    }
    rows = archived_pages(spark, small_dir).collect()
    assert len(rows) == len(pages) and {tuple(r) for r in rows} == expected


def test_blocks_reach_aliases_unless_allowed(spark):
    link = '<LINK href="{}" rel=canonical>'
    rows = [
        (1, "http://bad.org/x", ""), (2, "http://copy.org/1", link.format("http://bad.org/x")), (3, "http://copy.org/2", '<meta http-equiv="refresh" content="0; url=/1">'),
        (4, "http://good.org/y", link.format("//bad.org/z")), (5, "http://GOOD.org/", link.format("http://free.org/")), (6, None, None), (7, "no address", ""), (2, "http://copy.org/1", ""),
        (8, "http://ok.good.org?x/", ""),
    ]
    rules = spark.createDataFrame([("bad.org", "/", "block"), ("good.org", "/", "allow"), ("good.org", "/y/z", "block")], "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(spark.createDataFrame([(*r, "clash") for r in rows], PAGES), rules).collect()}
    assert found == {
        1: ("bad.org", "/x", "bad.org/", "block"), 2: ("copy.org", "/1", None, "block"), 3: ("copy.org", "/2", None, "block"), 4: ("good.org", "/y", "good.org/", "allow"),
        5: ("good.org", "/", "good.org/", "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("ok.good.org", "", None, "allow"),
    }


def test_relative_links_join_addresses(spark):
    refresh = '<meta http-equiv=refresh content="0; url={}">'
    rows = [
        (1, "http://copy.org/en/a/1.html?x=/y/", refresh.format("2.html")), (2, "http://copy.org/en/a/2.html", refresh.format("../.././es/x.html")),
        (3, "http://copy.org", refresh.format("es/x.html")), (4, "http://copy.org/fr/", refresh.format("../../es/./y/../x.html")), (5, "http://copy.org/en/5", refresh.format("?to=http://copy.org/es/x.html")),
        (6, "http://copy.org/en/6", refresh.format("mailto:x")), (7, "http://copy.org/es", refresh.format("es/..")), (8, "http://copy.org/", "<meta http-equiv=refresh content=5>"),
    ]
    links = {(r.a, r.b) for r in page_links(spark.createDataFrame([(*r, "clash") for r in rows], PAGES)).collect()}
    assert links == {
        (rows[0][1], rows[1][1]), *[(rows[i][1], "http://copy.org/es/x.html") for i in (1, 2, 3)],
        (rows[4][1], "http://copy.org/en/5?to=http://copy.org/es/x.html"), (rows[6][1], "http://copy.org/"),
    }
    rules = spark.createDataFrame([("copy.org", "/es/", "block")], "host string, path string, verdict string")
    verdicts = {r.page_id: r.verdict for r in judge_pages(spark.createDataFrame([(*r, "clash") for r in rows], PAGES), rules).collect()}
    assert {page for page, verdict in verdicts.items() if verdict == "block"} == {1, 2, 3, 4}


def test_quoted_and_escaped_link_targets(spark):
    rows = [
        (1, "http://a.org/", """<meta http-equiv="refresh" content="0; url='http://b.org/?x=1&amp;y=2'">"""), (2, "http://a.org/2", """<meta http-equiv='refresh' content='0;URL="/3"'>"""),
        (3, "http://a.org/4", '<link rel="canonical" href="http://b.org/?x=1&#38;y=&lt;">'),
    ]
    links = {(r.a, r.b) for r in page_links(spark.createDataFrame([(*r, "clash") for r in rows], PAGES)).collect()}
    assert links == {("http://a.org/", "http://b.org/?x=1&y=2"), ("http://a.org/2", "http://a.org/3"), ("http://a.org/4", "http://b.org/?x=1&y=&lt;")}


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells.copy(), 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_against_brute_force(spark):
    random = np.random.default_rng(4)
    vectors = random.standard_normal((3000, 16))
    vectors[100:900] = vectors[7]  # a very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16), (0, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(table, table.where("vec_id % 50 = 0"), 5, orderings=8, block=300).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        scores = np.round(unit @ unit[query], 12)
        wanted = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:5]
        hits += len(set(wanted) & set(found[query]))
        if 100 <= query < 900:
            assert found[query] == wanted
    assert set(found) == set(range(0, 3000, 50)) and hits >= 0.9 * 300
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_search_widens_until_neighbours_are_found(spark):
    vectors = np.random.default_rng(5).standard_normal((3000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest(table, table.where("vec_id % 50 = 0"), 5, orderings=2, block=30).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = {(query, int(i)) for query in range(0, 3000, 50) for i in np.argsort(-(unit @ unit[query]))[1:6]}
    assert len(found & wanted) >= 0.9 * len(wanted)


@pytest.mark.parametrize("size", [1, 4, 20, 492, 1600])
def test_small_tables_find_every_neighbour(spark, size):
    vectors = np.random.default_rng(size).standard_normal((size, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    queries = table.where(f"vec_id % {max(1, size // 20)} = 0")
    found = {(r.query_id, r.vec_id) for r in nearest(table, queries, 5).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = {(query, int(i)) for query in range(0, size, max(1, size // 20)) for i in [j for j in np.argsort(-(unit @ unit[query])) if j != query][:5]}
    assert len(found) == len(wanted) and len(found & wanted) >= (0.9 if size > 1500 else 1) * len(wanted)
