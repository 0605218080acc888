"""Archives, page texts and vector search, over small made-up rows."""

import base64
import collections
import hashlib
import io
import itertools
import random
import uuid

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from strata.llm import pagetext, topk, warc

PAGES = [(4, "http://a/x", b"<p>one</p>"), (2, None, b"<p>one</p>"), (9, "http://a/y", b""), (3, "http://b\r\nX: 1", None),
         (5, "http://a/z", "é\r\n\r\n".encode() * 9), (7, "u", b"<p>one</p>"), (8, "long", b"z" * 3_000_000)]


@pytest.fixture(scope="module")
def archives(spark):
    pages = spark.createDataFrame([(i, u, None if p is None else bytearray(p)) for i, u, p in PAGES], "page_id long, url string, payload binary")
    pages = pages.withColumn("payload", F.coalesce("payload", F.lit(b""))).repartition(2)
    return warc.write_archives(warc.with_originals(pages, "page_id", "payload"), "page_id", "url", "payload").cache()


def test_records_come_back(archives):
    rows = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(archives).collect()}
    assert rows.keys() == {i for i, _, _ in PAGES}
    for i, _, payload in PAGES:
        payload = payload or b""
        same = min(j for j, _, p in PAGES if (p or b"") == payload)
        assert rows[i].payload_bytes == len(payload)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if i == same else ("revisit", f"urn:page:{same}"))
        assert i != same or bytes(rows[i].payload) == payload


def test_broken_archives_are_refused(archives):
    record = warc.encode_record("urn:page:1", "u", b"text", None)
    assert warc.decode_record(record)["payload"] == b"text"
    for bad in (record[:-1], record.replace(b"text", b"texd"), record.replace(b"WARC/1.1", b"HTTP/1.1"), record.replace(b"WARC-Type", b"Other"),
                record.replace(b"Content-Length: 4", b"Content-Length: 5"), b""):
        with pytest.raises(warc.BadArchive):
            warc.decode_record(bad)
    path = archives.first()[0].removeprefix("file://")
    data = open(path, "rb").read()
    for bad in (data[:-5], data[:20], data[8:], b""):
        with pytest.raises(warc.BadArchive):
            list(warc.iter_frames(io.BytesIO(bad)))


def record(kind, block, **fields):
    """A record as other writers make it, made up for the test."""
    head = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:1>", "Content-Length": len(block), **{k.replace("_", "-"): v for k, v in fields.items()}}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


CHUNKED = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
SENT = b"4;x=y\r\nabcd\r\n2\r\n\r\n\r\n0\r\n\r\n"


@pytest.mark.parametrize("data,payload", [
    (record("warcinfo", b"software: x\r\n", Content_Type="application/warc-fields"), b"software: x\r\n"),
    (record("request", b"GET / HTTP/1.1\r\n\r\n", Content_Type="application/http; msgtype=request"), b"GET / HTTP/1.1\r\n\r\n"),
    (record("resource", b"", Content_Type="text/html"), b""),
    (record("response", b"HTTP/1.1 200 OK\r\n\r\ntext"), b"text"),
    (record("response", b"HTTP/1.1 200 OK\r\n\r\ntext", WARC_Payload_Digest="sha256:00"), b"text"),
    (record("response", CHUNKED + SENT), b"abcd\r\n"),
    (record("response", CHUNKED + SENT, WARC_Payload_Digest=f"sha1:{warc.sha1_base32(SENT)}"), b"abcd\r\n"),
    (record("response", CHUNKED + b"joined", WARC_Payload_Digest=f"sha1:{warc.sha1_base32(b'joined')}"), b"joined"),
    (record("response", b"HTTP/1.1 200 OK\r\nContent-Length: 90\r\n\r\ntext", WARC_Truncated="length"), b"text"),
])
def test_records_of_other_writers(data, payload):
    row = warc.decode_record(data)
    assert (row["payload"], row["payload_bytes"], row["payload_digest"]) == (payload, len(payload), warc.sha1_base32(payload))


def test_revisits_without_pointer_or_headers():
    row = warc.decode_record(record("revisit", b"", WARC_Payload_Digest="sha1:ABC"))
    assert (row["refers_to"], row["payload_digest"], row["payload_bytes"], row["payload"]) == (None, "ABC", None, None)
    assert warc.decode_record(record("revisit", b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\n"))["payload_bytes"] == 9


def test_archives_without_a_dictionary():
    records = [record("warcinfo", b"x"), record("resource", b"y" * 100)]
    data = b"".join(zstandard.compress(r) for r in records)
    assert list(warc.iter_frames(io.BytesIO(data))) == records


def page(body, menu="Home"):
    return f'<html><head><title>T</title><style>p{{}}</style></head><body><nav><a>{menu}</a></nav>{body}<footer>&copy; x</footer></body></html>'


def test_main_text(spark):
    rows = [
        (1, "http://a.org/n/1", page('<article><header><h1>A &amp; B</h1></header><p><b>One  two<br>three<p class="ad">buy</p><p>Four</article>')),
        (2, "http://a.org/n/2", page("<article><p>Copy</p></article>")),
        (3, "http://a.org/n/3", page("<article><p>Copy</p></article>")),
        (4, "http://b.org/1", page("<div>Our site</div><p>Only here</p><div>Since 1990</div>")),
        (5, "http://b.org/2", page("<div>Our site</div><p>And this</p><p>More</p><div>Since 1990</div><form>Search</form>")),
        (6, "http://c.org/", page("<p>Alone</p><div id='comments'><p>First!</p></div>")),
        (7, None, None), (8, "", ""), (9, "odd", '<p>1 < 2</p><a href="x>y">link</a><script>if (a<b) "</p>"</script><!-- <p>no</p> -->'),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in pagetext.main_text(table, "page_id", "url", "html").collect()}
    texts = {1: "A & B\nOne two three\nFour", 2: "Copy", 3: "Copy", 4: "Only here", 5: "And this\nMore", 6: "Alone", 7: "", 8: "", 9: "1 < 2\nlink"}
    assert found == {i: (t, len(t)) for i, t in texts.items()}
    assert pagetext.main_text(table.limit(0), "page_id", "url", "html").count() == 0


def main_texts(spark, rows):
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in pagetext.main_text(table, "page_id", "url", "html").collect()}


def test_main_text_around_an_article(spark):
    rows = [(1, "http://a.org/1", page("<div>Our site</div><h1>Headline</h1><article><p>Card</p></article><div>Body</div><div>Since 1990</div>")),
            (2, "http://a.org/2", page("<div>Our site</div><p>Lead</p><article><p>Story</p></article><div>Since 1990</div>"))]
    assert main_texts(spark, rows) == {1: "Headline\nCard\nBody", 2: "Lead\nStory"}


def test_copies_do_not_erase_each_other(spark):
    story = "<div>Our site</div><p>Story</p><p>End</p>"
    rows = [(1, "http://a.org/n/1", page(story)), (2, "http://a.org/n/1?page=2", page(story, "Start")), (3, "http://a.org/n/1#top", page(story)),
            (4, "http://a.org/n/2", page("<div>Our site</div><p>Other</p>")), (5, "http://b.org/1", page("<p>Alone</p>")),
            (6, "http://b.org/1?feed", page("<p>Alone</p>"))]
    assert main_texts(spark, rows) == {1: "Story\nEnd", 2: "Story\nEnd", 3: "Story\nEnd", 4: "Other", 5: "Alone", 6: "Alone"}


def kept(html):
    return [t for t, where in pagetext.page_lines(html) if where != pagetext.DELETED]


@pytest.mark.parametrize("menu", ["<nav><ul>{}</ul></nav>", "<form><select>{}</select></form>", "<nav><table>{}</table></nav>", "<nav>{}</nav>"])
@pytest.mark.parametrize("entry", ["<li>x", "<option>x", "<tr><td>x", "<dt>x<dd>y", "<span>x"])
def test_unclosed_elements_end_with_what_holds_them(menu, entry):
    assert kept(menu.format(entry * 300) + "<article><p>Story</article>") == ["Story"]


def test_start_tags_end_their_predecessors():
    assert kept("<ul><li class=ad>x<li>One<ul><li class=ad>y</ul>Two<li>Three</ul>") == ["One", "Two", "Three"]
    assert kept("<table><tr><td class=ad>x<td>One<table><tr><td class=ad>y</table>Two<tr><td>Three</table>") == ["One", "Two", "Three"]
    assert kept("<dl><dt class=ad>x<dd>One</dl>") == ["One"]
    assert kept("<ul><li class=ad><div><section><li>x</section>y</div></ul>One") == ["One"]


@pytest.mark.parametrize("html", [
    '<body class="right-sidebar"><p>Story</body>', '<body class="sidebar-right"><p>Story</body>', '<html class="menu"><p>Story</html>',
    '<div class="content has-sidebar"><p>Story</div>', '<article class="post comment-open"><p>Story</article>', '<main id="search"><p>Story</main>',
    '<div class="sidebar-left"><div id="menu-open"><div class="ad">buy</div><article><p>Story</article></div></div>',
    '<div class="sidebar-left"><article class="post comment-open"><p>Story</article><p class="share">Share</div>',
    '<div class="ad-box">buy</div><p>Story<div class="x comments">First!</div>',
    '<main><article><p>Story</article><div id="comments"><p>First!<article class="comment-body">Second!</article></div></main>'])
def test_names_of_the_layout_delete_no_main_text(html):
    assert kept(html) == ["Story"]


def test_common_lines_are_longest():
    draw = random.Random(6)
    for _ in range(200):
        a, b = ([draw.randrange(4) for _ in range(draw.randrange(8))] for _ in range(2))
        found = pagetext.common_lines(a, b)
        assert found == sorted(set(found))
        within = lambda part: all(any(x == y for y in it) for it in [iter(b)] for x in part)
        longest = max(n for n in range(len(a) + 1) if any(within(c) for c in itertools.combinations(a, n)))
        assert within([a[i] for i in found]) and len(found) == longest


def test_top_k_matches_brute_force(spark, monkeypatch):
    for name, value in (("SHARD_ROWS", 150), ("LEAF_ROWS", 16), ("QUERY_ROWS", 4)):
        monkeypatch.setattr(topk, name, value)
    draw = np.random.default_rng(8)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(draw.integers(-9, 9, (500, 5)))]
    rows += [(i, [3.0, 3.0, 3.0, 3.0, 3.0]) for i in range(600, 700)]
    rows += [(800, None), (801, [1.0, None, 1.0, 1.0, 1.0]), (802, [float("nan")] * 5), (803, [float("inf")] * 5), (804, [2.0])]
    table = spark.createDataFrame([(i, v, i % 50 == 0, 1) for i, v in rows], "vec_id long, v array<double>, ask boolean, rank int")
    fit = {i: np.array(v + [0.0] * (5 - len(v))) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    expected = set()
    for q in (i for i in fit if i % 50 == 0):
        order = sorted((-int(fit[q] @ v), i) for i, v in fit.items() if i != q)[:10]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(order)}
    assert {tuple(r) for r in topk.top_k(table, "vec_id", "v", "ask").collect()} == expected
    few = table.filter("vec_id in (0, 3, 4)")
    assert topk.top_k(few, "vec_id", "v", "ask").count() == 2 and topk.top_k(table.limit(0), "vec_id", "v", "ask").count() == 0


def test_no_copy_of_a_shard_gets_all_queries(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(topk, "SHARD_ROWS", 20)
    monkeypatch.setattr(topk, "QUERY_ROWS", 4)
    searched = topk._searched

    def counted(k):
        def search(batches):
            batches = list(batches)
            put = collections.Counter(s for b in batches for s, ask in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True) if ask)
            (tmp_path / uuid.uuid4().hex).write_text(str(max(put.values(), default=0)))
            return searched(k)(iter(batches))
        return search

    monkeypatch.setattr(topk, "_searched", counted)
    table = spark.range(60).selectExpr("id", "array(double(id), 1D) v", "true ask")
    found = {(r.query_id, r.vec_id) for r in topk.top_k(table, "id", "v", "ask", 1).collect()}
    assert found == {(i, 59 if 0 < i < 59 else 58 if i else 1) for i in range(60)}
    assert max(int(f.read_text()) for f in tmp_path.iterdir()) < 60
