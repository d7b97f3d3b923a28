"""Archives, page texts and vector search."""

import hashlib
import io
import random
import time

import pyarrow as pa
import pytest

from tidewater.llm import warc
from tidewater.llm.html_text import main_text, page_texts
from tidewater.llm.topk import top_inner_products
from tidewater.llm.warc import BrokenArchive, pages_through_archives, parsed, read_archive, record, write_archive

# made-up pages for the tests
LONG = "<p>" + "Words of the article go on. " * 12 + "</p>"
PAGES = [
    (1, "http://a.example/1", f'<body><nav><a href="/">Home</a></nav><div class="post-17"><h1>A &amp; B</h1>{LONG}</div><div class="comments">Great!</div><footer>f</footer></body>'),
    (2, "http://www.a.example/2", f'<body><div class="sidebar">{LONG}{LONG}</div><div class="post-18"><p>Short<br>one</p><script>"</div>"</script></div></body>'),
    (3, None, None), (4, "", ""), (5, "http://b.example", "no markup &lt;at all&gt;"), (6, "http://b.example", "<p>cut off <a hr"),
    (7, "http://a.example/1", f"<article>{LONG}</article>"), (8, "x", f"<article>{LONG}</article>"),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*page, "x", 1) for page in PAGES], "page_id long, url string, html string, path string, first int")


def test_main_texts(pages):
    got = {r.page_id: r for r in page_texts(pages).collect()}
    article = " ".join(["Words of the article go on."] * 12)
    assert {i: r.text for i, r in got.items()} == {1: f"A & B {article}", 2: "Short one", 3: "", 4: "", 5: "no markup <at all>", 6: "cut off", 7: article, 8: article}
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_headline_and_lead_stay_with_the_article():
    body = f'<div class="body">{LONG}</div>'
    article = " ".join(["Words of the article go on."] * 12)
    for page in (f"<article><h1>Title</h1><p>Lead</p>{body}</article>", f'<div><h2><a href="/1">Title</a></h2><p>Lead</p>{body}</div>',
                 f'<div><a href="/">Home</a> | <a href="/new">New</a></div><article><div><header><h1>Title</h1></header><p>Lead</p>{body}</div></article>'):
        assert main_text(page) == f"Title Lead {article}"
    assert main_text(f'<article><p><a href="/2">Part two</a></p>{body}</article>') == f"Part two {article}"
    assert main_text('<div><a href="/1">One</a></div><div><div><a href="/2">Two</a></div></div>') == "One Two"


def test_wrappers_that_look_like_furniture_are_opened():
    article = " ".join(["Words of the article go on."] * 12)
    inner = '<header>Site</header><div class="sidebar">Aside</div>%s<div class="comments"><article>Great!</article></div>'
    for start, end in (("<form>", "</form>"), ('<div class="content-sidebar-wrap">', "</div>"), ('<div class="site has-header-image">', "</div>"), ('<section id="notice">', "</section>")):
        for text in (f"<article>{LONG}</article>", f"<main>{LONG}</main>", f'<div class="post">{LONG}</div>'):
            assert main_text(f"<body><p>Top</p>{start}{inner % text}{end}<footer>f</footer></body>") == f"Top {article}"
    assert main_text(f'<div class="sidebar">{LONG}</div>') == article
    assert main_text(f'<article>{LONG}</article><form>Search</form><div class="related-posts"><article>Teaser</article></div>') == article
    assert main_text('<form><article>Short</article></form><div class="sidebar"><p>Much longer text at the side</p></div>') == "Short"
    assert main_text(f'<article><div class="entry-header"><h1>Title</h1></div>{LONG}</article>') == f"Title {article}"


@pytest.mark.parametrize("name", ["comment-list", "comments-area", "user-comments", "cookie-notice", "site-footer", "related-posts", "newsletter-signup", "sidebar-right", "commentlist"])
def test_long_furniture_stays_out_beside_a_short_text(name):
    aside = f'<div class="{name}"><article class="item">{LONG}</article><p>{LONG}</p></div>'
    for start, end in (("<article>", "</article>"), ("<main>", "</main>"), ('<div class="post">', "</div>")):
        assert main_text(f"<body>{start}<p>Short text.</p>{end}{aside}</body>") == "Short text."
        assert main_text(f"<body>{start}<p>Short text.</p>{aside}{end}</body>") == "Short text."


@pytest.mark.parametrize("page,text", [
    ("<a " * 20_000, ""), ("<a '" * 20_001, ""), ("<div>" * 8_000 + "deep", "deep"), ("<div>" * 8_000 + "</td>" * 8_000 + "x", "x"), ("<p>a < b<b>c</b>", "a < bc"),
    ('<p class="a">one</p><p title="x"">two</p><p id="b">three</p>', "one two three"), ("<div class='sidebar'>" * 5_000 + "x", "x"),
])
def test_broken_and_deep_pages_take_little_time(page, text):
    begin = time.process_time()
    assert main_text(page) == text
    assert time.process_time() - begin < 2


def test_no_pages(spark):
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert pages_through_archives(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pages_of_another_template_keep_their_article(spark):
    story = f'<div class="story">{LONG}</div>'
    rows = [(i, "http://c.example/", f'<body><div class="post">{LONG}</div></body>') for i in range(3)]
    rows += [(3, "http://c.example/", f'<body><div class="post">Teaser</div>{story}</body>'), (4, None, f"<body>{story}</body>")]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    article = " ".join(["Words of the article go on."] * 12)
    assert got == {0: article, 1: article, 2: article, 3: f"Teaser {article}", 4: article}


def test_archives_give_every_page_back(pages):
    got = {r.page_id: r for r in pages_through_archives(pages).collect()}
    for i, url, html in PAGES:
        raw = (html or "").encode()
        assert (got[i].url, got[i].payload_bytes, got[i].payload_digest) == (url, len(raw), hashlib.sha256(raw).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 7) if i == 8 else ("response", None))


def test_frames_share_a_dictionary_and_broken_ones_are_refused():
    draw = random.Random(1)
    payloads = [f"<html><head><title>{draw.random()}</title></head><body class='page'>{draw.random()}</body></html>".encode() for _ in range(500)]
    raw = [record(i, "u", p, hashlib.sha256(p).hexdigest(), None) for i, p in enumerate(payloads)]
    out = io.BytesIO()
    write_archive(out, iter(raw))
    data = out.getvalue()
    assert data[:4] == bytes([0x5D, 0x2A, 0x4D, 0x18]) and list(read_archive(io.BytesIO(data))) == raw
    with pytest.raises(BrokenArchive):
        list(read_archive(io.BytesIO(data[:-3])))
    for bad in (raw[0][:-5], raw[0].replace(b"WARC/1.1", b"WARC/0.9"), raw[0].replace(b"<body", b"<Body")):
        with pytest.raises(BrokenArchive):
            parsed(bad)


def test_a_task_goes_on_in_a_new_file_when_one_is_full(tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 2_000)
    monkeypatch.setattr(warc, "TRAINING_BYTES", 1_000)
    rows = [{"page_id": i, "url": "u", "html": f"page {i}", "digest": hashlib.sha256(f"page {i}".encode()).hexdigest(), "refers_to": None} for i in range(100)]
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string()), ("digest", pa.string()), ("refers_to", pa.int64())])
    batches = [pa.RecordBatch.from_pylist(part, schema) for part in (rows[:60], rows[60:])]
    archives = list(warc.writer(tmp_path.as_uri())(iter(batches)))
    back = [row for batch in warc.reader(iter(archives)) for row in batch.to_pylist()]
    assert len(archives) > 2 and [(r["page_id"], r["payload"]) for r in back] == [(r["page_id"], r["html"].encode()) for r in rows]


def test_top_products_equal_brute_force(spark):
    draw = random.Random(2)
    rows = [(i, [draw.gauss(0, 1) * (1 + i % 7) for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, rows[3][1]) for i in range(30)]
    rows += [(500, None), (501, []), (502, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (503, [float("nan")] * 6), (504, [float("inf")] * 6), (505, [0.0] * 6), (506, [1.0, 2.0])]
    vectors = spark.createDataFrame([(*row, 1.0) for row in rows], "vec_id long, embedding array<double>, length double")
    got = {}
    for r in top_inner_products(vectors, vectors.filter("vec_id % 5 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in rows if i < 500 or i in (505, 506)}
    for q, a in whole.items():
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in whole.items() if i != q and len(a) == len(b))
            assert got[q] == [(i, -s) for s, i in scores[:10]]
    assert top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_rows_give_different_neighbours(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)]
    vectors = spark.createDataFrame(rows * 3 + [(29, [0.0, 0.0])], "vec_id long, embedding array<double>").repartition(4)
    found = top_inner_products(vectors, vectors.filter("vec_id = 5"), k=10).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(i + 1, 29 - i, 1024 * 1024 * (5 * (29 - i) + 1)) for i in range(10)]
