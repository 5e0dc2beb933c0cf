"""GIF links and page parsing."""

import html as H
from html.parser import HTMLParser

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from samovar.operators import links as G
from samovar.plans import gifs


class FirstOgImage(HTMLParser):
    """What a lenient HTML parser reports as the first og:image content."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found, self.done = None, False

    def handle_starttag(self, tag, attrs):
        if not self.done and tag == "meta":
            a = dict(attrs)
            if a.get("property") == "og:image":
                self.done, self.found = True, a.get("content")

    handle_startendtag = handle_starttag


def parse(page):
    if page is None:
        return None
    p = FirstOgImage()
    p.feed(page)
    p.close()
    return p.found


# Made-up pages for the test, in the odd forms real pages take.
ODD_PAGES = [
    '<meta content=\'https://i.example/a.gif?x=1&amp;y=2\' property=\'og:image\'/>',
    '<META PROPERTY="og:image" CONTENT="https://i.example/b.gif">',
    '<!-- <meta property="og:image" content="https://i.example/old.gif"> --><meta property="og:image" content="https://i.example/c.gif">',
    '<script>var s = \'<meta property="og:image" content="https://i.example/js.gif">\';</script><p>none</p>',
    '<meta property="og:image:width" content="498"><meta property=og:image content=https://i.example/d.gif>',
    '<meta property="og:image"><meta property="og:image" content="https://i.example/second.gif">',
    '<meta name="x" content="a > b" property="og:image">',
    None,
]


def test_og_image_matches_html_parser_on_odd_pages(spark):
    df = spark.createDataFrame([(p,) for p in ODD_PAGES], "html string")
    got = [r.u for r in df.select(G.og_image(F.col("html")).alias("u")).collect()]
    assert got == [parse(p) for p in ODD_PAGES]


def test_og_image_matches_html_parser_on_fetched_pages(spark, data_dir):
    pages = pq.read_table(f"{data_dir}/link_pages.parquet", columns=["url", "fetched_at", "html"]).to_pylist()
    want = {}
    for r in pages:
        want[(r["url"], r["fetched_at"].timestamp())] = parse(r["html"])
    got = {(r.url, r.fetched_at.timestamp()): r.image_url for r in gifs.page_og_image(spark, data_dir).collect()}
    assert len(got) == len(want)
    assert got == want


def test_first_link_rules(spark):
    rows = [
        (1, "a", "see https://gifbox.example/view/x-gif-1, and http://gifbox.example/view/y-gif-2"),
        (2, "a", "www: https://www.gifbox.example/view/z-gif-3"),
        (3, "a", "media https://media.gifbox.example/a.gif"),
        (4, "a", "text https://gifbox.example/view/q-gif-4 after"),
    ]
    df = spark.createDataFrame(rows, "id long, author string, content string")
    got = {r.id: r.link for r in G.first_link(df).collect()}
    assert got == {
        1: "https://gifbox.example/view/x-gif-1,",
        2: None,
        3: None,
        4: "https://gifbox.example/view/q-gif-4",
    }


def test_resolution_counts_are_consistent(spark, data_dir):
    links = gifs.first_gif_link(spark, data_dir)
    stats = {r.outcome: r for r in gifs.gif_link_resolution_stats(spark, data_dir).collect()}
    assert sum(r.n_links for r in stats.values()) == links.count()
    resolved = gifs.resolve_gif_links(spark, data_dir)
    assert stats["resolved"].n_links == resolved.count()
    counts = gifs.gif_counts_per_author(spark, data_dir)
    assert counts.agg(F.sum("n_posts")).first()[0] == resolved.count()
    distinct = {r.author: r.n_images for r in gifs.distinct_gifs_per_author(spark, data_dir).collect()}
    per_author = {r.author: r["count"] for r in counts.groupBy("author").count().collect()}
    assert distinct == per_author
    approx = {r.author: r.n_images_est for r in gifs.approx_distinct_gifs_per_author(spark, data_dir).collect()}
    assert set(approx) == set(distinct)
    assert all(abs(approx[a] - n) <= 0.05 * n for a, n in distinct.items())


def test_top_gifs_and_html_reports(spark, data_dir):
    top = gifs.top_gifs_per_author(spark, data_dir).collect()
    by_author = {}
    for r in top:
        by_author.setdefault(r.author, []).append(r)
    for rows in by_author.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 20
        keys = [(-r.n_posts, r.image_url) for r in rows]
        assert keys == sorted(keys)
    reports = {r.author: r.html for r in gifs.gif_report_html(spark, data_dir).collect()}
    assert set(reports) == set(by_author)

    class Cells(HTMLParser):
        def __init__(self):
            super().__init__()
            self.rows, self.cur = [], None

        def handle_starttag(self, tag, attrs):
            if tag == "tr":
                self.cur = []
            elif tag == "img":
                self.cur.append(dict(attrs)["src"])

        def handle_data(self, data):
            if self.cur is not None and data.strip():
                self.cur.append(data.strip())

        def handle_endtag(self, tag):
            if tag == "tr":
                self.rows.append(self.cur)
                self.cur = None

    for author, doc in reports.items():
        p = Cells()
        p.feed(doc)
        assert p.rows[0] == ["count", "GIF"]
        assert p.rows[1:] == [[str(r.n_posts), r.image_url] for r in by_author[author]]
    assert H.escape("&") == "&amp;"


def test_og_image_reads_attributes_and_hidden_text_in_order(spark):
    # Pages made up for the test.
    tag = '<meta property="og:image" content="{}">'
    pages = {
        '<script>b="<!--";</script>' + tag.format("a"): "a",
        "<!-- <script> -->" + tag.format("b"): "b",
        '<meta data-x="see property=og:image here" content="no">' + tag.format("c"): "c",
        """<meta title="a content='x'" property="og:image" content="d">""": "d",
        '<meta property="og:image"content="e">': "e",
        "<meta " + "y" * 100_000 + ">" + tag.format("f"): "f",
    }
    df = spark.createDataFrame([(h, w) for h, w in pages.items()], "html string, want string")
    assert df.select(G.og_image(F.col("html")), "want").collect() == [(w, w) for w in pages.values()]


def test_latest_fetch_before_posting_equals_a_plain_loop(spark):
    """A page that most messages link to, fetched often, next to rare and unfetched ones; made up for the test."""
    import datetime as dt
    import random

    from samovar.operators.as_of import latest_before

    rng = random.Random(6)
    at = lambda minutes: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minutes)
    posts = [(i, rng.choice(["hot"] * 8 + ["rare", "never", None]), at(rng.randrange(3_000)) if rng.random() < 0.95 else None)
             for i in range(400)]
    fetches = [("hot", at(m), m) for m in rng.sample(range(100, 3_000), 40)] + [("rare", at(1_500), -1)]
    got = latest_before(spark.createDataFrame(posts, "id long, url string, ts timestamp"),
                        spark.createDataFrame(fetches, "url string, ts timestamp, image long"), "url", "ts").collect()
    want = {}
    for i, url, ts in posts:
        before = [(t, image) for u, t, image in fetches if ts is not None and u == url and t <= ts]
        want[i] = max(before)[1] if before else None
    assert len(got) == len(posts)
    assert {r.id: r.event and r.event.image for r in got} == want


def test_page_image_agrees_with_a_lenient_parser(spark):
    """Odd forms of markup, made up for the test, read as Python's own HTML parser reads them."""
    from html.parser import HTMLParser

    class First(HTMLParser):
        found = None

        def handle_starttag(self, tag, attrs):
            if tag == "meta" and self.found is None and dict(reversed(attrs)).get("property") == "og:image":
                self.found = (dict(reversed(attrs)).get("content"),)

    tag = '<meta property="og:image" content="{}">'
    pages = [tag.format(v) for v in ("&eacute;&copy;", "&#61;&#x2014;", "&#38;amp;", "a?x=1&amp;copy=2", "&unknown;", "", "日 &lt;")]
    pages += [
        '<meta-x property="og:image" content="no">' + tag.format("yes"),
        """<a title="<meta property=og:image content=w>">""" + tag.format("yes"),
        "<p don't><meta property=og:image content=bare><p isn't>", "<META CONTENT='q\"q' PROPERTY='og:image' />",
        "<!-- " + tag.format("no") + " -->" + tag.format("yes"), "<script>'" + tag.format("no") + "'</script>" + tag.format("yes"),
        "<style >" + tag.format("no") + "</style><scripted>" + tag.format("yes"), '<meta property="og:image">' + tag.format("no"),
        '<meta property="og:image:width" content="1">', '<meta name="a>b" property = "og&#58;image" content = "x">',
        "<div " + "a=b " * 20_000 + ">" + tag.format("yes"), "no markup", "< meta property=og:image content=no>"]
    want = []
    for page in pages:
        parser = First()
        parser.feed(page)
        want.append(parser.found and parser.found[0])
    table = spark.createDataFrame(list(enumerate(pages)) + [(len(pages), None)], "id long, html string")
    got = [r[0] for r in table.orderBy("id").select(G.og_image(F.col("html"))).collect()]
    assert got == want + [None]


def test_report_files_are_written_by_many_tasks(spark, tmp_path):
    n = 3 * G.REPORTS_PER_TASK
    reports = spark.range(n).selectExpr("concat('author', id) author", "concat('<table>', id, '</table>') html")
    G.write_reports(reports, str(tmp_path / "html"))
    files = [f.name for f in (tmp_path / "html").glob("author=*/part-*")]
    assert len(files) == n
    assert len({name.split("-")[1] for name in files}) > 1
