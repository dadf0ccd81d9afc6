"""Page operators on small made-up pages and URLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.llm import html_text, url_filter


def test_main_text(spark):
    page = ("<html><body class='has-sidebar'><header>Site</header><div class=ad>buy<article><h1>T &lt;x&gt;</h1><p>one\n two"
            "<p>a<b>b</b>c<form>f</form><aside>s</aside><!-- no --><script>'</p>'</script></article><footer>z")
    rows = [(1, "http://a.b/", page, "x"), (2, None, None, "x"), (3, "u", "", None), (1, "http://a.b/", page, "x")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, trees string"))
    assert sorted((r.page_id, r.text) for r in got.collect()) == [(1, "T <x>\none two\nabc")] * 2 + [(2, ""), (3, "")]


def test_site_template_goes(spark):
    rows = [(i, f"http://{'site' if i < 12 else 'other'}.com/{i}", f"<div><div>Our site, all rights kept</div><p>Text number {i}</p></div>") for i in range(14)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    for r in got.collect():
        assert r.text == ("" if r.page_id < 12 else "Our site, all rights kept\n") + f"Text number {r.page_id}"


def test_template_inside_articles(spark):
    box, hint = "<div><p>Read our rules</p></div>", "<div class='search-trees'>Find a tree</div>"
    page = "<article><h2 class='alert-notice'>Head {0}</h2><p class='social'>Text {0}</p>{1}</article>"
    rows = [(i, "http://a.com/", page.format(i, box + hint)) for i in range(10)] + [(i, "http://b.com/", page.format(i, hint)) for i in range(10, 13)]
    rows += [(13, "http://c.com/", page.format(13, box + hint)), *((i, "http://d.com/", page.format(0, box)) for i in range(14, 30))]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Head {i}\nText {i}" for i in range(13))
    assert got[13] == "Head 13\nText 13\nRead our rules\nFind a tree"
    assert {got[i] for i in range(14, 30)} == {"Head 0\nText 0\nRead our rules"}  # copies of one page are no template


def test_markup_never_stays():
    read = lambda html: html_text.page_blocks(html)[0]
    assert read("one <a title=\"x>link</a> two") == ["one link two"]
    assert read("<ul><li>a<li>b<ul><li>c</ul><li>d</ul><table><tr><td>1<td>2<tr><td><p>x<table><tr><td>y</table>z</table>end") == list("abcd12xyz") + ["end"]
    assert read("<p>a<div>b</div>c</b>d &amp; <!-- e > --> f") == ["a", "b", "cd & f"]
    assert read("<div>" * 20_000 + "deep") == ["deep"]


def test_url_rules(spark):
    urls = {"http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"), "ftp://b.net/": ("b.net", "/", "net/", "block"),
            "http://xexample.com/de/": ("xexample.com", "/de/", None, "allow"), "x": ("", "", None, "allow"), "https://c.org/fr/#a": ("c.org", "/fr/", "org/fr/", "allow")}
    rows = [(i, u) for i, u in enumerate([*urls, None])]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    for r in got:
        host, path, rule, verdict = urls.get(r.url, ("", "", None, "allow"))
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert rule is None or r.verdict == verdict


def test_error_rates_on_urls_without_rules(spark):
    # Made-up URLs of two styles; rules know the sites of the first 600 only.
    cheap, books = "http://shop{0}.{1}/cheap-{0}", "http://lib{0}.{1}/book/{0}"
    rows = [(i, cheap.format(i, "net" if i < 300 else "com")) for i in range(500)]
    rows += [(1000 + i, books.format(i, "org").replace("/book", "/fr/book") if i < 300 else books.format(i, "com")) for i in range(500)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).filter("rule is null").collect()
    blocked = lambda low: sum(r.verdict == "block" for r in got if low <= r.page_id < low + 1000) / 200
    assert len(got) == 400 and blocked(0) > 0.95 and blocked(1000) < 0.05


def test_error_rates_on_held_out_rules(spark, sf001):
    # A fifth of the ruled URLs, chosen by this hash, is not learned from.
    found = url_filter.url_verdicts(spark, sf001.replace("sf0.01", "sf0.1")).filter("rule is not null and pmod(xxhash64(host, path), 5) = 0")
    wrong = {r.verdict: r.wrong for r in found.groupBy("verdict").agg(F.avg(((F.col("score") > 0) != (F.col("verdict") == "block")).cast("int")).alias("wrong")).collect()}
    assert wrong["allow"] < 0.02 and wrong["block"] < 0.65


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_text(empty).count() == url_filter.judge_urls(empty).count() == 0
