"""Page operators on small made-up pages."""

import hashlib
from collections import Counter

import pytest

from quarry.llm.html_text import main_text, merge_trees, page_blocks, page_tree, shared_path
from quarry.llm.url_rules import judge_urls
from quarry.llm.warc import read_archives, record_summary, write_archives


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    def page(n, body):
        return (
            f"<html><head><title>t</title><style>p{{}}</style></head><body><header>Site</header><nav><a>Go {n}</a></nav>"
            f"<div class='promo'>Buy {n}</div><div class='content'>{body}<div class='fine print'>Read more here</div></div>"
            f"<aside>Side {n}</aside><section id='comments'><p>Nice {n}</p></section><footer>End</footer>"
        )

    long = "word " * 50
    rows = [
        (1, "http://a.x/1", page(1, f"<h1>T &amp; U</h1><p>{long}<p>One<br>\n  more &eacute; <b>b</b>old")),
        (2, "http://a.x/2", page(2, f"<h1>Other</h1><p>{long} two</p><form>Name</form><ul><li>i<li>j</ul>")),
        (3, "http://b.x/", "<article><h1>H</h1><p>Only</article><p>Outside"),
        (4, None, None),
        (5, "no url", "plain <script>var p = '</p>'</script>text"),
        (5, "no url", ""),
    ]
    got = Counter((r.page_id, r.text) for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    text = long.strip()
    assert got == Counter([
        (1, f"T & U\n{text}\nOne more é bold"), (2, f"Other\n{text} two\ni\nj"), (3, "H\nOnly"), (4, ""), (5, "plain text"), (5, ""),
    ])


def test_main_text_keeps_marked_parts_of_single_pages(spark):
    def page(body):
        return f"<article>{body}<div class='terms'>All rights reserved</div></article>"

    quote = "<div class='pull quote'>Said once</div>"
    bodies = ["<p>One</p>" + quote, "<p>One</p>" + quote, "<p>Two</p>", "<p>Three</p><table id='prices'><tr><td>7</table>"]
    rows = [(i, f"http://a.x/{i}", page(b)) for i, b in enumerate(bodies)]
    # One page has the same part in another order and with text of its own.
    rows += [(i, f"http://b.x/{i}", f"<article><p>{i}</p><div class='note'>Same</div></article>") for i in (4, 5)]
    rows += [(6, "http://b.x/6", "<article><div class='note'>Own</div><p>6</p></article>")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        0: "One\nSaid once", 1: "One\nSaid once", 2: "Two", 3: "Three\n7", 4: "4\nSame", 5: "5\nSame", 6: "Own\n6",
    }


def test_main_text_keeps_all_that_varies_without_an_article_element(spark):
    def page(n, size):
        return (
            f"<body><div class='top'>My site</div><div class='post'><h1>Title {n}</h1><p>Intro {n}</p>"
            f"<div class='body'><p>{'long ' * size}{n}</p></div></div><div class='bottom'>Write to us</div></body>"
        )

    sizes = [100, 100, 90_000]
    rows = [(n, f"http://a.x/{n}", page(n, size)) for n, size in enumerate(sizes)] + [(3, "http://b.x/", page(3, 100))]
    rows += [(n, f"http://c.x/{n}", f"Loose<p>{n}</p>") for n in (4, 5)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {n: f"Title {n}\nIntro {n}\n{'long ' * size}{n}" for n, size in enumerate([*sizes, 100])}
    assert got == want | {3: f"My site\n{want[3]}\nWrite to us", 4: "Loose\n4", 5: "Loose\n5"}


def page_texts(spark, rows):
    return {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_main_text_finds_the_article_under_names_made_for_one_page(spark):
    topics = ["how-to-cook", "old-maps", "share-prices", "night-trains"]
    rows = [
        (n, f"http://a.x/{n}", f"<body class='page-{n}'><div class='top'>My site</div><article id='{topic}' class='post-{n} post'>"
         f"<h1>{topic}</h1><p>Text {n}</p></article><div class='bottom'>Write to us</div>")
        for n, topic in enumerate(topics)
    ]
    assert page_texts(spark, rows) == {n: f"{topic}\nText {n}" for n, topic in enumerate(topics)}


def test_main_text_judges_names_as_a_whole(spark):
    body = (
        "<h2 id='related-work'>Work</h2><div class='share-prices'>Up</div><p id='social-history'>Then</p><h2 id='comments'>On comments</h2>"
        "<div class='shareBox'>Tell others</div><ul class='related-posts'><li>More</ul><div class='cookie-notice'>Cookies</div>"
        "<article><p>First!</p></article>"
    )
    rows = [(n, f"http://a.x/{n}", f"<main><article><h1>{n}</h1>{body}</article></main>") for n in range(3)]
    # Parts that read the same on all pages are template, unless they are headings and paragraphs.
    same = {n: f"{n}\nWork\nThen\nOn comments" for n in range(3)}
    assert page_texts(spark, rows) == same
    assert page_texts(spark, rows[:1]) == {0: "0\nWork\nUp\nThen\nOn comments"}


def test_main_text_of_no_pages_and_of_clashing_columns(spark):
    schema = "page_id long, url string, html string, host string, text string, names string, blocks string, common string"
    frame = spark.createDataFrame([(1, "http://a.x/", "<p>Read", *"htnbc")], schema)
    assert [tuple(r) for r in main_text(frame).collect()] == [(1, "http://a.x/", "Read")]
    assert main_text(frame.limit(0)).collect() == []


def test_host_tree_does_not_grow_with_its_pages():
    def tree(n):
        blocks = page_blocks(f"<div class='top'>Site</div><div id='post-{n}' class='post t{n}'><h1>{n}</h1><div class='x{n}'>a{n}</div></div>")
        return page_tree([(shared_path(path, {"top", "post"}), text) for path, _, text in blocks])

    def nodes(node):
        return 1 + sum(map(nodes, node[4]))

    merged = tree(0)
    for n in range(1, 2000):
        merged = merge_trees(merged, tree(n))
    assert (merged[2], nodes(merged)) == (2000, nodes(tree(0)))


def test_blocks_of_broken_markup():
    assert [b[2] for b in page_blocks("<p>a<p>b</b></div><li>c<li>d <!-- x --> e<table><tr><td>f<td>g")] == list("abc") + ["d e", "f", "g"]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<html><head><title>t</title><body><p>a", ["a"]),
        ("<head><title>t</title><meta charset=utf-8><noscript><p>n</p></noscript><p>a", ["a"]),
        ("<head><title>t</title>\n a<p>b", ["a", "b"]),
        ("<div><select><option>A<option>B</select>a<p>b</div>", ["a", "b"]),
        ("<div><object><param name=x></object>a<p>b</div>", ["a", "b"]),
        ("<p>a<p><svg><g><path></svg>b", ["a", "b"]),
    ],
)
def test_text_goes_on_after_elements_without_an_end_tag(html, texts):
    assert [b[2] for b in page_blocks(html)] == texts


@pytest.mark.parametrize("segment", [1 << 20, 50])
def test_archives_round_trip(spark, tmp_root, segment):
    same = "é<p>€" * 400
    rows = [(1, "http://a/ b", same), (2, None, same), (3, "u", same), (4, "u", "short"), (5, "u", "short"), (6, "u", None)]
    rows += [(7, "u", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9), (8, "u", "\r\n\r\n")]
    path = f"{tmp_root}/warc-{segment}"
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, segment_bytes=segment)
    records = read_archives(spark, path)
    got = {int(r.record_id): tuple(r)[1:] for r in record_summary(records).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        kind = ("revisit", "3") if i in (1, 2) else ("response", None)
        assert got[i] == (len(data), hashlib.sha1(data).hexdigest(), *kind)
    chunks = sorted((r.record_id, r.chunk, bytes(r.payload)) for r in records.collect())
    assert b"".join(c for i, _, c in chunks if i == "3").decode() == same
    assert all(len(c) <= segment for *_, c in chunks)


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("x.com", "/en/", "block"), ("www.x.com", "/en/", "allow"), ("net", "/es/", "block")]
    cases = {
        "http://WWW.x.com/en/1": ("www.x.com/en/", "allow"), "http://m.x.com/en/1?q": ("x.com/en/", "block"),
        "http://x.com/de/": ("com/", "allow"), "http://xx.com/en/": ("com/", "allow"), "http://com": (None, "block"),
        "http://a.net/es/#f": ("net/es/", "block"), "http://a.net/": (None, "block"), "x.com/en/": (None, "block"),
        "http://a.b.www.x.com/en/": ("www.x.com/en/", "allow"), "http://planet/es/": (None, "block"), None: (None, "block"),
    }
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(cases)] * 2, "page_id long, url string, host string, rule string")
    frame = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = Counter((r.page_id, r.rule, r.verdict) for r in judge_urls(pages, frame, default="block").collect())
    assert got == Counter({(i, *v): 2 for i, v in enumerate(cases.values())})
    assert {r.verdict for r in judge_urls(pages, frame.limit(0)).collect()} == {"allow"}
