"""Operators on web pages, on small rows made up for these tests."""

import time

from tidemark.llm import html_text, url_filter

PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="page">
<header>Site name</header><nav><ul><li><a href="/">Home, sweet home, and more</a></ul></nav>
<div class="cookie-notice">We use cookies, many of them, on every page.</div><!-- <p>hidden</p> -->
<article><h1>Caf&eacute; news</h1><p><b>First,  para&nbsp;graph<br>goes on.<p>Second &lt;one&gt;; it has more words, and stops.</p><p>Short</p></article>
<aside>Related, and more, and more.</aside><section id="comments"><p>I disagree, strongly, with all of this.</p></section>
<form><input><p>Subscribe, now.</p></form><footer>&copy; all rights, reserved.</footer></body></html>"""


def test_main_text():
    assert html_text.main_text(PAGE) == "Café news\n\nFirst, para graph goes on.\n\nSecond <one>; it has more words, and stops.\n\nShort"
    plain = "<body><div><a href=x>One</a> <a href=y>Two</a></div><div><p>Long prose, with stops. And more, of it.</p><p>The end.</p></div>"
    assert html_text.main_text(plain) == "Long prose, with stops. And more, of it.\n\nThe end."
    assert [html_text.main_text(x) for x in (None, "", "<p>cut <b", "<")] == ["", "", "cut", "<"]


def test_pages_of_nested_containers_keep_all_their_text():
    long = "Long prose, with stops. And more of it, sentence by sentence, until the paragraph ends. "
    menu = "<div><a href=x>One</a></div><div><a href=y>Two</a></div>"
    assert html_text.main_text(f"<div><h1>Title</h1><p>Intro</p><div><p>{long * 5}</p></div></div>") == f"Title\n\nIntro\n\n{(long * 5).strip()}"
    page = (f"<body>{menu}<div><h1>Title</h1><section><h2>First</h2><p>{long}</p></section><div><div><p>{long * 3}</p></div></div>"
            f"<p><a href=z>See the table</a></p><section><h2>Last</h2><p>{long}</p><p>The end.</p></section></div>{menu}</body>")
    assert html_text.main_text(page).split("\n\n") == [
        "Title", "First", long.strip(), (long * 3).strip(), "See the table", "Last", long.strip(), "The end."]


def test_names_that_only_mention_an_aside_keep_the_article():
    body = "<h1>Title</h1><p>Long prose, with stops. And more, of it.</p>"
    text = "Title\n\nLong prose, with stops. And more, of it."
    for page in (f'<div class="layout has-sidebar"><article>{body}</article></div>', f'<main class="content with-sidebar">{body}</main>',
                 f'<div class="sidebar"><article class="widget">{body}</article></div>', f"<form><main>{body}</main></form>",
                 '<article><div class="entry-header"><h1>Title</h1></div><p>Long prose, with stops. And more, of it.</p></article>',
                 f'<article><header class="header"><h1>Title</h1></header><p>Long prose, with stops. And more, of it.</p></article>',
                 f'<article>{body}<div class="comment-list"><article>I disagree, strongly.</article></div></article>'):
        assert html_text.main_text(page) == text


def test_broken_markup_stays_out_of_the_text_and_is_read_fast():
    assert html_text.main_text('<p class="a"b">Hello, you.<p title="x > y">1 < 2, and so on.</p><p <b>Bold</b> end.') == "Hello, you.\n\n1 < 2, and so on.\n\nBold end."
    for broken in ("<p ", "<div x", '<p a="', "<div>", "<li><ul>", "</x", "<!x ", "<div a='b' c=\"d\" "):
        page = broken * (1_000_000 // len(broken))
        start = time.process_time()
        assert "<" not in html_text.main_text(page)
        assert time.process_time() - start < 2


def test_extract_keeps_rows(spark):
    rows = [(1, None, None, 1), (2, "u", PAGE, 2), (2, "u", PAGE, 2)]
    out = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert sorted(r.n_chars for r in out) == [0, *[len(html_text.main_text(PAGE))] * 2]


def test_url_rules_and_model(spark):
    urls = {1: "https://A.Example.ORG/en/12?x", 2: "http://example.org/en/2", 3: "http://example.org/es/5#t", 4: "http://shop.com/de/1",
            5: "http://notexample.org/es/", 6: "http://free-casino-bets.net/en/4", 7: "http://river-library.net/en/4", 8: None, 9: "no scheme",
            10: "http://x.org", 11: "http://x.net/a/http://y.org/"}
    frame = spark.createDataFrame([(i, u, "h") for i, u in urls.items()], "page_id long, url string, host string")
    out = {r.page_id: r for r in url_filter.judge(frame, url_filter.train(url_filter.labelled_urls(spark))).collect()}
    assert [(out[i].rule, out[i].verdict) for i in range(1, 6)] == [
        ("example.org/en/1", "block"), ("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block"), ("org/", "allow")]
    assert (out[6].rule, out[6].verdict, out[7].rule, out[7].verdict) == (None, "block", None, "allow")
    assert (out[1].host, out[1].path) == ("a.example.org", "/en/12") and (out[8].host, out[8].path, out[9].host) == ("", "", "")
    assert (out[10].path, out[10].rule, out[11].host) == ("", None, "x.net")
