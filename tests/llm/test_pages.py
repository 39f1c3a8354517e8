"""Operators over web pages; all urls and pages are made up for the tests."""

from __future__ import annotations

import hashlib
import time

import pytest

from shelfwise.llm import main_text, url_rules, warc


def test_longest_fitting_rule_decides(spark):
    rules = spark.createDataFrame(url_rules.RULES + [("a.com", "/x", "block"), ("a.com", "/x/y", "allow")],
                                  "host string, path string, verdict string")
    want = {
        "http://WWW.Example.com/en/1?q": "www.example.com/en/", "http://b.example.com/en/": "example.com/en/",
        "http://example.com/EN/": "com/", "http://notexample.com/en/": "com/", "http://example.com": None,
        "http://x.net/es/2#z": "net/es/", "http://x.net/": None, "no scheme": None, None: None, "": None,
        "http://a.com/x/z": "a.com/x", "http://b.a.com/x/y/z": "a.com/x/y", "http://com/": "com/",
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(want)] * 2, "page_id long, url string")
    found = url_rules.judge(pages, rules).collect()
    assert len(found) == 2 * len(want)
    assert {r["page_id"]: r["rule"] for r in found} == dict(enumerate(want.values()))
    assert url_rules.judge(pages.limit(0), rules).count() == 0


def test_archives_round_trip(spark, tmp_path):
    html = {1: "é" * 50 + "\r\n\r\nWARC/1.1\r\n" + "x" * 50, 2: "same", 3: "same", 4: None, 5: "", 6: "\r\n"}
    pages = spark.createDataFrame([(i, "http://a.com/\r\nb", h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/warc", chunk=7)
    chunks = warc.read_chunks(spark, f"{tmp_path}/warc")
    payloads = {}
    for r in sorted(chunks.where("record_type = 'response'").collect(), key=lambda r: r["chunk_number"]):
        assert len(r["payload"]) <= 7
        payloads[r["record_id"]] = payloads.get(r["record_id"], b"") + r["payload"]
    assert payloads == {f"<urn:page:{i}>": (html[i] or "").encode() for i in (1, 3, 5, 6)}
    refers = {r["record_id"]: r["refers_to"] for r in warc.records(chunks).collect()}
    assert refers["<urn:page:2>"] == "<urn:page:3>" and refers["<urn:page:4>"] == "<urn:page:5>"
    assert len(refers) == 6
    assert hashlib.sha1(payloads["<urn:page:1>"]).digest() == hashlib.sha1(html[1].encode()).digest()


def test_main_text():
    page = """<html><head><title>T</title></head><body><header><p>Site, name</p></header>
      <ul><li><a href=/>Home</a><li><a href=/b>B</a></ul><div class="cookie-notice">We use, cookies, here</div>
      <div id=content><h1>Title &amp; more</h1><p><b>First,  one<br>line<p>Second &lt;p&gt; one, with a <a href=x>link</a>.
      <script>var a = "</p>";</script><ul><li>Item one<li>Item two</ul></div>
      <div class="comments"><p>A reader, who, comments, a lot, on this</p></div><footer>End</footer></body></html>"""
    assert main_text.main_text(page) == (
        "Title & more\n\nFirst, one line\n\nSecond <p> one, with a link.\n\nItem one\n\nItem two")


PARAGRAPH = "A paragraph of the article, long enough to count as prose, that says what it has to say in full."


@pytest.mark.parametrize("start, end", [
    ("<article class='post comments-open'>", "</article>"), ("<div class='content has-sidebar'>", "</div>"),
    ("<div class='elementor-widget-container'>", "</div>"), ("<main id=comments>", "</main>")])
def test_no_class_word_removes_the_article(start, end):
    page = f"<body>{start}<p>{PARAGRAPH}</p><p>Short one.</p>{end}<div class='widget-area'><p>{PARAGRAPH}</p></div>"
    assert main_text.main_text(page) == f"{PARAGRAPH}\n\nShort one."


def test_text_beside_the_best_container_is_kept():
    body = f"<div>{f'<p>{PARAGRAPH}</p>' * 8}</div>"
    menu = "<ul><li><a href=/>Home</a><li><a href=/b>Other pages of this site</a></ul>"
    page = f"<body><div>{menu}<p>An introduction.</p>{body}<p>To close, a last word.</p><div><a href=/>Next</a></div></div>"
    assert main_text.main_text(page).split("\n\n") == (
        ["An introduction."] + [PARAGRAPH] * 8 + ["To close, a last word."])
    sections = f"<body><section>{f'<p>{PARAGRAPH}</p>' * 9}</section><section><h2>More</h2><p>A short section.</p></section>"
    assert main_text.main_text(sections).endswith("\n\nMore\n\nA short section.")


def test_lists_of_links_inside_the_article_are_kept():
    links = "<ul><li><a href=/1>One source</a><li><a href=/2>Another source</a></ul>"
    for start in ("<article>", "<div>"):
        page = f"<body>{start}<p>{PARAGRAPH}</p><p>Sources:</p>{links}<p>{PARAGRAPH}</p>"
        assert main_text.main_text(page).split("\n\n") == [
            PARAGRAPH, "Sources:", "One source", "Another source", PARAGRAPH]


def test_deep_nesting_takes_time_in_proportion():
    start = time.monotonic()
    for tag in ("div", "b", "p><span", "li"):
        page = f"<{tag}>" * 50_000 + "text" + "</i></p></table>" * 50_000
        assert main_text.main_text(page) == "text"
    assert time.monotonic() - start < 30


def test_pages_without_text():
    assert [main_text.main_text(h) for h in (None, "", "<nav>Menu</nav>", "<script>x")] == [""] * 4
    assert main_text.main_text("plain text &eacute;") == "plain text é"
