"""Page operators on made-up pages."""

import hashlib
import time

import pytest

from parcelrisk.llm import archives, main_text as extraction
from parcelrisk.llm.main_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="ad">Buy</div><article><h1>Head &amp; line</h1><p>One <b>bo</b>ld.<br>Two<p>Three&nbsp; {0}<aside>Side</aside>
<div class="comments">First!</div><form>Name</form></article><footer>End</footer></body>"""


def test_main_text_leaves_out_what_surrounds_the_article():
    assert main_text(PAGE.format("four")) == "Head & line One bold. Two Three four"
    assert main_text("<nav>Menu<article><p>Text</article>") == "Text"
    assert main_text("a < b <!-- no --> c") == "a < b c"
    assert main_text(None) == main_text("") == main_text("<script>x") == ""


@pytest.mark.parametrize("html, text", [
    ('<article class="post category-search"><p>Text</article>', "Text"),
    ('<article class="related"><p>Text</article>', "Text"),
    ('<div class="page with-sidebar"><p>Text</p><div class="nav-menu">Menu</div><div id="sidebar-1">Side</div></div>', "Text"),
    ('<article><p>Text</p><div id="comments"><article class="comment">First!</article></div></article>', "Text"),
])
def test_a_part_of_a_name_does_not_make_boilerplate(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<article>One <svg-icon name=x></svg-icon>two <svg/> three<template-card> four</template-card></article>", "One two three four"),
    ("<article>One<svg><text>no</text></svg><template>no</template> two</article>", "One two"),
    ('<article class="post hidden md:block"><p>Text</p></article>', "Text"),
    ('<article><p>Text</p><p hidden>no</p><p class="a" style="color:red; display: none">no</p></article>', "Text"),
    ("<body><form action=x><div><h1>Head</h1><p>Text</p></div><footer>End</footer></form></body>", "Head Text"),
    ('<article><p>Text</p></article><article class="teaser"><p>Read on</p></article>', "Text"),
    ('<div class="x" <p>Text</p> <b broken', "Text"),
])
def test_common_pages_keep_their_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("broken", ["<a ", "</i>", "<div>", '<a "', "<a '\"", "<script ", "</div>", "<!--", "<svg "])
def test_broken_markup_takes_time_in_proportion(broken):
    """A megabyte each; the tokens of a template are gathered from the same pages."""
    html = "<p>Text</p>" + broken * (1_000_000 // len(broken))
    started = time.process_time()
    assert main_text(html).startswith("Text")
    extraction.page_tokens(html)
    assert time.process_time() - started < 8


@pytest.mark.parametrize("broadcast_tokens", [1_000, 0])
def test_text_that_a_host_repeats_is_template(spark, monkeypatch, broadcast_tokens):
    monkeypatch.setattr(extraction, "BROADCAST_TOKENS", broadcast_tokens)
    html = "<div class=x1>Join our club <b>today</b></div><div><p>Story number {0} of {0}.</p></div>"
    rows = [(i, f"http://a.example/{i}", html.format(i)) for i in range(6)]
    rows += [(10, "http://b.example/", html.format(10)), (11, None, None), (11, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS host")
    got = sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect())
    assert got[:6] == [(i, f"Story number {i} of {i}.", 20) for i in range(6)]
    assert got[6][1] == "Join our club today Story number 10 of 10."
    assert got[7:] == [(11, "", 0)] * 2


def test_repeated_text_of_any_length_and_place_is_template(spark):
    long = " ".join(f"term{i}" for i in range(60))
    html = "<body><p>{1}</p><p>Story number {0}.</p><p>All rights reserved</p></body>"
    rows = [(i, f"http://a.example/{i}", html.format(i, long)) for i in range(6)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(i, f"Story number {i}.") for i in range(6)]


def test_archives_round_trip_and_take_over_filters(spark, tmp_path):
    long = "WARC/1.1\r\n\r\né" * 200
    rows = [(1, "http://a/1", long), (2, "http://a/2\nx", "short"), (3, None, long), (4, "http://a/4", "short"), (5, "u", None)]
    path = str(tmp_path / "archives")
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    read = {r.record_id: r for r in archives.read_archives(spark, path).collect()}
    digest = hashlib.sha1(long.encode()).hexdigest()
    revisit, whole = read["<urn:page:1>"], read["<urn:page:3>"]
    assert (revisit.record_type, revisit.refers_to, revisit.payload) == ("revisit", "<urn:page:3>", None)
    assert revisit.payload_length == whole.payload_length == len(long.encode())
    assert bytes(whole.payload).decode() == long and whole.payload_digest == f"sha1:{digest}" and whole.target_uri is None
    assert read["<urn:page:2>"].target_uri == "http://a/2%0Ax" and bytes(read["<urn:page:5>"].payload) == b""

    some = archives.read_archives(spark, path, payload=False).where("record_type = 'response' AND target_uri IS NOT NULL")
    assert {r.record_id[10:-1] for r in some.collect()} == {"2", "4", "5"}
    assert "Filter (" not in some._jdf.queryExecution().executedPlan().toString()
