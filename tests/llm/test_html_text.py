import time

import pytest

from centrum.llm.html_text import build_tree, extract_text, render


@pytest.mark.parametrize("page,text", [
    ("<p>one<p>two <b>bold</b>\n words", "one\n\ntwo bold words"),
    ("<head><title>t</title><style>p{}</style></head><body>x<script>if (a<b) '</p>'</script>y", "xy"),
    ("<div>a</div><div hidden>b</div><div style='display: none'>c</div><div class='hidden'>d</div>", "a\nd"),
    ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>end", "- a\n- b\n  1. c\n  2. d\n\nend"),
    ("<table><tr><th>name<th>n<tr><td>long name<td>1</table>", "name       n\nlong name  1"),
    ("a&amp;b &lt;x&gt; &nope; 1 < 2", "a&b <x> &nope; 1 < 2"),
    ("a<br>b<!-- no --><pre>x  y\n  z</pre>", "a\nb\n\nx  y\n  z"),
    ("<p>one</p><svg-icon></svg-icon><p>two</p><video-player>three</video-player><template-x/>four<svg><text>no</text></svg>", "one\n\ntwo\n\nthreefour"),
    ("a<textarea rows=2>x <b>y</b>\nz &amp; w</textarea>b", "a\nx <b>y</b>\nz & w\nb"), ("a<textarea>open", "a\nopen"),
    ("so <math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation encoding='tex'>{x}</annotation></semantics></math>.", "so x=1."),
    ("<table><td>A<td>B</table>", "A  B"), ("<table><tr><td>A</td></tr><td>B</td><tbody><th>C</table>", "A\nB\nC"),
    ("x<table>stray<tr>text<td>A</td><b>too</b></tr></table>y", "xstraytexttoo\n\nA\n\ny"), ("<table><form><tr><td>A<div>B<tr><td>C</form></table>", "A B\nC"),
    ("<table><tr><td>A<table><td>B</table>C<td>D</table>E", "A  B  C  D\n\nE"), ("<table><tr><table><td>A</table>B", "A\n\nB"),
    ("<html><head><title>t</title><meta charset=utf-8><p>one<p>two", "one\n\ntwo"), ("<head><title>t</title>\n text <b>here</b>", "text here"),
    ("<p title=it's>one</p><p>don't stop</p>", "one\n\ndon't stop"), ("<a href=\"x\"\">one</a>", "one"), ("<a title=\"a > b\" x = 'c>d'>one</a> two", "one two"),
    ("<b title=\"open>one</b> <i>two", "one two"), ("<p hidden title=it's>one</p>two", "two"), ("a <b>c</b> <p x", "a c <p x"), ("a<!-- <p>b", "a"),
    ("</p></div><b>unclosed", "unclosed"), ("", ""), ("<p", "<p"),
])
def test_render(page, text):
    assert render(build_tree(page)) == text


def test_deep_and_null_pages(spark):
    rows = [(1, "<div>" * 20000 + "deep", "old"), (2, None, "old"), (3, "", None)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [tuple(r) for r in got] == [(1, "deep", 1), (2, None, 0), (3, "", 0)]


@pytest.mark.parametrize("page,words", [
    ("<table><tr><td>x " * 1000 + "y", 1001), ("<table><tr><td>" * 60_000 + "y", 1), ("<a b=\"c " * 100_000, None), ("<a title=it's>x " * 60_000, 60_000),
    ("<b>x " * 100_000 + "</i>" * 100_000, 100_000), ("<p " * 300_000, None),
])
def test_broken_pages_keep_their_text_and_take_seconds(page, words):
    start = time.perf_counter()
    text = render(build_tree(page))
    assert time.perf_counter() - start < 20
    assert words is None or len(text.split()) == words
