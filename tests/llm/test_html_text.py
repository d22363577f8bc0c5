"""Tests for main-text extraction on synthetic HTML pages with known article text."""

from __future__ import annotations

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airgrade.llm import queries
from airgrade.llm.html_text import composite_density, extract_main_text, main_text
from tests.llm.samples import prose, read_rows, table
from tests.support import assert_rows

BLOCKS = ["A title", prose(1, 60), "Short.", prose(2, 40), prose(3, 80)]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
STORY = f"<h1>A title</h1>{PARAGRAPHS}"
LINKS = "".join(f'<li><a href="/{n}">{prose(n, 2)}</a>' for n in range(8))
COMMENTS = "".join(f"<article><p>{prose(n, 90)}</p></article>" for n in range(10, 20))

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav>
        <main><article>{STORY}</article><aside>{prose(4, 300)}</aside></main>
        <footer>(c)</footer>""",
    "unnamed divisions": f"""<div><ul>{LINKS}</ul></div>
        <div><div>{STORY}</div><div><h3>More</h3><ul>{LINKS}</ul></div></div>
        <div><a href="/a">Imprint</a> | <a href="/b">Privacy</a> | 2024</div>""",
    "unnamed notices": f"""<nav><ul>{LINKS}</ul></nav><div>{prose(5, 25)}</div>
        <div>{STORY}</div><div><p>{prose(6, 12)}</p></div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td><a href='/'>Top</a></table>",
    "long comments": f"""<div class="post">{STORY}</div><div id="userComments">{COMMENTS}</div>""",
    "furniture inside": f"""<article><header><h1>A title</h1></header><div class="ad-slot">Buy</div>
        <div>{PARAGRAPHS}</div><ul>{LINKS}</ul><form><label>Mail</label><input></form>
        <p hidden>Unseen</p><section class="comments">{COMMENTS}</section></article>""",
    "misleading wrappers": f"""<form><div class="page has-sidebar"><div class="sidebar-layout">
        <main>{STORY}</main><div role="dialog">{prose(7, 99)}</div></div></div></form>""",
    "title apart": f"<ul>{LINKS}</ul><div><h1>A title</h1><div>{PARAGRAPHS}</div></div>",
    "sections": f"""<ul>{LINKS}</ul><h1>A title</h1><section><p>{BLOCKS[1]}</section>
        <section><p>Short.</section><section><p>{BLOCKS[3]}<p>{BLOCKS[4]}</section>
        <footer>{prose(8, 30)}</footer>""",
    "lead and body": f"""<ul>{LINKS}</ul><div><h1>A title</h1><div><p>{BLOCKS[1]}</div><p>Short.
        <div><p>{BLOCKS[3]}<p>{BLOCKS[4]}</div></div><div>{prose(9, 10)}</div>""",
    "meaningless names": f"""<div class="k1"><ul>{LINKS}</ul></div><div class="k2">{STORY}</div>
        <div class="k3">{f"<p>{prose(10, 90)}" * 4}</div><div class="k4">{prose(11, 70)}</div>""",
    "two parts": f"""<ul>{LINKS}</ul><div><div><h1>A title</h1><p>{BLOCKS[1]}<p>Short.</div>
        <ul>{LINKS}</ul><div><p>{BLOCKS[3]}<p>{BLOCKS[4]}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>Site</title><style>p{}</style><script>x="</p><p>no"</script></head>'
    page = (
        f"<!DOCTYPE html><html>{head}<body><!-- note -->{LAYOUTS[layout]}</body></html>"
    )
    assert main_text(page) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp; b&nbsp;&#233;&#x1F642; &lt;p&gt; &copy &am",
            "a & b é🙂 <p> © &am",
        ),
        (
            "<p> un<b>cut</b> \n\t a<br>b </p><p> </p><p><i>open<p>last",
            "uncut a b\n\nopen\n\nlast",
        ),
        (
            "<div>before<p>inside</p>after</div></div></span>",
            "before\n\ninside\n\nafter",
        ),
        (
            "<h2 class='header'>A</h2><pre>b <span class='comment'># c</span>",
            "A\n\nb # c",
        ),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        ("<![odd]><p>kept", "kept"),
        ("<nav>menu</nav><div class='ad'>advert</div><article></article>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "spaces",
        "stray",
        "names",
        "plain",
        "section mark",
        "no article",
        "deep",
    ],
)
def test_blocks_are_cleaned_and_joined(page, text):
    assert main_text(page) == text


def test_links_reduce_composite_density():
    no_links, half_links, all_links = (
        composite_density(200, n, 4, n // 50, 0.2) for n in (0, 100, 200)
    )
    assert no_links == pytest.approx(50 * math.log(800, math.log(40 + math.e)))
    assert no_links > half_links > all_links == 0


HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <td> <a href> </a> <h1> <!-- <![ < x &".split()
)


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None)
def test_malformed_html_yields_normalized_whitespace(fragments):
    assert not re.search(r"^\s|\s$|  |\n\n\n", main_text(" ".join(fragments)))


def test_returns_one_row_per_input_row(spark):
    long_page = "<article>" + "<p>é🙂</p>" * 30_000
    rows = [(1, None, None), (1, None, None), (None, "u", ""), (2, "u", long_page)]
    long_text = "\n\n".join(["é🙂"] * 30_000)
    expected = [(*row[:2], "", 0) for row in rows[:3]] + [(2, "u", long_text, 119_998)]
    assert_rows(extract_main_text(table(spark, "pages", rows)), expected)


def test_page_texts_extracts_article_from_each_sample_page(spark, medium_dir):
    def build_expected_row(row):
        markup = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1)>", markup)
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, lines))
        return row["page_id"], row["url"], text, len(text)

    expected = map(build_expected_row, read_rows(medium_dir, "pages"))
    assert_rows(queries.page_texts(spark, medium_dir), expected)
