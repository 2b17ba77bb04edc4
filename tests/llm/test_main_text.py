"""Test article extraction across page layouts. All pages, notices and reader comments are synthetic."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sirenway.llm import queries
from sirenway.llm.kernels.articles import main_texts
from sirenway.llm.main_text import extract_main_text
from tests.llm.corpus import generate_text, read_sample_rows, with_clashing_columns
from tests.support.plans import get_physical_plan

A, B, C = (
    f"{generate_text(seed, 12)}, {generate_text(seed * 2, 14)}, and so on."
    for seed in "abc"
)
ARTICLE_HTML = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
FILLER_HTML = f"<p>{', '.join([generate_text('chatter', 9)] * 12)}</p>" * 4
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/more'>Another story, with commas, that you might like to read</a></li>"
    * 9
    + "</ul>"
)

TAG_SOUP_FRAGMENTS = [
    " ",
    *"< > </ <! <!-- <? & &# p div li td a h1 br article nav class=ad href , x".split(),
]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside>{FILLER_HTML}</aside><footer>{FILLER_HTML}</footer>",
    "named": f"<div id='cookieNotice'>{FILLER_HTML}</div><div class='page has-sidebar'><div class='post'>{ARTICLE_HTML}</div>"
    f"<div class='left_sidebar'>{FILLER_HTML}</div></div>",
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div><p>All rights reserved.</p></div>",
    "comments": f"<article>{ARTICLE_HTML}<section id='comments'><article>{FILLER_HTML}</article></section></article>",
    "unnamed comments": f"<div id='main'><div>{ARTICLE_HTML}</div><div>"
    + "<div><b>A reader</b><p>Well, yes, I think so too, and I said so before.</p></div>"
    * 5
    + "</div></div>",
    "interrupted": f"<article><p>{A}</p><div class='ad-slot'>Buy now</div><p>{B}</p>{LINKS_HTML}<form>Sign up</form>"
    f"<script>x = '<p>no</p>'</script><p style='display: none'>hidden</p><p>{C}</p></article>",
    "siblings": f"<div class='part'><p>{A}</p><p>{B}</p></div><div>{LINKS_HTML}</div><div class='part'><p>{C}</p></div>",
    "lead": f"<div><p>{A}</p><div class='story-text'><p>{B}</p><p>{C}</p></div><div>Top</div></div>",
    "sections": f"<article><section><p>{A}</p></section><section><div><p>{B}</p><p>{C}</p></div></section></article>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{A}<br><br>{B}<br>\n<br>{C}<tr><td>Imprint</table>",
    "form around all": f"<form><nav>{LINKS_HTML}</nav><main>{ARTICLE_HTML}</main></form>",
    "unclosed": f"<body class='sidebar-left'></span></div><div><p><b>{A}<p>{B}<![if x]><p>{C}",
}


def article(page):
    return main_texts(pa.array([page]))[0].as_py()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert article(LAYOUTS[layout]) == f"{A}\n\n{B}\n\n{C}"


def test_extracts_and_normalizes_all_article_blocks_in_order():
    page = (
        "<title>Tab</title><article><header><h1> Rain &amp;\n snow </h1></header>"
        f"<p>{A}</p><h2>More</h2><ul><li>one<li>t<i>w</i>o</ul><blockquote>&lt;b&gt; &#233;&#x20AC;</blockquote>"
        "loose<p>See <a href='/x'>the full report</a>.<br>Ends.</p><p> </p><!-- note --></article>"
    )
    expected = [
        "Rain & snow",
        A,
        "More",
        "one",
        "two",
        "<b> é€",
        "loose",
        "See the full report. Ends.",
    ]
    assert article(page).split("\n\n") == expected


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS)))
def test_malformed_html_yields_normalized_text(fragments):
    text = article("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_sample_page_text_matches_article_element(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = queries.page_texts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result) and sorted(
        result.collect()
    ) == sorted(expected)


def test_handles_edge_cases(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav><footer>{A}</footer>", ""),
        ("bare 😀", "bare 😀"),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", "\N{REPLACEMENT CHARACTER}A"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p>{A}</p>" * 10_000, "\n\n".join([A] * 10_000)),
        ("<article>first</article><article>other</article>", "first"),
    ]
    rows = [(None, None, page) for page, _ in cases] * 2
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    assert (
        extract_main_text(pages).collect()
        == [(None, None, text, len(text)) for _, text in cases] * 2
    )
    assert extract_main_text(pages.limit(0)).collect() == []
