"""Tests for HTML main-text extraction. All pages, including reader comments, are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_TEXT,
    extra_columns_preserved,
    make_docs_df,
    with_extra_columns,
)
from tripflow.llm.extraction import extract_main_text, extract_page_text

FIRST_PARAGRAPH = "The ferry left at dawn, and the bicycles went with it. Nobody counted them; nobody had to."
SECOND_PARAGRAPH = "By noon, the racks were empty again. Riders waited, grumbled, and finally walked up the hill."
ARTICLE_HTML = f"<h1>Ferry day</h1><p>{FIRST_PARAGRAPH}</p><h2>Later</h2><p>Yes.</p><ul><li>bell<li>lamp</ul><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Ferry day {FIRST_PARAGRAPH} Later Yes. bell lamp {SECOND_PARAGRAPH}"
MENU_HTML = "<ul>" + "<li><a href='/x'>Some other page, really.</a></li>" * 30 + "</ul>"
COMMENT_HTML = "<p>I disagree, strongly, and I will say so at length. Again, and again, and again!</p>"
TAG_SOUP_TOKENS = "<p> </p> <li> <td> <tr> <h1> </h1> <b> </b> <svg> <div> </div> <nav> < > <!-- x. &".split()

LAYOUTS = {
    "tags": f"<header><h1>Site</h1>{COMMENT_HTML}</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside>{COMMENT_HTML * 9}</aside><footer>{COMMENT_HTML}</footer>",
    "classes": f"<div class='has-sidebar'><div id=cookieBar>{COMMENT_HTML}</div><div class=post>{ARTICLE_HTML}</div>"
    f"<div class='comment-list'><article>{COMMENT_HTML * 20}</article></div></div>",
    "no marks": f"<div><div class=k>{MENU_HTML}</div><div class=x>{ARTICLE_HTML}</div><div class=y><h3>More</h3><p>Teaser</p></div>"
    "<div class=z>Copyright of this site, 2026.</div></div>",
    "table": f"<table><tr><td class=l>{MENU_HTML}<td class=m>{ARTICLE_HTML}<td class=r><p>Weather: fine</table>",
    "form around all": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div><button>Send</button></form>",
    "furniture inside": f"<main><article>{ARTICLE_HTML}<div class=ad-slot>{COMMENT_HTML}</div><ol><li><a href=/>Next story</a></ol>"
    f"<form>{COMMENT_HTML}</form><p hidden>Hidden.</p><section id=comments>{COMMENT_HTML * 9}</section></article></main>",
    "marks amid names": f"<div class=post>{ARTICLE_HTML}</div><div class=user-comments-list>{COMMENT_HTML * 9}</div>"
    f"<div class=leftSidebarBox>{COMMENT_HTML * 3}</div>",
    "hidden": f"<article>{ARTICLE_HTML}<div aria-hidden=true>{COMMENT_HTML}</div><div style='DISPLAY : NONE'>{COMMENT_HTML}</div>"
    f"<div style='visibility:hidden'>{COMMENT_HTML}</div></article>",
    "roles": f"<article>{ARTICLE_HTML}<div role=dialog>{COMMENT_HTML * 3}</div><div role=alert>{COMMENT_HTML * 3}</div></article>",
    "comments as articles": f"<article>{ARTICLE_HTML}<section>{f'<article>{COMMENT_HTML}</article>' * 9}</section></article>",
    "comments as microdata": f"<main><div class=x>{ARTICLE_HTML}</div>{f'<div itemprop=comment>{COMMENT_HTML}</div>' * 9}</main>",
    "wrapper beside long comments": f"<div class=content-sidebar>{ARTICLE_HTML}</div><div id=comments>{COMMENT_HTML * 20}</div>",
    "unclosed header": f"<header><a href=/>Site</a><article>{ARTICLE_HTML}</article><footer>{COMMENT_HTML}</footer>",
    "anchors": f"<article><section id=how-to-share-a-ferry>{ARTICLE_HTML.replace('<h2>', '<h2 id=social-life>')}</article>",
    "nested body": "<article><header><h1>Ferry day</h1></header><div class=body>"
    + ARTICLE_HTML.removeprefix("<h1>Ferry day</h1>"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<!DOCTYPE html><head><title>Tab</title><style>p{}</style><script>a='</p><p>x'</script></head>"
    assert (
        extract_page_text(f"<html>{head}<body><!-- <p>note</p> -->{LAYOUTS[layout]}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<article class='post comments-open'>{}</article>",
        "<header><h1>Site</h1></header><div class=content-sidebar><article>{}</article><aside>Links.</aside></div>",
        "<article class=page><article class=post>{}</article></article>",
        "<div class=page-with-sidebar>{}</div>",
        f"<div class=post>{{}}</div><div id=comments><article>{COMMENT_HTML * 20}</article></div>",
        f"<div class=post>{{}}</div><aside><article>{COMMENT_HTML * 20}</article></aside>",
        f"<div class=post>{{}}</div><div class=sidebar><article>{COMMENT_HTML * 5}</article></div>",
    ],
    ids=range(7),
)
def test_extracts_article_without_h1(layout):
    assert (
        extract_page_text(layout.format(ARTICLE_HTML.replace("h1>", "h2>")))
        == ARTICLE_TEXT
    )


def test_smoothing_keeps_lead_paragraph_before_long_body():
    page = f"<div class=a><p>{FIRST_PARAGRAPH}</div><div class=b>{f'<p>{SECOND_PARAGRAPH}' * 8}</div>"
    assert extract_page_text(f"<article>{page}</article>", separator="\n").split(
        "\n"
    ) == [FIRST_PARAGRAPH, *[SECOND_PARAGRAPH] * 8]
    assert extract_page_text(page) == " ".join([SECOND_PARAGRAPH] * 8)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;&#xE9; &lt;p&gt; 1 < 2",
            "a &amp; b éé <p> 1 < 2",
        ),
        (
            "<P>un<B>bro</B>ken<br>line<p><i>open\n\t one<p title='a>b'>two</div></p>",
            "unbroken line open one two",
        ),
        (
            "<p>See <a href=/x>this page</a>, which explains it all.",
            "See this page, which explains it all.",
        ),
        (
            "<article><p>A.</p></article><div class=ad>A far longer advert, with commas.</div>",
            "A.",
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (f"<nav>{MENU_HTML}</nav><footer>{COMMENT_HTML}</footer>", ""),
        ("plain text", "plain text"),
        ("<p>cut <a href='", "cut"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(9),
)
def test_converts_markup_to_text(source, text):
    assert extract_page_text(source) == text


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TAG_SOUP_TOKENS)))
def test_handles_malformed_html(tokens):
    text = extract_page_text("".join(tokens))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "unit", ["<div>x.", "<b>x</i>", "<a href='", "<!--", "<p><h1><li>x"]
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 20_000)
    assert time.process_time() - start_time < 15


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (None, f"<p>{LONG_TEXT}"),
    ]
    pages = with_extra_columns(
        make_docs_df(spark, rows).withColumnRenamed("text", "html"), "text"
    )
    extracted = extract_main_text(pages).collect()
    assert [row.text for row in extracted] == [
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        LONG_TEXT,
    ] and extra_columns_preserved(extracted)
    assert extract_main_text(pages.limit(0)).collect() == []
