"""Tests for main text extraction. All HTML pages are synthetic."""

import html
import itertools
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerloom.llm import jobs
from offerloom.llm.inputs import read_corpus_table
from offerloom.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    extract_page_text,
    train_block_classifier,
)
from offerloom.llm.min_cut import find_source_side
from tests.helpers import collect_rows
from tests.llm.helpers import assert_extra_columns_preserved

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower town could be reached only by boat."
SECOND_PARAGRAPH = "Engineers said that the old wall had held, but that the pumps behind it were never meant for so much water."
COMMENT_TEXT = (
    "I have lived there for thirty years and I must say that I have never read such nonsense, honestly. "
    * 3
)
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "About us")
)
PARAGRAPHS = f"<p>{FIRST_PARAGRAPH}</p><p>It was cold.</p><p>{SECOND_PARAGRAPH}</p>"
BODY = f"<h1>Flood</h1>{PARAGRAPHS}"
ARTICLE = f"Flood\n\n{FIRST_PARAGRAPH}\n\nIt was cold.\n\n{SECOND_PARAGRAPH}"

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav><ul>{MENU}</ul></nav></header><main><article>{BODY}</article>
        <section id="comments"><article><p>{COMMENT_TEXT}</article></section></main><aside><p>{COMMENT_TEXT}</aside>
        <footer>All rights reserved.</footer>""",
    "class names": f"""<div class="cookie-notice"><p>We use cookies to give you the best experience.</div>
        <div class="page has-sidebar"><div class="post-content">{BODY}
        <div class="shareBar">Tell your friends.</div></div>
        <div class="sidebar"><p>{COMMENT_TEXT}</p></div></div><div class="comment-list"><p>{COMMENT_TEXT}</p></div>""",
    "no names": f"""<div><ul>{MENU}</ul></div><div>We use cookies.</div><div><div>{BODY}</div>
        <div><p><a href=/a>Read the story of the great storm</a></p><p>Sign up today!</p></div></div>
        <div>© The Daily</div>""",
    "tables": f"<table><tr><td><ul>{MENU}</ul><td>{BODY}<tr><td colspan=2>© The Daily</table>",
    "paragraphs as divs": f"""<div><ul>{MENU}</ul></div><h1>Flood</h1>
        <div><div>{FIRST_PARAGRAPH}</div><div>It was cold.</div><div>{SECOND_PARAGRAPH}</div></div>""",
    "wrapped in a form": f"<form><nav><ul>{MENU}</ul></nav><div>{BODY}</div><footer>Contact</footer></form>",
    "clutter inside": f"""<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy boots now.</div>
        <p>It was <script>w("<p>x")</script><span hidden>not </span>cold.<form><label>Your mail</label><input></form>
        <!-- <p>draft --><p>{SECOND_PARAGRAPH}<button>Like</button><ul>{MENU}</ul><footer>Filed under weather.</footer></article>""",
    "meaningless names": f"""<div class=a1><ul>{MENU}</ul></div><div id=content><div class=b2>{BODY}</div>
        <div class=c3>{f"<div class=d4><a href=/u>Ann</a><p>{COMMENT_TEXT}</p></div>" * 3}</div></div>""",
    "sections": f"""<div>{COMMENT_TEXT[:60]}</div><div><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</section>
        <section><p>It was cold.<p>{SECOND_PARAGRAPH}</section></div><div><p>© The Daily</div>""",
    "line breaks": f"""<table><tr><td><ul>{MENU}</ul><td><b>Flood</b><br><br>{FIRST_PARAGRAPH}<br> <br>It was cold.<br><br>{SECOND_PARAGRAPH}
        <td>Our offices are open from nine to five.</table>""",
    "nested body": f"""<main><div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}<p>It was cold.<p>{SECOND_PARAGRAPH}</div></div>
        <div><p>{COMMENT_TEXT[:100]}</div></main>""",
    "site name": f"""<h1>The Daily</h1><ul>{MENU}</ul>
        <div><h2 class=header>Flood</h2><p>{FIRST_PARAGRAPH}<p>It was cold.<p>{SECOND_PARAGRAPH}</div>""",
    "flat": f"<div><a href=/>Home</a> | <a href=/w>World</a></div>{BODY}<div>© 2026</div>",
    "unclosed menu": f"<nav><ul>{MENU}</ul><article>{BODY}</article><footer>Contact",
    "teasers": f"<article>{BODY}</article><div><article><h3><a href=/b>Storm</a></h3><p>{COMMENT_TEXT}</article></div>",
    "state in a class": f"<article class='post comments-open'>{BODY}</article><div id=comments><p>{COMMENT_TEXT * 2}</div>",
    "wrapper named for its sidebar": f"""<div class=layout-sidebar-right><article>{BODY}</article></div>
        <section class=comments>{f"<article><p>{COMMENT_TEXT}</article>" * 2}</section>""",
    "captioned comments inside": f"""<article>{BODY}
        <section><h2>3 Comments</h2>{f"<div><b>Ann</b><p>{COMMENT_TEXT}</div>" * 3}</section></article>""",
    "captioned comments beside": f"""<div><h2>Flood</h2>{PARAGRAPHS}</div>
        <div><h3>Reader comments</h3>{f"<p>{COMMENT_TEXT}" * 3}</div>""",
    "captioned links": f"<article>{BODY}<div><h3>Related articles</h3><ul>{MENU}</ul></div></article>",
    "captioned advert": f"<article><h1>Flood</h1><div><span>Advertisement</span></div>{PARAGRAPHS}</article>",
    "declared roles": f"""<main><a class=sr-only href=#c>Skip to content</a>{BODY}<p class=hidden>Thanks for voting.
        <section aria-label=Comments><p>{COMMENT_TEXT}</section><div aria-hidden=true><p>{COMMENT_TEXT}</div>
        <div itemtype="https://schema.org/Comment"><p>{COMMENT_TEXT}</div></main>""",
    "names without hyphens": f"""<div id=mainmenu><p>Welcome.</div><div>{BODY}<div class=usercomments><p>{COMMENT_TEXT}</div>
        <div class=sharebuttons>Tell your friends.</div></div><div id=rightsidebar><p>{COMMENT_TEXT}</div>""",
    "second header": f"""<header><a href=/>The Daily</a></header>
        <div><header><h1>Flood</h1></header><div class=entry-content>{PARAGRAPHS}</div></div>""",
    "body split by an advert": f"""<div><h1>Flood</h1><div class=story-text><p>{FIRST_PARAGRAPH}</div><div class=ad>Buy boots.</div>
        <div class=story-text><p>It was cold.<p>{SECOND_PARAGRAPH}</div></div>""",
    "id made from the headline": f"<article><h1 id=social-flood>Flood</h1>{PARAGRAPHS}</article>",
    "post in a widget": f"""<div class="widget Blog"><div class=post><h3>Flood</h3>
        <div class=post-body>{PARAGRAPHS}</div></div></div><div class="widget Profile"><p>About me and my dog.</div>""",
    "built of widgets": f"<main><div class=widget><h1>Flood</h1></div><div class=widget>{PARAGRAPHS}</div></main>",
    "widget inside": f"<article>{BODY}<div class=widget><p>{COMMENT_TEXT}</div></article>",
    "lead above the body": f"""<div><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>
        <div class=article-body><p>It was cold.<p>{SECOND_PARAGRAPH}</div></div>""",
    "quotation, list and table": f"""<nav>{MENU}</nav><div><h1>Flood</h1><blockquote><p>{FIRST_PARAGRAPH}</blockquote>
        <ul><li>It was cold.</ul><table><tr><td>{SECOND_PARAGRAPH}</table></div>""",
    "nested articles": f"<article>{BODY}<section>{f'<article><p>{COMMENT_TEXT}</article>' * 2}</section></article>",
    "table of contents": f"<main><h1>Flood</h1><div id=toc><h2>Contents</h2><ul>{MENU}</ul></div>{PARAGRAPHS}</main>",
    "comments under a heading": f"<main>{BODY}<h2>Comments</h2>{f'<div><p>{COMMENT_TEXT}</div>' * 2}</main>",
    "floating notice": f"<div style='position: fixed'><p>{COMMENT_TEXT * 2}</div><div><h2>Flood</h2>{PARAGRAPHS}</div>",
    "teaser in the footer": f"""<div class=content-sidebar-wrap>{BODY}</div>
        <footer><article><p>Storm.</article></footer>""",
    "custom tags": f"""<site-header><p>The Daily, since 1900.</p></site-header>
        <app-root>{BODY}<app-comments><p>{COMMENT_TEXT}</p></app-comments><amp-ad>Buy boots.</amp-ad></app-root>""",
    "data attributes": f"""<main>{BODY}<div data-testid=comment-list><p>{COMMENT_TEXT}</div>
        <div data-ad-slot=3>Buy boots today.</div></main>""",
    "end tags alone": f"<article><h1>Flood</h1>{FIRST_PARAGRAPH}</p>It was cold.</p>{SECOND_PARAGRAPH}</article>",
}


@pytest.fixture(scope="module", params=["prior", "trained"])
def weights(request, spark, sample):
    if request.param == "prior":
        return np.array(list(PRIOR_WEIGHTS.values()))
    return train_block_classifier(read_corpus_table(spark, sample.folder, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    page = f"<!DOCTYPE html><html><head><title>The Daily</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_page_text(page.encode(), weights) == ARTICLE


@pytest.mark.parametrize(
    "page",
    [
        f"<article><h1>Comments</h1>{PARAGRAPHS}</article>",
        f"<div><p>Advertisement</p>{PARAGRAPHS}</div>",
        f"<p>Welcome.</p><div><a href=#below>3 comments</a>{PARAGRAPHS}</div>",
        f"<p>Welcome.</p><h1>Flood</h1><div><span>3 comments</span>{PARAGRAPHS}</div>",
        f"<article><p>{FIRST_PARAGRAPH}<section><h2>Comments from the mayor</h2><p>{SECOND_PARAGRAPH}</section></article>",
        f"<article><p>{FIRST_PARAGRAPH}<div class='commentary shareholders'><p>{SECOND_PARAGRAPH}</div></article>",
        f"<article><h1>Flood</h1><article><p>{FIRST_PARAGRAPH}</article><article><p>{SECOND_PARAGRAPH}</article></article>",
        f"<article><p>{FIRST_PARAGRAPH}<h2>Related stories</h2><ul>{MENU}</ul><h2>The wall</h2><p>{SECOND_PARAGRAPH}</article>",
        f"<article><p>{FIRST_PARAGRAPH}<h3>Related stories</h3><ul>{MENU}</ul><p>{SECOND_PARAGRAPH}</article>",
        f"<app-sidebar-layout>{BODY}</app-sidebar-layout>",
    ],
    ids=[
        "headline",
        "advert",
        "link",
        "counter",
        "heading",
        "class",
        "live report",
        "next section",
        "inset",
        "app",
    ],
)
def test_keeps_paragraphs_when_markup_resembles_boilerplate(weights, page):
    assert {FIRST_PARAGRAPH, SECOND_PARAGRAPH} <= set(
        extract_page_text(page.encode(), weights).split("\n\n")
    )


def test_decodes_entities_and_normalizes_whitespace(weights):
    page = "<article><P>Fish &amp;\n\tchips&nbsp;&#8364;5, <b>h</b>ot<br>and "
    page += "<a href='?a>b'>good</a>: 1 &lt; 2 < 3</p><p>cut <i"
    assert (
        extract_page_text(page.encode(), weights)
        == "Fish & chips €5, hot and good: 1 < 2 < 3\n\ncut"
    )


def test_keeps_link_heavy_block_only_between_content_blocks(weights):
    link = "<p><a href=/report>The full report of the water board.</a> (PDF)</p>"
    assert "report" in extract_page_text(
        f"<article><p>{FIRST_PARAGRAPH}</p>{link}<p>{SECOND_PARAGRAPH}</p></article>".encode(),
        weights,
    )
    assert "report" not in extract_page_text(
        f"<article><p>{FIRST_PARAGRAPH}</p><div><div>{link}</div></div></article>".encode(),
        weights,
    )


def test_parses_pathological_html_in_linear_time(weights):
    start_time = time.process_time()
    for fragment in (
        "<div>x",
        "<p><b>x y.",
        "<a ",
        "<!--",
        "</x>",
        "<script ",
        "<li><a href=x>y",
        "&#" + "9" * 50,
        '<a b="',
    ):
        extract_page_text((fragment * 20_000).encode(), weights)
    assert (
        extract_page_text(
            f"<p>{FIRST_PARAGRAPH} &#{'9' * 5000};".encode() + b"\xff", weights
        )
        == f"{FIRST_PARAGRAPH} ��"
    )
    assert time.process_time() - start_time < 15


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_matches_brute_force(scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if label != (score > 0)
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        ), sum(labels)

    assert compute_cost(find_source_side(scores, edges)) == min(
        map(compute_cost, itertools.product([False, True], repeat=7))
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    def get_expected_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    actual = {
        row["page_id"]: (row["text"], row["n_chars"])
        for row in collect_rows(jobs.page_articles(spark, sample.folder))
    }
    assert actual == {
        row["page_id"]: (text := get_expected_text(row["html"]), len(text))
        for row in sample.rows("pages")
    }


def test_handles_null_empty_and_duplicate_pages(table):
    schema = "page_id bigint, html string"
    pages_df = table(
        [
            (1, None),
            (2, ""),
            (None, f"<nav>{MENU}</nav>"),
            (4, BODY),
            (4, BODY),
            (5, "Only text"),
        ],
        schema,
    )
    rows = collect_rows(extract_main_text(pages_df, train_block_classifier(pages_df)))
    assert sorted(row["text"] for row in rows) == [
        "",
        "",
        "",
        ARTICLE,
        ARTICLE,
        "Only text",
    ]
    assert_extra_columns_preserved(rows)
    assert extract_main_text(
        table([], schema), train_block_classifier(table([], schema))
    ).isEmpty()
