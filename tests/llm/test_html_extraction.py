"""Tests for main text extraction, using known articles and a brute-force maximum subarray."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm import html_extraction, queries
from daytally.llm.html_extraction import (
    FeatureWeights,
    find_max_subarray,
    extract_main_text,
)
from tests.llm.support import collect_dicts, read_corpus_rows, with_clashing_columns
from tests.support.frames import make_df, count_rows

FIRST_PARAGRAPH = (
    "The river rose through the night and by morning the lower fields were under water."
)
SECOND_PARAGRAPH = "Farmers moved their herds to the ridge, where the old barn still keeps out the rain."
ARTICLE = f"""<h1>High   water &amp; mud</h1><p>{FIRST_PARAGRAPH}</p>
<div class="inline-ad"><a href="/x">Buy boots today</a></div>
<p><a href="/farm">Farmers</a>{SECOND_PARAGRAPH.removeprefix("Farmers")}
<ul><li>Sand<b>bags</b><li>Pumps</ul>"""
EXPECTED = f"High water & mud\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}\nSandbags\nPumps"
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
PAGE = f"""<!DOCTYPE html><html><head><title>Not this</title><style>p>a{{}}</style></head>
<body class="has-sidebar"><script>if (a < b) write("</p><p>code")</script>
<header><h2>The Valley Post</h2></header><div><ul>{LINKS}</ul></div><!-- <p>old text</p> -->
<div id="cookieNotice"><p>{FIRST_PARAGRAPH} We use cookies.</p></div>
<CONTENT title="a > b">{ARTICLE}</CONTENT>
<section class="comments"><article><p>{SECOND_PARAGRAPH * 9}</p></article></section>
<aside><p>{FIRST_PARAGRAPH * 9}</p></aside><form><p>Tell us more</p><textarea><p>x</textarea></form>
<div><div>All rights</div></div><footer>{SECOND_PARAGRAPH}</footer>"""


@pytest.mark.parametrize("element", ["article", "div"])
def test_extracts_only_article_with_or_without_semantic_tag(element):
    assert (
        extract_main_text(PAGE.replace("CONTENT", element), FeatureWeights())
        == EXPECTED
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("no markup, and 1 < 2", "no markup, and 1 < 2"),
        (
            "<P>caf&eacute; &#x1F355;&#65;<BR>two\n\tlines",
            "café \U0001f355A\ntwo lines",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<nav>unclosed<article>the text</article>", "the text"),
        ("<form><main>inside a form</main></form>", "inside a form"),
        ("<p class=ad>an advert<p>the text</div></b>", "the text"),
        ("<p>the text<div class=ad><p>an advert</p></div>", "the text"),
        ("<p hidden>not shown</p><p>the text<script>never closed", "the text"),
        ("<p>the text<a href='never closed", "the text"),
    ],
)
def test_handles_malformed_html(page, text):
    assert extract_main_text(page, FeatureWeights()) == text


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-9, 9), max_size=20))
def test_max_subarray_matches_brute_force(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_max_subarray(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


def test_fitted_weights_generalize_to_unlabelled_pages(spark):
    lines = "<div>Short line.</div>" * 5
    labelled_pages = [
        (n, f"<article>{lines}</article><center>Visit us</center>") for n in range(40)
    ]
    weights = html_extraction.fit(
        make_df(spark, "page_id long, html string", labelled_pages), 30
    )
    page = f"{lines}<center>Us</center>"
    assert weights.observed["<div>"] == (300, 300)
    assert weights.of("word") > 0 > weights.of("<div>") > weights.of("<center>")
    assert extract_main_text(page, FeatureWeights()) == "Short line."
    assert extract_main_text(page, weights) == "\n".join(["Short line."] * 5)


def test_learns_template_with_opaque_class_names(spark):
    comments = f'<div class="k2"><p>{SECOND_PARAGRAPH * 5}</p></div>'
    labelled_pages = [
        (n, f"<article><p>{FIRST_PARAGRAPH}</p></article>{comments}") for n in range(20)
    ]
    weights = html_extraction.fit(
        make_df(spark, "page_id long, html string", labelled_pages)
    )
    assert (
        extract_main_text(
            f'<div class="k1"><p>{FIRST_PARAGRAPH}</p></div>{comments}', weights
        )
        == FIRST_PARAGRAPH
    )


def test_handles_edge_case_rows(spark):
    long_page = "<div>" * 5_000 + "<p>many more words</p>" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<main>b"),
        (3, "<main>b"),
        (4, long_page),
    ]
    pages = make_df(
        spark, "page_id long, html string, text long", [(*row, 0) for row in rows]
    )
    pages = with_clashing_columns(pages)
    expected_texts = ["", "", "a", "b", "b", "\n".join(["many more words"] * 30_000)]
    extracted = html_extraction.with_main_text(pages, html_extraction.fit(pages))
    assert extracted.columns == pages.columns
    assert count_rows(extracted, "page_id", "text") == Counter(
        zip((row[0] for row in rows), expected_texts)
    )
    assert html_extraction.with_main_text(
        pages.limit(0), html_extraction.fit(pages.limit(0))
    ).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_corpus_rows(sample_dir, "pages")
    }
    actual = collect_dicts(queries.main_texts(spark, sample_dir))
    assert {row["page_id"]: row["text"] for row in actual} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in actual)
