"""Test main text extraction on synthetic pages with various layouts and on the sample data."""

import html
import re
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import queries
from airshed.llm.html_extraction import (
    FeatureWeights,
    find_best_region,
    extract_main_text,
    learn_weights,
    main_texts,
)
from tests.llm.support import collect_by_id, prose, add_conflicting_columns
from tests.support import create_df, collect_sorted_rows

PAGE_SCHEMA = "page_id long, html string"
TITLE, FIRST, SECOND, OTHER = (
    " ".join(prose(seed, size).split()) for seed, size in enumerate([5, 90, 70, 12])
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"{TITLE}\n{FIRST}\n{SECOND}\nEnd."
LINKS_HTML = "<ul>" + "<li><a href='/x'>Another story here</a>" * 6 + "</ul>"
COMMENTS_HTML = (
    f"<div><div><a href=/u>someone</a></div><div><p>{OTHER}</p></div></div>" * 3
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section><p>{FIRST}</p></section></main><aside>{SECOND}</aside><footer>{OTHER}</footer>",
    "named": f"<div id=cookieNotice>{OTHER}</div><div class='site-header'>{OTHER}</div><div class='post has-sidebar'>"
    f"{ARTICLE_HTML}</div><div class=comments><p>{FIRST}<p>{SECOND}<p>{FIRST}</div><div class='left sidebar'>{OTHER}</div>",
    "nameless": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div><div>{COMMENTS_HTML}</div><div>© 2026</div>",
    "longer remarks": f"<div class=q>{OTHER}</div><div class=x1>{ARTICLE_HTML}</div><div class=x2><h3>Four remarks</h3>"
    f"{f'<div class=x3><b>someone</b><p>{SECOND} {FIRST}</p></div>' * 4}</div><div class=x4><p>{SECOND}</p></div>",
    "title outside": f"{LINKS_HTML}<div><h1>{TITLE}</h1><div class=text><p>{FIRST}</div><div class=ad>{OTHER}</div>"
    f"<div class=text><p>{SECOND}<p>End.</div></div><div>{OTHER}</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>{LINKS_HTML}</table>",
    "insets": f"<article><header><h1>{TITLE}</h1><p>By someone</p></header><div class=ad>{FIRST}</div><p>{FIRST}</p>"
    f"<form><label>{OTHER}</label><input></form><p hidden>{OTHER}<p>{SECOND}<aside>{LINKS_HTML}</aside><p>End."
    f"<article>{OTHER}</article></article>",
    "wrapped in a form": f"<form><nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></form>",
    "misnamed article": f"<main><article class='post comments-open'>{ARTICLE_HTML}</article></main><aside>{FIRST * 3}</aside>",
    "misnamed wrapper": f"<div class=content-sidebar-wrap><article>{ARTICLE_HTML.replace('h1', 'h2')}</article>"
    f"<div class=sidebar>{FIRST}</div><div class=comments><article><h2>someone</h2>{SECOND}</article></div></div>",
    "teasers": f"<article><p>{OTHER}</p></article><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div>",
    "sections": f"<nav>{LINKS_HTML}</nav><main><h1>{TITLE}</h1><section><p>{FIRST}</p></section>"
    f"<section><p>{SECOND}</p><p>End.</p></section></main><div>{OTHER}</div>",
}


def extract_page_text(page: str, weights: FeatureWeights = FeatureWeights()) -> str:
    return main_texts(weights, pa.array([page]))[0].as_py()


def create_pages_df(spark, *pages):
    return create_df(
        spark,
        ({"page_id": i, "html": page} for i, page in enumerate(pages)),
        PAGE_SCHEMA,
    )


@pytest.fixture(scope="module")
def learnt(spark, sample_dir) -> FeatureWeights:
    return learn_weights(queries.read_table(spark, sample_dir, "pages"))


@settings(database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_region_is_maximum_subarray(scores):
    sums = (
        sum(scores[start:stop])
        for start, stop in combinations(range(len(scores) + 1), 2)
    )
    assert sum(scores[find_best_region(scores)]) == max([0, *sums])


def test_best_region_returns_first_on_tie():
    assert find_best_region([2, -5, 2]) == slice(0, 1)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(layout, learnt):
    assert (
        extract_page_text(LAYOUTS[layout])
        == extract_page_text(LAYOUTS[layout], learnt)
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;lt; b&#33;&#x1F600; &lt;i&gt;  c\n\td</p>", "a &lt; b!😀 <i> c d"),
        (
            "<P>un<B>broken</B> <a href='a>b'>link</a>, 1 < 2<br>next",
            "unbroken link, 1 < 2\nnext",
        ),
        (
            "<p>one<script>x = '</p>no'</SCRIPT> <!-- <p>no --><style>no</style>two",
            "one two",
        ),
        (
            "<ul><li>one<li><a href=x>two</a></ul><table><tr><td>a<td>b</table>",
            "one\ntwo\na\nb",
        ),
        ("<p>stray</div></b> ends<!-- never closed", "stray\nends"),
    ],
)
def test_converts_markup_to_plain_text_blocks(markup, text):
    assert extract_page_text(f"<title>no</title><article>{markup}") == text


@pytest.mark.parametrize(
    "unit",
    [
        "<",
        "<a ",
        "<a b='",
        "<div>",
        "<p><b>",
        "</b>",
        "<!--",
        "<script ",
        "&#",
        "<li><i>",
    ],
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert (
        extract_page_text(f"<article><p>{FIRST}</p></article><footer>{unit * 50_000}")
        == FIRST
    )


def test_parses_list_items_in_deeply_nested_inline_tags_in_linear_time():
    assert (
        extract_page_text(
            f"<article>{FIRST}</article><footer><li><div>{'<b>' * 50_000}{'<li>' * 50_000}"
        )
        == FIRST
    )


def test_decodes_character_references_of_any_length():
    assert (
        extract_page_text(f"<article>&#{'1' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};")
        == "\ufffd A \ufffd"
    )


@pytest.mark.parametrize("own", ["<h1>Brief</h1>", "<article>Brief</article>"])
def test_long_article_in_boilerplate_does_not_replace_short_main_content(own):
    related_article = f"<article><h2>{TITLE}</h2><p>{FIRST}</p></article>"
    assert (
        extract_page_text(f"{own}<div class=related>{related_article}</div>") == "Brief"
    )
    assert extract_page_text(f"<aside>{related_article}</aside>") == ""


def test_training_updates_weights_but_keeps_words_positive_and_tags_negative(
    spark, learnt
):
    assert all(
        (learnt.score(feature) < 0) == feature[1].startswith("<")
        for feature in learnt.counts
    )
    assert learnt.score(("article", "<p>")) > FeatureWeights().score(("article", "<p>"))
    sampled_weights = learn_weights(
        create_pages_df(spark, *["<article>one two</article>"] * 9), max_pages=4
    )
    assert sampled_weights.counts["article", "word"] == (8, 8)


def test_handles_edge_case_long_and_duplicate_pages(spark):
    long_text = " ".join(prose(1, 300_000).split())
    pages = add_conflicting_columns(
        create_pages_df(
            spark,
            None,
            "",
            f"<nav>{LINKS_HTML}</nav><footer>{OTHER}",
            "just text",
            f"<p>{long_text}",
        ),
        "text",
    )
    extracted = extract_main_text(pages.union(pages), learn_weights(pages))
    assert collect_sorted_rows(extracted, "page_id", "text") == sorted(
        [*enumerate(["", "", "", "just text", long_text])] * 2
    )
    assert (
        extract_main_text(pages.limit(0), learn_weights(pages.limit(0))).collect() == []
    )


def test_extracts_exact_article_text_from_sample_data(spark, sample_dir):
    extracted = collect_by_id(queries.page_texts(spark, sample_dir), "page_id")
    for page in queries.read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1].replace(
                "<b>", ""
            ),
        )
        expected = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert tuple(extracted[page.page_id]) == (
            page.page_id,
            page.url,
            expected,
            len(expected),
        )
