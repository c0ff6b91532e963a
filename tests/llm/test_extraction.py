"""Tests for main text extraction. All pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sheafmill.llm.extraction import (
    TokenWeights,
    find_best_region,
    extract_main_text,
    fit_token_weights,
    main_text,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

PAGES_SCHEMA = "page_id bigint, html string"
SENTENCE = (
    "The mill stands by the river and grinds whatever the valley brings to its door."
)

ARTICLE_HTML = f"""<h1>Mills &amp; rivers</h1><p><b>{SENTENCE}<br>Twice  a\nday.<p>A <a href="x>y">li</a>nk
    &#x41;&nbsp;{SENTENCE}</p><div class="ad-slot">Buy flour</div><ul><li>{SENTENCE}<li>Rye</ul>"""
ARTICLE_TEXT = "\n\n".join(
    [
        "Mills & rivers",
        f"{SENTENCE} Twice a day.",
        f"A link A {SENTENCE}",
        SENTENCE,
        "Rye",
    ]
)


def make_html_page(content: str) -> str:
    return f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{margin: 0}}</style>
    <script>var end = "</p>";</script></head><body class="has-sidebar"><header>The Daily</header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div id="cookie-notice">We use cookies</div>
    <!-- <p>hidden</p> -->{content}<aside>{SENTENCE}</aside>
    <section class="comments"><article><p>{SENTENCE * 9}</p></article></section>
    <form><p>Your name <input></form><footer>&copy; Nobody</footer>"""


@given(st.lists(st.integers(-5, 5), max_size=15))
def test_best_region_matches_brute_force(scores):
    sums = (
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_best_region(scores)]) == max(sums)


def test_fitted_weights_generalize_to_unlabelled_and_edge_case_pages(table):
    labelled = [
        (i, make_html_page(f"<article>{ARTICLE_HTML}</article>"), ARTICLE_TEXT)
        for i in range(30)
    ]
    edge_cases = [
        (30, make_html_page(f"<div>{ARTICLE_HTML}</div>"), ARTICLE_TEXT),
        (
            31,
            make_html_page("<article><header><h1>Hi</h1></header><p>Ho.</p></article>"),
            "Hi\n\nHo.",
        ),
        (
            32,
            make_html_page(f"<article>{'<p>On and on.' * 20_000}"[:-1] + "!</article>"),
            None,
        ),
        (33, "just 1 < 2 words", "just 1 < 2 words"),
        (34, make_html_page(""), ""),
        (None, None, ""),
        (None, None, ""),
        (35, "", ""),
        (
            36,
            f'<form><nav>Home<main><article class="tag-social"><p>{SENTENCE}',
            SENTENCE,
        ),
    ]
    long_text = "\n\n".join(["On and on."] * 20_000)[:-1] + "!"
    pages_df = with_conflicting_columns(
        table(PAGES_SCHEMA, *(row[:2] for row in labelled + edge_cases))
    )
    extracted_df = extract_main_text(
        pages_df, fit_token_weights(pages_df.filter("page_id < 32"))
    )
    expected = [
        (page_id, long_text if text is None else text)
        for page_id, _, text in labelled + edge_cases
    ]
    assert_rows_equal(extracted_df.select("page_id", "text"), expected)
    assert_conflicting_columns_preserved(extracted_df)
    assert "Exchange" not in get_physical_plan(extracted_df)


def test_fitted_weights_exclude_boilerplate_without_semantic_markup(table):
    teaser = f"<table><tr><td>{SENTENCE}</td></tr></table>"
    labelled = (
        (i, f"{teaser}<article><p>{SENTENCE}<p>Yes.</article>") for i in range(200)
    )
    weights = fit_token_weights(table(PAGES_SCHEMA, *labelled), max_pages=50)
    assert weights.counts[True, "plain", "table"] == (0, 50)
    unlabelled_html = f"{teaser}<p>Short news.</p>"
    assert main_text(unlabelled_html, weights) == "Short news."
    assert SENTENCE in main_text(unlabelled_html, TokenWeights())


@pytest.mark.parametrize(
    "layout",
    [
        "<form id=page><nav>Home</nav><article>{}</article><footer>Bye</footer></form>",
        "<form><header><h1>The Daily</h1></header><div>{}</div></form>",
        "<div class='page sidebar-left'><div>{}</div><div class=sidebar><h1>Also</h1></div></div>",
        "<main><article class='post comments-open'><header>{}</header></article></main>",
        "<div class=sidebar><h1>Popular</h1></div><article>{}</article>",
    ],
)
def test_article_wrapper_is_not_treated_as_boilerplate(layout):
    article = f"<h1>News from the mill</h1><p>{SENTENCE}</p>"
    assert (
        main_text(layout.format(article), TokenWeights())
        == f"News from the mill\n\n{SENTENCE}"
    )


@pytest.mark.parametrize(
    ("inset", "shown"),
    [
        ("<div hidden>Unseen</div><p style='color: red; DISPLAY: none'>Unseen</p>", []),
        ("<p title='a hidden class=ad' class=overflow-hidden>Seen</p>", ["Seen"]),
        (
            "<h2 id=related-work>Related work</h2><h2 class=related>More</h2>",
            ["Related work"],
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", ["x = 1 # one"]),
    ],
)
def test_filters_article_elements_by_html_attributes(inset, shown):
    article = f"<article><p>{SENTENCE}</p>{inset}<p>{SENTENCE}</p></article>"
    assert main_text(article, TokenWeights()).split("\n\n") == [
        SENTENCE,
        *shown,
        SENTENCE,
    ]


@pytest.mark.parametrize(
    "junk",
    [
        "<",
        "<a b='",
        '<a b="" ',
        "<!--",
        "<script>",
        "<b>",
        "</i>",
        "<![x",
        "&#1",
        "&",
        "1",
    ],
)
def test_parses_malformed_html_in_linear_time(junk):
    assert (
        main_text(f"<p>{SENTENCE}</p><footer>&#{junk * 50_000}", TokenWeights())
        == SENTENCE
    )


def test_empty_input_returns_no_rows(table):
    assert (
        extract_main_text(
            table(PAGES_SCHEMA), fit_token_weights(table(PAGES_SCHEMA))
        ).collect()
        == []
    )
