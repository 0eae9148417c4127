"""Tests for HTML main content extraction. All pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm.html_extraction import (
    ContentModel,
    find_max_subarray,
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from tests.compare import assert_same_rows, create_df
from tests.llm.corpus import add_colliding_columns

FIRST_PARAGRAPH = "The harbour was quiet that morning, and the boats lay still on the grey water for hours."
SECOND_PARAGRAPH = (
    "Later the wind came round to the west, and one after another they put out to sea."
)
BODY_HTML = (
    f"<h1>Boats</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</p><p>The end.</p>"
)
EXPECTED_TEXT = f"Boats\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}\n\nThe end."
HEAD_HTML = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>x="</p><p>no"</script></head>"""
TEASER_HTML = f"<article><h1>Read this too</h1><p>{SECOND_PARAGRAPH} {SECOND_PARAGRAPH} {SECOND_PARAGRAPH}</p></article>"
MENU_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul>'
COMMENTS_HTML = (
    "<p>What a lovely piece this is, I have read it three times and will tell all my friends.</p>"
    * 5
)

LAYOUTS = [
    f'{HEAD_HTML}<body><nav>{MENU_HTML}</nav><div class="ad">Buy now</div><article>{BODY_HTML}</article><footer>Legal</footer>',
    f'<header>Site</header><main>{BODY_HTML}<section id="comments"><article>{COMMENTS_HTML}</article></section></main>',
    f'<div class="cookie-notice">{COMMENTS_HTML}</div><div>{MENU_HTML}</div><div class="has-sidebar">{BODY_HTML}</div><aside>{COMMENTS_HTML}',
    f"<div><div>{MENU_HTML}</div></div><div><div>{BODY_HTML}</div></div><div><div>{MENU_HTML}</div><div>Legal</div></div>",
    f"<div>{COMMENTS_HTML}</div><article>{BODY_HTML}<form><label>Your name</label><input></form></article><div>{COMMENTS_HTML}</div>",
    f"<article><h1>Boats</h1><p>{FIRST_PARAGRAPH}<div class=advert><b>Buy now</b></div><p>{SECOND_PARAGRAPH}<p hidden>x<p>The end.",
    f"<form><main><header><h1>Boats</h1><p>By nobody</header><!-- <p>old --><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>The end.",
    f"<main><div>{COMMENTS_HTML}</div><article>{BODY_HTML}</article><div class=x7>{COMMENTS_HTML}</div></main>",
    f"<article>{BODY_HTML}<section><article>{COMMENTS_HTML}</article></section></article><article><h2>Next</h2>{COMMENTS_HTML}",
    f"<main><article><h1>Boats</h1></article><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>The end.</main>",
    f"<form><div class=content-sidebar-wrap><div role=main>{BODY_HTML}</div><div>{COMMENTS_HTML}</div></div></form>",
]


@pytest.mark.parametrize("html", LAYOUTS)
def test_extracts_only_article_text(html):
    assert ContentModel().extract(html) == EXPECTED_TEXT


def test_model_fitted_on_one_layout_generalizes_to_others(spark):
    pages = create_df(
        spark,
        [(LAYOUTS[0].replace("Boats", f"Boat {n}"),) for n in range(200)],
        "html STRING",
    )
    model = fit_content_model(label_by_markup(pages))
    assert (
        model.learned["p", "plain", "anywhere"]
        > 0.99
        > 0.01
        > model.learned["<article", "plain", "anywhere"]
    )
    assert {model.extract(html) for html in LAYOUTS} == {EXPECTED_TEXT}


def test_model_learns_from_labeled_pages_without_semantic_markup(spark):
    html = f"<center>{FIRST_PARAGRAPH}</center><table><tr><td>{SECOND_PARAGRAPH}<tr><td>Fin</table>"
    expected = f"{SECOND_PARAGRAPH}\n\nFin"
    assert ContentModel().extract(html) != expected
    labeled_df = create_df(
        spark,
        [(html, expected)] * 400 + [(None, "x"), (html, None)],
        "html STRING, main_text STRING",
    )
    assert fit_content_model(labeled_df).extract(html) == expected


@pytest.mark.parametrize(
    ("body", "text"),
    [
        ("<p> a \n\t b&nbsp;c </p><p> </p><p>d<br>e", "a b c\n\nd e"),
        ("<p>un<b>bro</b>ken <a href='x>y'>link</a>", "unbroken link"),
        (
            "<p>&amp;lt; &#233;&#x41; &copy; AT&T &lt;p&gt; 1 < 2",
            "&lt; éA © AT&T <p> 1 < 2",
        ),
        (
            "<UL><LI>one<LI>two</UL><table><tr><td>a<td>b</table>tail",
            "one\n\ntwo\n\na\n\nb\n\ntail",
        ),
        ("<p>same<p>same</i></div><p>cut <a href=", "same\n\nsame\n\ncut"),
    ],
)
def test_handles_block_elements_entities_and_whitespace(body, text):
    assert ContentModel().extract(f"<article>{body}") == text


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    )
    assert sum(scores[index] for index in find_max_subarray(scores)) == max_sum


def test_max_subarray_returns_first_range_on_tie():
    assert find_max_subarray([2, -9, 2]) == range(1)


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' a&!-",
                "<p",
                "</p>",
                "<h1>",
                "<main>",
                "<a",
                "<script",
                "&#x",
                "<td>",
            ]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(ContentModel().extract("".join(fragments)), str)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav><footer>Legal", ""),
        ("just words",) * 2,
        ("just words",) * 2,
    ]
    rows.append(
        ("<article>" + "<div><b>word " * 50_000, "\n\n".join(["word"] * 50_000))
    )
    rows.append((f"<p>a &#{'9' * 5000}; &#{'0' * 5000}65;", "a \ufffd A"))
    pages = add_colliding_columns(
        create_df(spark, [row[:1] for row in rows], "html STRING"), "text", "main_text"
    )
    extracted_df = extract_main_text(pages, fit_content_model(label_by_markup(pages)))
    assert extracted_df.columns == pages.columns
    assert_same_rows(extracted_df.select("html", "text"), rows)


def test_empty_input_returns_no_rows(spark):
    pages = create_df(spark, [], "html STRING")
    assert (
        extract_main_text(pages, fit_content_model(label_by_markup(pages))).collect()
        == []
    )


@pytest.mark.parametrize(
    "layout",
    [
        '<form id="page"><nav><a href="/">Home</a></nav><article>{}</article><div class="ad">Buy now</div></form>',
        '<header><h1>The site</h1></header><div class="row sidebar-left"><article>{}</article><p>Us</p></div>',
        '<article class="post comments-open">{}<div class="comments"><p>A reader writes in.</p></div></article>',
        '<div class="content-with-sidebar"><div>{}</div><div class="sidebar-with-ads"><p>More of us</p></div></div>',
        '<div class="hasSidebar">{}<p class="cookieBanner">We use cookies here.</p><p id="sideBar">Links</p></div>',
        f'<div>{{}}</div><div class="related">{TEASER_HTML}</div>',
    ],
)
def test_extracts_article_regardless_of_wrapper_names(layout):
    assert ContentModel().extract(layout.format(BODY_HTML)) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "source",
    [
        f"<aside>{TEASER_HTML}</aside>",
        f'<div class="related">{TEASER_HTML}{TEASER_HTML}</div>',
    ],
)
def test_teaser_only_page_returns_empty_text(source):
    assert ContentModel().extract(source) == ""


def test_subheadings_and_highlighted_code_are_not_treated_as_boilerplate():
    extra_html = (
        '<h2 id="related-work" class="section-header">Related work</h2>'
        '<pre><button>Copy</button><code>x = 1 <span class="code-comment"># one</span></code></pre>'
        '<h3 class="comments-title">Three comments</h3>'
    )
    assert (
        ContentModel().extract(f"<article>{BODY_HTML}{extra_html}</article>")
        == f"{EXPECTED_TEXT}\n\nRelated work\n\nx = 1 # one"
    )
