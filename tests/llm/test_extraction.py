"""Test main text extraction on synthetic HTML pages and the sample dataset."""

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dunwright.llm import dom, queries
from dunwright.llm.extraction import SYNTHETIC_PAGE_COUNT, choose_blocks, fit_extractor
from dunwright.llm.layouts import composed_page
from dunwright.session import create_small_dataframe
from tests.llm.corpus import generate_text, with_conflicting_columns

ONE = generate_text(1, 50)
TWO = generate_text(2, 35)
NOISE = generate_text(3, 14)
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>World news</a><li><a href='/b'>Contact</a></ul>"
ARTICLE_HTML = (
    f"<h1>The title</h1><p>{ONE}</p><h2>Part two</h2><p>{TWO}</p><p>Short.</p>"
)
COMMENTS_HTML = "".join(
    f"<article class='comment'><b>Reader</b><p>{generate_text(seed, 90)}</p></article>"
    for seed in range(5)
)

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id='comments'><h2>Comments</h2>{COMMENTS_HTML}</section></main><aside><p>{ONE}</p></aside><footer>{NOISE}",
    "names only": f"<div id='cookieNotice'><p>{TWO}</p></div><div class='menu'>{NAV_LINKS_HTML}</div><div class='post'>{ARTICLE_HTML}"
    f"</div><div class='sidebar'><p>{ONE}</p></div><div class='comments'>{COMMENTS_HTML}</div><div id='footer'>{NOISE}",
    "no cues": f"<div>{NAV_LINKS_HTML}</div><div>{NOISE}</div><div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div><div>{NOISE}</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>{NOISE}</table>",
    "furniture inside": f"<article><header><h1>The title</h1></header><p>{ONE}<div class='ad'>{NOISE}</div>"
    f"<h2>Part two</h2><p>{TWO}<form><p>{NOISE}<input></form><p>Short.<footer>{NOISE}</footer>{COMMENTS_HTML}</article>",
    "misleading wrappers": f"<body class='no-sidebar'><form><nav>{NAV_LINKS_HTML}</nav><div class='has-comments'>"
    f"<div class='content'>{ARTICLE_HTML}</div></div><footer>{NOISE}</footer></form>",
    "unnamed comments": f"<article>{ARTICLE_HTML}</article><section><div><p>{ONE * 3}</p></div><div><p>{TWO}</p></div>",
    "headline in a sidebar": f"<article>{ARTICLE_HTML}</article><aside><h1>More</h1><p>{ONE * 3}</p></aside>",
    "inline and joined names": f"<div id='maincontent'>{ARTICLE_HTML}<span class='ad'>{NOISE}</span>"
    f"<div class='adbox'>{NOISE}</div><div id='commentlist'><p>{ONE}</p></div></div>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(create_small_dataframe(spark, [], "html string"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(extractor, layout):
    assert extractor.extract([LAYOUTS[layout]]) == [
        f"The title\n{ONE}\nPart two\n{TWO}\nShort."
    ]


def test_empty_article_returns_empty_text(extractor):
    page = f"<nav>{NAV_LINKS_HTML}</nav><div class='ad'>{NOISE}</div><article><h1></h1></article><footer>{NOISE}</footer>"
    assert extractor.extract([page]) == [""]


def test_blocks_decode_entities_and_normalize_whitespace():
    page = (
        "<title>No</title><style>p{}</style><script>x='</p>'</script><!-- no --><![if no]>"
        "<p>a &amp;&#32;\n b<b>old<br>c<p> </p>"
        "<div>loose<ul><li>one<li>two</ul>after<hr>&lt;p&gt; &eacute;<button>no</button></div>"
    )
    assert list(filter(None, dom.Blocks([page]).texts)) == [
        "a & bold c",
        "loose",
        "one",
        "two",
        "after",
        "<p> é",
    ]


def test_inline_custom_element_does_not_split_block():
    page = "<p>Posted <time-ago>today</time-ago> by us.</p><story-box>one</story-box><story-box>two</story-box>"
    assert list(filter(None, dom.Blocks([page]).texts)) == [
        "Posted today by us.",
        "one",
        "two",
    ]


def test_ad_boilerplate_ends_at_matching_end_tag():
    blocks = dom.Blocks(
        ["<div><span class='ad'>Buy <span>this</span> now</span><p>Story</p></div>"]
    )
    assert list(
        filter(
            None,
            itertools.compress(blocks.texts, blocks.inherited & dom.BOILERPLATE == 0),
        )
    ) == ["Story"]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <nav> </nav> <svg> <li> <a <![ <!-- --> &# ; > text".split()
        )
    )
)
def test_malformed_html_does_not_raise(extractor, parts):
    assert len(extractor.extract(["".join(parts), ""])) == 2


@pytest.mark.parametrize("seed", range(20))
def test_choose_blocks_maximizes_log_odds_of_leaves_and_ancestors(seed):
    rng = np.random.default_rng(seed)
    parent = np.array([0, *(rng.integers(node) for node in range(1, 10))])
    log_odds = rng.normal(size=10)
    leaves = sorted(set(range(10)) - set(parent))

    def with_ancestors(nodes) -> list[int]:
        return (
            sorted({*nodes, *with_ancestors([parent[node] for node in nodes if node])})
            if nodes
            else []
        )

    candidates = [
        with_ancestors(subset)
        for size in range(10)
        for subset in itertools.combinations(leaves, size)
    ]
    is_selected = choose_blocks(parent, np.isin(np.arange(10), leaves), log_odds)
    assert np.flatnonzero(is_selected).tolist() == max(
        candidates, key=lambda nodes: log_odds[nodes].sum()
    )


def test_error_rate_is_low_on_held_out_synthetic_pages(extractor):
    pages = [composed_page(SYNTHETIC_PAGE_COUNT + seed) for seed in range(200)]
    correct_chars = 0
    error_chars = 0
    for page, text in zip(pages, extractor.extract(pages), strict=True):
        blocks = dom.Blocks([page])
        actual = set(text.split("\n"))
        expected = set(itertools.compress(blocks.texts, blocks.inherited & dom.MARKED))
        correct_chars = correct_chars + sum(map(len, actual & expected))
        error_chars = error_chars + sum(map(len, actual ^ expected))
    assert error_chars < 0.06 * correct_chars


def test_handles_edge_case_pages(spark, extractor):
    nested_page = "<div>" * 20_000 + f"<article><p>{ONE}"
    long_page = "<article>" + f"<p>{ONE}" * 5000
    pages = [None, "", f"<nav>{NAV_LINKS_HTML}</nav>", ONE, ONE, nested_page, long_page]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, [(page,) for page in pages], "html string")
    )
    actual = [row[0] for row in pages_df.select(extractor.main_text("html")).collect()]
    assert actual == ["", "", "", ONE, ONE, ONE, "\n".join([ONE] * 5000)]


def test_page_texts_extracts_article_blocks_from_sample_pages(spark, large_sample):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = sorted(queries.read_corpus_table(spark, large_sample, "pages").collect())
    expected = [
        (page.page_id, page.url, text := extract_article(page.html), len(text))
        for page in pages
    ]
    actual = sorted(queries.page_texts(spark, large_sample).collect())
    assert [
        row[0]
        for row, expected_row in zip(actual, expected, strict=True)
        if row != expected_row
    ] == []
