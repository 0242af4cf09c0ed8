"""Test main text extraction on pages unseen during training. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df
from tallyhouse.llm import queries
from tallyhouse.llm.boosting import BoostedTrees
from tallyhouse.llm.dom import DomForest
from tallyhouse.llm.html_extraction import decode, default_extractor, fit_extractor
from tallyhouse.llm.layouts import generate_synthetic_pages
from tallyhouse.sources.warehouse import read_table
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows

FIRST_PARAGRAPH = "The harbour reopened on Monday after a winter of repairs to its outer wall and lights."
SECOND_PARAGRAPH = "Fishing crews said that the new berths were deeper, and that unloading takes less time."
ARTICLE_TEMPLATE = (
    f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p>{{}}<p>{SECOND_PARAGRAPH}</p>"
)
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
READER_COMMENT_HTML = "<p>I remember when the harbour was half this size and nobody complained about it.</p>"
MARKUP_FRAGMENTS = "<p> </p> <li> </b> <b> <a> <svg> </svg> <td> </div> <div> </body> <body> < & x".split()
LAYOUTS = [
    f"<header><h1>The Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>"
    + ARTICLE_TEMPLATE.format('<div class="ad-slot">Buy a boat today and save</div>')
    + f'</article><section id="comments"><h2>Comments</h2>{READER_COMMENT_HTML * 6}</section></main>'
    f"<aside>{READER_COMMENT_HTML}</aside><footer>All rights reserved</footer>",
    f'<div class="cookieBanner">We use cookies.</div><div id="topMenu">{NAV_LINKS_HTML}</div>'
    f'<div class="page has-sidebar"><div class="post-body">{ARTICLE_TEMPLATE.format("")}</div>'
    f'<div class="sidebar">{READER_COMMENT_HTML}</div></div><div class="footer">Imprint</div>',
    f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_TEMPLATE.format('')}</div></div><div><a href=/t>Terms</a></div>",
    f"<table><tr><td class=menu>{NAV_LINKS_HTML}<td>{ARTICLE_TEMPLATE.format('')}<tr><td class=footer>Imprint</table>",
    f"<article>{ARTICLE_TEMPLATE.format('<form><p>Get our newsletter</p><input></form>')}"
    f'<div class="comment-list">{READER_COMMENT_HTML}</div></article>',
    f"<div>{NAV_LINKS_HTML}</div><div><h1>Harbour reopens</h1><section><div>{FIRST_PARAGRAPH}</div></section>"
    f"<section><div>{SECOND_PARAGRAPH}</div></section></div><div><div><b>Ann</b>{READER_COMMENT_HTML}</div></div>",
    ARTICLE_TEMPLATE.format(""),
]


@pytest.fixture(scope="module")
def extractor(spark):
    return default_extractor(spark)


def extract_texts(spark, extractor, pages):
    extracted_df = documents(spark, enumerate(pages)).select(
        "doc_id", extractor.main_text("text")
    )
    return [text for _, text in collect_sorted_rows(extracted_df)]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a\n\tb&nbsp;&amp;amp; &#233;<br>c<b>d</b> <p>e", ["a b &amp; é cd", "e"]),
        ("<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->a", ["a"]),
        ("<div>a<p>b</p>c</div></div></span>d < e", ["a", "b", "c", "d < e"]),
        (
            'a<span hidden>b</span><div style="display: none"><p>c</div><svg><g/></svg>d',
            ["ad"],
        ),
        ("<p hidden>a<p>b<ul><li hidden>c<li>d</ul>", ["b", "d"]),
        ("<b><p>a</b>b</p><![odd]><p>c<a href='", ["ab", "c"]),
    ],
)
def test_parses_markup_into_text_blocks(page, blocks):
    assert list(filter(None, DomForest([page]).text)) == blocks


@settings(deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_features_are_finite_for_arbitrary_markup(fragments):
    assert np.isfinite(DomForest(["".join(fragments), ""]).features()).all()


@settings(deadline=None, max_examples=30)
@given(st.integers(0, 2**32))
def test_decode_finds_highest_scoring_consistent_selection(seed):
    forest = DomForest(["<div><p>a</p>b<ul><li>c<li>d</ul></div>"])
    log_odds = np.random.default_rng(seed).normal(size=len(forest.text))

    def is_consistent(mask) -> bool:
        parents = {forest.parent[node] for node in range(1, len(mask)) if mask[node]}
        return parents == {
            node for node, text in enumerate(forest.text) if mask[node] and not text
        }

    candidates = filter(is_consistent, product([False, True], repeat=len(log_odds)))
    assert tuple(decode(forest, log_odds)) == max(candidates, key=log_odds.dot)


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 4_000))
    labels = (features[0] > 0.5) ^ (features[1] > -0.5)
    model = BoostedTrees.fit(features[:, :3_000], labels[:3_000], trees=10, depth=3)
    assert ((model.log_odds(features[:, 3_000:]) > 0) == labels[3_000:]).mean() > 0.95


def test_extracts_same_article_from_different_layouts(spark, extractor):
    expected = f"Harbour reopens\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    assert extract_texts(spark, extractor, LAYOUTS) == [expected] * len(LAYOUTS)


def test_handles_edge_case_pages_without_truncation(spark, extractor):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}</p>' * 20_000}</article>"
    nested_page = f"<article>{'<div>' * 3_000}<p>{FIRST_PARAGRAPH}"
    pages = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        long_page,
        nested_page,
        nested_page,
    ]
    expected = [
        "",
        "",
        "",
        "\n".join([FIRST_PARAGRAPH] * 20_000),
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]
    assert extract_texts(spark, extractor, pages) == expected


def test_exact_match_rate_on_unseen_synthetic_pages(spark, extractor):
    exact_match = (extractor.main_text() == F.col("main_text")).cast("int")
    assert (
        generate_synthetic_pages(spark, 300, seed=1)
        .select(F.avg(exact_match))
        .first()[0]
        > 0.85
    )


def test_extractor_learns_main_text_from_labelled_pages(spark):
    rows = [
        (f"<aside>note {n}</aside><article>{FIRST_PARAGRAPH}</article>", f"note {n}")
        for n in range(40)
    ]
    rows += [(None, ""), ("<p>a", None)]
    pages_df = create_literal_df(spark, rows, "html string, main_text string")
    assert extract_texts(spark, fit_extractor(pages_df), [rows[0][0]]) == ["note 0"]
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_extractor(pages_df.limit(0))


def test_page_texts_query_extracts_article_from_each_sample_page(spark, data_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(read_table(spark, data_dir, "pages")):
        parts = re.split("<p>", re.search("(?s)<article>(.*)</article>", page)[1])
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, data_dir)) == expected


def test_empty_input_produces_no_text(spark, extractor):
    assert extract_texts(spark, extractor, []) == []
