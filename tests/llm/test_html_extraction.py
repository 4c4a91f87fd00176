"""Test main-text extraction on sample pages, hand-written pages and held-out layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextread.llm import queries
from nextread.llm.boosting import fit_boosted_trees
from nextread.llm.dom import DomForest
from nextread.llm.html_extraction import (
    ExtractorSettings,
    extract_main_text,
    fit_extractor,
    extract_batch_texts,
)
from nextread.llm.node_features import compute_node_features
from nextread.llm.page_layouts import SyntheticPage
from tests.llm.corpus import collect_multiset, prose, with_conflicting_columns

FIRST = f"{prose(1, 50)}."
SECOND = f"{prose(2, 30)}."
NOISE = f"{prose(3, 45)}."
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/c">Contact</a></ul>'
# Hand-written test pages as (HTML, expected main text) pairs.
PAGES = {
    "semantic": (
        f"""<html><head><title>Site</title><style>p {{}}</style></head>
        <body><header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header>
        <div class="cookie-banner">We use cookies. <button>Accept</button></div>
        <main><article><h1>Fish &amp; chips</h1><p>{FIRST}</p><aside>{NOISE}</aside><h2>More</h2><p>{SECOND}</p>
        <script>document.write("</p><p>x")</script><footer>Share this</footer></article>
        <section id="comments"><h2>Comments</h2><article><p>{NOISE} {NOISE} {NOISE}</p></article></section></main>
        <form><label>Your address</label><input></form><footer>&copy; Site</footer>""",
        f"Fish & chips {FIRST} More {SECOND}",
    ),
    "class names": (
        f"""<div id="page"><div id="topBar">{NAV_LINKS_HTML}</div><div class="col"><div class="entry-content"><h1>Title</h1>
        <p>{FIRST}<div class="ad-slot">Buy one today and save.</div><p>{SECOND}<ul><li>One<li>Two</ul></div>
        <div class="comment-list"><div class="comment"><p>{NOISE}</p></div></div></div>
        <div class="sidebar"><p>{NOISE}</p></div><div class="site-footer">All rights reserved.</div></div>""",
        f"Title {FIRST} {SECOND} One Two",
    ),
    "no names": (
        f"""<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>{FIRST}</p></div>
        <div>Imprint {NAV_LINKS_HTML}</div>""",
        f"Title {FIRST} {SECOND} {FIRST}",
    ),
    "table layout": (
        f"""<table><tr><td class="menu">{NAV_LINKS_HTML}</td><td><h2>Title</h2><p>{FIRST}</p><p>{SECOND}</p></td></tr>
        <tr><td class="footer">All rights reserved.</td></tr></table>""",
        f"Title {FIRST} {SECOND}",
    ),
    "line breaks": (
        f"""<div class="nav">{NAV_LINKS_HTML}</div><div id="story"><b>Title</b><br><br>{FIRST}<br><br>{SECOND}</div>
        <div id="foot">Imprint</div>""",
        f"Title {FIRST} {SECOND}",
    ),
    "inline markup": (
        f"""<article><h1>  A\n\ttitle </h1><p>un<b>believ</b>able<br>&lt;b&gt; &#233;&#x1F642; &amp;amp;
        <a href="/x">a link</a>
        <span hidden>unseen</span><!-- <p>nor this</p> -->{FIRST}</span></p></div><p>Ok.</p><p>{SECOND}""",
        f"A title unbelievable <b> é🙂 &amp; a link {FIRST} Ok. {SECOND}",
    ),
    "page in a form": (
        f"<form><nav>{NAV_LINKS_HTML}</nav><article><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></article></form>",
        f"Title {FIRST} {SECOND}",
    ),
    "bare body": (
        f"<nav>{NAV_LINKS_HTML}</nav><h1>Title</h1><p>{FIRST}</p><footer>Imprint</footer>",
        f"Title {FIRST}",
    ),
    "no markup": (FIRST, FIRST),
    "no main text": (
        f"<nav>{NAV_LINKS_HTML}</nav><article></article><footer>{NOISE}</footer>",
        "",
    ),
}
HTML_FRAGMENTS = [
    "<div hidden>",
    *'<p> </p> </div> <li> <tr> <a> <script> <!-- <![ <? < > &# & 9 x " \x00'.split(),
]


@pytest.fixture(scope="module")
def extractor(spark, sample_corpus):
    return fit_extractor(queries.read_table(spark, sample_corpus, "pages"))


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    expected = []
    for page in queries.read_table(spark, corpus_dir, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(queries.page_texts(spark, corpus_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("name", PAGES)
def test_hand_written_pages(extractor, name):
    page, expected = PAGES[name]
    assert extract_batch_texts([page], extractor) == [expected]


def test_held_out_layouts(extractor):
    layouts = [SyntheticPage(seed) for seed in range(100_000, 100_500)]
    extracted = extract_batch_texts([layout.html for layout in layouts], extractor)
    assert (
        np.mean([text == layout.main_text for text, layout in zip(extracted, layouts)])
        > 0.85
    )


def test_handles_edge_case_pages_and_empty_input(spark, extractor):
    long_page = f"<article>{f'<p>{FIRST}</p>' * 5000}</article>"
    nested_page = f"<article>{'<div>' * 5000}<p>{FIRST}</p>"
    rows = [
        (1, None),
        (2, ""),
        (3, long_page),
        (4, nested_page),
        (None, FIRST),
        (None, FIRST),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string").selectExpr(
            "*", "0 AS text"
        )
    )
    extracted = collect_multiset(
        extract_main_text(pages, extractor).select("page_id", "text")
    )
    assert extracted == {
        (1, ""): 1,
        (2, ""): 1,
        (3, " ".join([FIRST] * 5000)): 1,
        (4, FIRST): 1,
        (None, FIRST): 2,
    }
    fast_settings = ExtractorSettings(layout_pages=20, trees=2)
    for train_df in (pages, pages.limit(0)):
        assert (
            extract_main_text(
                pages.limit(0), fit_extractor(train_df, settings=fast_settings)
            ).collect()
            == []
        )


def test_explicit_labels_override_markup(spark):
    rows = [(f"<article>{NOISE}</article><footer>{FIRST}</footer>", FIRST)] * 9
    pages = spark.createDataFrame(rows, "html string, answer string")
    extractor = fit_extractor(
        pages, "answer", ExtractorSettings(layout_pages=0, trees=10)
    )
    assert extract_main_text(pages, extractor).first().text == FIRST


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=20).map("".join))
def test_features_are_finite_for_arbitrary_markup(page):
    assert np.isfinite(compute_node_features(DomForest([page, page]))).all()


def test_replaces_overlong_character_reference():
    assert (
        DomForest([f"<p>a&#{'9' * 5000};b &#{'0' * 5000}65;</p>"]).texts[-1]
        == "a\ufffdb A"
    )


@pytest.mark.parametrize(
    ("ending", "text"),
    [('<a href="/x', "a"), ("<!-- b", "a"), ("&amp", "a &"), ("<", "a <")],
)
def test_truncated_page_does_not_leak_markup(ending, text):
    assert DomForest([f"<p>a {ending}"]).texts[-1] == text


def test_decode_never_keeps_descendants_of_dropped_nodes():
    forest = DomForest(["<div><p>a</p></div><div><p>b</p></div><p>c</p>"])
    keep_mask = forest.decode(np.array([0, -5, 1, 1, -1, 2, 2, 0, 0.0]))
    assert keep_mask.tolist() == [
        True,
        False,
        False,
        False,
        True,
        True,
        True,
        False,
        False,
    ]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 4), np.float32)
    labels = (features[:, 0] > 0.3) != (features[:, 1] > 0.6)
    model = fit_boosted_trees(features[:3000], labels[:3000], trees=60, depth=3)
    assert np.mean((model.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.95
