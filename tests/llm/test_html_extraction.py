"""Tests for main-text extraction on synthetic pages with templates not seen during training."""

from __future__ import annotations

import numpy as np
import pytest

from millrace.llm.html import extraction
from millrace.llm.html.blocks import features, parse
from millrace.llm.html.lstm import BiLSTM
from millrace.llm.html.teaching import SyntheticPageGenerator
from tests.llm.support import create_df, with_conflicting_columns

PAGES_SCHEMA = "page_id long, html string"
FIRST_PARAGRAPH = "The mill stands where the river leaves the hills, and its wheel has turned for three hundred years without a rest."
SECOND_PARAGRAPH = "Last spring the race was cleared of silt, so that the stones now grind twice as much flour as they did before."
ARTICLE_HTML = f"<h1>Old mill</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Old mill {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
COMMENT_HTML = "<p>I visited it last year with my family and we all thought that it was well worth the long drive.</p>"
TEMPLATES = {
    "semantic": f"<header><h1>Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><h2>Replies</h2><article>{COMMENT_HTML}</article></section></main><footer>&copy; Gazette</footer>",
    "classes": f'<body class="has-sidebar"><div class=cookieBanner>We use cookies to improve this site.</div>'
    f'<div id=menu>{NAV_LINKS_HTML}</div><div class="entry-content">{ARTICLE_HTML}</div><div class=sidebar>{COMMENT_HTML}</div>'
    f'<div class="comment-list"><div class=comment>{COMMENT_HTML}</div></div>'
    "<div class=site-footer>All rights reserved.</div>",
    "inserts": f"<article><h1>Old mill</h1><p>{FIRST_PARAGRAPH}</p><div class=ad>Buy two bags of flour and get one free.</div>"
    f"<aside>{COMMENT_HTML}</aside><p>{SECOND_PARAGRAPH}</p><form><label>Your address</label><button>Send</button></form></article>",
    "nameless": f"<div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div>"
    "<div>&copy; Gazette</div></div>",
    "tables": f"<table><tr><td>{NAV_LINKS_HTML}</td><td>{ARTICLE_HTML}</td></tr><tr><td>&copy; Gazette</td></tr></table>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def labeller(spark) -> BiLSTM:
    return extraction.train(create_df(spark, [], PAGES_SCHEMA))


def extract_texts(spark, labeller: BiLSTM, html_pages: list[str | None]) -> list[str]:
    pages_df = with_conflicting_columns(
        create_df(spark, [(None, html) for html in html_pages], PAGES_SCHEMA), "text"
    )
    return [row.text for row in extraction.extract_text(pages_df, labeller).collect()]


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<P title='a>b'>x<b>y</b>\n\t z<br>w</P>", ["xy z w"]),
        (
            "<p>&lt;i&gt; &amp;amp; &#233;&#x41;&nbsp;1 < 2<p>&nbsp;",
            ["<i> &amp; éA\u00a01 < 2"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
        (
            '<title>t</title><script>s="</p>"</script><style>p{}</style><!-- <p>no --><p>a<p>b<!-- open',
            ["a", "b"],
        ),
        (
            "<div>a<p hidden>b</p><span style='display: none'>c</span>d</div></div><p>e<a href='",
            ["a", "d", "e"],
        ),
        (
            "<div>" * 20_000 + "deep" + "</b>" * 20_000 + "<" * 20_000,
            ["deep" + "<" * 20_000],
        ),
    ],
    ids=[
        "inline",
        "references",
        "endless references",
        "unread",
        "hidden and broken",
        "deep",
    ],
)
def test_parses_html_into_text_blocks(markup, texts):
    assert [block.text for block in parse(markup)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLSTM(5, 3, rng)
    lengths = np.array([2, 0, 5, 1])
    model.weights = {
        name: values.astype(float) for name, values in model.weights.items()
    }
    inputs = rng.normal(size=(8, 5))
    labels = rng.integers(2, size=8)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.predict(inputs, lengths))).mean()

    for name, gradient in model.gradients(inputs, lengths, labels).items():
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        model.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )


def test_extracts_article_from_unseen_templates(spark, labeller):
    assert dict(
        zip(TEMPLATES, extract_texts(spark, labeller, list(TEMPLATES.values())))
    ) == dict.fromkeys(TEMPLATES, ARTICLE_TEXT)


def test_accuracy_on_held_out_layouts(labeller):
    generator = SyntheticPageGenerator(
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}".split(), seed=99
    )
    pages, labels = zip(*(generator.page() for _ in range(300)))
    predicted = (
        labeller.predict(features(pages), np.array([len(page) for page in pages]))
        >= 0.5
    )
    assert (predicted == np.concatenate(labels)).mean() > 0.98


def test_handles_edge_case_and_very_long_pages(spark, labeller):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{FIRST_PARAGRAPH}</p>' * 5000}</article><footer>Imprint</footer>"
    html_pages = [
        None,
        "",
        "<html><body></body>",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        ARTICLE_HTML,
        ARTICLE_HTML,
        long_page,
    ]
    assert extract_texts(spark, labeller, html_pages) == [
        "",
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        " ".join([FIRST_PARAGRAPH] * 5000),
    ]
    assert extract_texts(spark, labeller, []) == []
