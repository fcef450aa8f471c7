"""Tests for HTML block parsing, LSTM gradients and main text extraction on unseen pages."""

import random

import numpy as np
import pytest

from lanewise.llm.html_blocks import PATH_BITS, featurize_blocks, parse_leaf_blocks
from lanewise.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    extract_texts,
)
from lanewise.llm.html_layouts import LayoutGenerator
from lanewise.llm.lstm import compute_gradients, predict_logits, init_lstm_weights
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGE_SCHEMA = "url string, html string"
# Synthetic pages. {0} to {3} are the article; {4} to {7} are long boilerplate texts.
TEMPLATES = [
    """<header><h1>Daily</h1><nav><a>Home</a> <a>News</a></nav></header>
    <div class="cookie-notice">{4}<button>OK</button></div>
    <main><article><h1>{0}</h1><p>{1}<div class="adSlot">{5}</div><p>{2}</p><ul><li>{3}</ul>
    </article><section id="comments"><article><b>ann</b><p>{6}</p></article></section></main>
    <aside><p>{7}</p></aside><form><label>Mail</label><input></form>
    <footer>&copy; Daily</footer>""",
    """<body class="has-sidebar"><div id="menu"><a>Home</a> | <a>News</a></div>
    <table><tr><td class="side">{4}<td><div class="post"><h2>{0}</h2><div>{1}</div><div>{2}</div>
    <blockquote>{3}</blockquote></div><div class="replies"><p>{5}</p></div></table>
    <div id="foot">{6}</div>""",
    """<div><ul><li><a>Home</a><li><a>News</a><li><a>Shop</a></ul></div>
    <div><div><h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p></div>
    <div><h3>Readers</h3><div><a>ann</a><p>{4}</p></div><div><a>bo</a><p>{5}</p></div></div></div>
    <div><a>Imprint</a> | <a>Contact</a></div>""",
    """<form><div class="menu"><a>Home</a></div><div class="page with-sidebar"><div id="content">
    <h1>{0}</h1>{1}<br><br>{2}<br><br>{3}</div><aside>{4}</aside></div><footer>{5}</footer>""",
]


@pytest.fixture(scope="module")
def labeller(spark):
    rng = random.Random(1)
    template = "<nav><a>Home</a></nav><article><h1>{}</h1><p>{}</p></article><footer>{}</footer>"
    rows = [
        (f"u{n}", template.format(*(generate_text(rng, size) for size in (5, 90, 9))))
        for n in range(30)
    ]
    return fit_block_labeller(spark.createDataFrame([*rows, (None, None)], PAGE_SCHEMA))


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<P>a<b>b</b> \n c<br>d<p>e", ["ab c d", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            "<p title='a>b'>1 < 2 &amp;lt; &eacute;&#x41;&#66;&nbsp;x</p>",
            ["1 < 2 &lt; éAB x"],
        ),
        ("<div>a<div>b</div>c</span></li></div></div>d", ["a", "b", "c", "d"]),
        ("a<script>never closed", ["a"]),
        ("a<p class='never closed", ["a"]),
        pytest.param("&#" + "9" * 5000 + ";", ["�"], id="huge number"),
        pytest.param("<div><i>" * 50_000 + "x" + "</b>" * 50_000, ["x"], id="deep"),
    ],
)
def test_parses_blocks_from_malformed_html(html, texts):
    assert [block.text for block in parse_leaf_blocks(html)] == texts


def test_unclosed_tag_does_not_leak_into_next_block():
    blocks = parse_leaf_blocks('<ul><li class="ad"><a>x<li>y</ul><p hidden>z<p>w')
    bitmask = PATH_BITS["furniture word"] | PATH_BITS["a"] | PATH_BITS["hidden"]
    assert [bool(block.path & bitmask) for block in blocks] == [
        True,
        False,
        True,
        False,
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: value.astype(float)
        for name, value in init_lstm_weights(rng, 4, 3, 2).items()
    }
    features = rng.normal(size=(9, 4))
    labels = rng.integers(2, size=9)
    offsets = np.r_[0, 2, 2, 8, 9]

    def compute_loss(name, delta):
        logits = predict_logits(
            {**weights, name: weights[name] + delta}, features, offsets
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in compute_gradients(weights, features, offsets, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        central_diff = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert central_diff == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_context_is_bidirectional_and_stops_at_page_boundaries():
    rng = np.random.default_rng(2)
    weights = init_lstm_weights(rng, 4, 8, 4)
    features = rng.normal(size=(8, 4))
    offsets = np.r_[0, 5, 8]
    baseline = predict_logits(weights, features, offsets)
    features[2] += 3
    assert (predict_logits(weights, features, offsets) != baseline).tolist() == [
        True
    ] * 5 + [False] * 3


@pytest.mark.parametrize(
    "template", TEMPLATES, ids=["tags", "classes", "unmarked", "wrapped"]
)
def test_extracts_article_from_unseen_templates(labeller, template):
    rng = random.Random(3)
    page_texts = [
        [generate_text(rng, size) for size in (6, 80, 4, 50, 30, 40, 50, 60)]
        for _ in range(20)
    ]
    extracted = extract_texts(
        [template.format(*texts) for texts in page_texts], labeller
    )
    assert extracted == [" ".join(texts[:4]) for texts in page_texts]


def test_accuracy_on_held_out_layouts(labeller):
    generator = LayoutGenerator(generate_text(random.Random(4), 3000).split(), seed=99)
    is_correct = []
    for blocks, labels in (generator.example() for _ in range(200)):
        predictions = (
            predict_logits(labeller, featurize_blocks(blocks), np.r_[0, len(blocks)])
            > 0
        )
        is_correct += list(predictions == labels)
    assert np.mean(is_correct) > 0.97


def test_handles_edge_case_rows(spark, labeller):
    paragraphs = [generate_text(random.Random(i), 1 + i % 30) for i in range(5000)]
    long_page = f"<nav><a>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article>"
    rows = [
        (None, None),
        ("a", ""),
        ("b", "<p> </p>"),
        ("c", long_page),
        ("c", long_page),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA)
    ).selectExpr("*", "1 AS text")
    texts = [row.text for row in extract_main_text(pages_df, labeller).collect()]
    assert texts == ["", "", "", *[" ".join(paragraphs)] * 2]


def test_handles_empty_input(spark):
    pages_df = spark.createDataFrame([], PAGE_SCHEMA)
    assert (
        extract_main_text(
            pages_df, fit_block_labeller(pages_df, layouts=5, steps=2)
        ).collect()
        == []
    )
