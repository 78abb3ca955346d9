import html
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from snapsight.llm import jobs
from snapsight.llm.dom import parse_pages
from snapsight.llm.main_text import (
    STATES,
    FeaturizedForest,
    fit_content_model,
    extract_main_texts,
    with_main_text,
)
from snapsight.llm.page_examples import generate_synthetic_pages
from tests.helpers import values
from tests.llm.helpers import table

ARTICLE_TEXT = (
    "The river rose through the night and by morning the lower town stood in water. "
    * 3
)
# These layouts, including their reader comments, are synthetic test data.
HTML_LAYOUTS = [
    f"""<!DOCTYPE html><HTML><head><title>News</title><style>p > a {{}}</style></head><body>
    <header><h1>The Daily</h1></header><div id="cookieNotice">We use cookies.</div>
    <main><article><p>{ARTICLE_TEXT}<div class="ad-slot">Buy boots today</div><p>{ARTICLE_TEXT}</p>
    <script>document.write("</p>gone")</script><form><p>Write to us</p></form></article>
    <section id="comments"><article><p>{ARTICLE_TEXT}</p><p>{ARTICLE_TEXT}</p></article></section></main>
    <aside><p>{ARTICLE_TEXT}</p></aside><footer>All rights reserved</footer>""",
    f"""<body><div><a href="/">Home</a> <a href="/a?b>c">About</a></div>
    <div><p>{ARTICLE_TEXT}</p><!-- <p>draft</p> --><p>{ARTICLE_TEXT}</p></div><div>Page 1</div></body>""",
    f"""<div class="wrapper"><ul class="main-menu"><li><a>One</a><li><a>Two</a></ul>
    <div class="post-content">{ARTICLE_TEXT}<br>{ARTICLE_TEXT}</div>
    <div class="sidebar"><h3>Archive</h3><p>{ARTICLE_TEXT}</p></div></div>""",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_content_model(generate_synthetic_pages(spark))


def test_marginals_match_enumeration():
    forest = parse_pages(
        ["<div><p>a<span class=x>b</span><ul><li>c</ul></div><nav>d</nav>"]
    )
    featurized = FeaturizedForest(forest, {"p": 24, "nav": 26})
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(28, 3))
    transitions = rng.normal(size=(3, 3, 3))

    nodes = np.arange(len(featurized.parent))
    node_marginals = np.zeros((len(nodes), 3))
    edge_marginals = np.zeros((len(nodes), 3, 3))
    for states in map(np.array, product(STATES, repeat=len(nodes))):
        edge_states = states[featurized.parent[1:]], states[1:]
        unary_score = weights[featurized.feature, states[featurized.feature_node]].sum()
        potential = np.exp(
            unary_score + transitions[(featurized.kind[1:], *edge_states)].sum()
        )
        node_marginals[nodes, states] += potential
        edge_marginals[(nodes[1:], *edge_states)] += potential
    for actual, expected in zip(
        featurized.marginals(weights, transitions), (node_marginals, edge_marginals)
    ):
        np.testing.assert_allclose(actual, expected / node_marginals[0].sum())


@pytest.mark.parametrize("page", HTML_LAYOUTS, ids=["semantic", "bare", "classes"])
def test_extracts_article_without_boilerplate(model, page):
    assert list(extract_main_texts([page], model)) == [(ARTICLE_TEXT * 2).strip()]


def test_handles_html_entities_inline_markup_and_whitespace(model):
    page = "<article><h1>A&amp;B</h1><p> 1 &lt; 2,\n\tb<b>ol</b>d &amp;lt; &#233; < x<p>z</article>"
    assert list(extract_main_texts([page], model)) == ["A&B 1 < 2, bold &lt; é < x z"]


def test_accuracy_on_held_out_pages(spark, model):
    pages = generate_synthetic_pages(spark, count=300, seed=1).withColumn(
        "expected", col("text")
    )
    assert with_main_text(pages, model).filter("text = expected").count() >= 0.93 * 300


def test_handles_edge_case_pages(spark, model):
    cases = [
        (None, ""),
        (None, ""),
        ("", ""),
        ("</p></div><script>never closed <p>", ""),
        (
            f"<article><p>{ARTICLE_TEXT}&#{'9' * 5000};<a href='",
            ARTICLE_TEXT + "\ufffd",
        ),
        ("<div>" * 3000 + f"<article><p>{ARTICLE_TEXT}", ARTICLE_TEXT.strip()),
        ("<article>" + f"<p>{ARTICLE_TEXT}" * 5000, (ARTICLE_TEXT * 5000).strip()),
    ]
    rows = [(page_id, page, 7) for page_id, (page, _) in enumerate(cases)]
    pages = table(spark, rows, "page_id long, html string, text int")
    actual = values(with_main_text(pages, model), "page_id", "text")
    assert [text for _, text in actual] == [text for _, text in cases]
    assert with_main_text(pages.limit(0), model).count() == 0


def test_model_without_training_pages_extracts_no_text(spark):
    model = fit_content_model(
        table(spark, [(None, "text")], "html string, text string")
    )
    assert list(extract_main_texts(HTML_LAYOUTS, model)) == [""] * len(HTML_LAYOUTS)


def test_job_extracts_article_from_every_page(spark, large_dir):
    expected = []
    for page_id, url, page in values(jobs.read_table(spark, large_dir, "pages")):
        article = re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", page)[1])
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert values(jobs.page_texts(spark, large_dir)) == expected
