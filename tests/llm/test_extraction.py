"""Tests for tree CRF inference against brute force, and for text extraction on unseen pages."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from reeltally.llm import dom
from reeltally.llm.corpus import read_pages
from reeltally.llm.extraction import (
    extract_main_text,
    starter_model,
    train_content_model,
)
from reeltally.llm.starter_pages import generate_synthetic_pages
from reeltally.llm.tree_crf import Forest, edge_marginals
from tests.llm.support import generate_text
from tests.support import make_dataframe, collect_sorted_rows

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
CHATTER = generate_text(3, 120)

# Synthetic pages with different layouts and the same main text.
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><a href=/>Home</a></nav></header><main><article>
        <header><h1>Title</h1></header><p>{FIRST}<aside>Read this too</aside><p>Yes.<p>{SECOND}
        <footer>Tags</footer><section class=comments><article><p>{CHATTER}</article></section>
        </article></main><footer>{CHATTER}</footer>""",
    "class names": f"""<div id=cookieBar>We use cookies.</div><div class="page has-sidebar">
        <div class=post><h1>Title</h1><div class=post-body>{FIRST}<br><br>Yes.<br>
        <span class=sponsored>Buy now</span>{SECOND}</div></div><div class=sidebar><p>About us</div>
        <ol class=comment-list><li><div class=content><p>{CHATTER}</div></ol></div>
        <form><label>Your address</label><input></form>""",
    "no names": f"""<div><a href=/>Home</a> | <a href=/>News</a></div><div><div><h1>Title</h1>
        <p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p></div><div><h3>More</h3><ul><li><a href=/>Other
        story</a></ul></div></div><div>Made by us in the year 2020</div>""",
    "only divs": f"""<div><a href=/>Home</a> <a href=/>About</a></div><div><div>Title</div>
        <div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div></div><div>Made by us</div>""",
    "table": f"""<table><tr><td><a href=/>Home</a> | <a href=/>News</a><tr><td><a href=/>One</a><br>
        <a href=/>Two</a><td><h2>Title</h2>{FIRST}<br><br>Yes.<br>{SECOND}<tr><td>Made by us""",
    "misleading names": f"""<form><main><article class="post tag-social"><h1>Title</h1><p>{FIRST}
        <h2 id=related-work><span class=comment>Yes.</span></h2><p>{SECOND}</article><section>
        <h2>More</h2><article><h3><a href=/>Other</a></h3><p>A teaser</article></section></main>""",
}


def test_edge_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, 4, -1, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    node_types = rng.integers(6, size=8)
    forest = Forest(parents, depths, node_types, rng.integers(5, size=(6, 3)))
    weights = rng.normal(size=(5, 2, 2))
    potentials = weights[forest.features[node_types]].sum(axis=1)
    expected = np.zeros((8, 2, 2))
    for states in product((0, 1), repeat=8):
        indices = np.arange(8), np.array([*states, 1])[parents], states
        expected[indices] += np.exp(potentials[indices].sum())
    assert edge_marginals(forest, weights) == pytest.approx(
        expected / expected[0].sum()
    )


def test_parser_decodes_entities_and_drops_non_content_elements():
    page = """<title>No</title><script>var t = "</p>";</script><p>a <b>b</b>c&amp;&#233;\n&nbsp; d
        <span hidden>no</span><button>no</button>e<!-- no --><p><i>f<br>g<ul><li>h<li>i</ul>j"""
    assert [node.text for node in dom.parse(page) if node.text] == [
        "a bc&é d e",
        *"fghij",
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_keeps_short_content_and_removes_long_boilerplate(layout):
    assert starter_model().main_texts([LAYOUTS[layout]]) == [
        f"Title\n{FIRST}\nYes.\n{SECOND}"
    ]


def test_page_without_main_content_returns_empty_text():
    pages = ["", "<nav><a href=/>Home</a></nav><footer>Made by us</footer>"]
    assert starter_model().main_texts(pages) == ["", ""]


def test_accuracy_on_held_out_pages():
    pages, texts = zip(*generate_synthetic_pages(300, seed=1))
    actual, expected = (
        {
            (page_index, line)
            for page_index, text in enumerate(results)
            for line in text.split("\n")
        }
        for results in (starter_model().main_texts(pages), texts)
    )
    assert len(actual & expected) >= 0.98 * max(len(actual), len(expected))


def test_extracts_exact_article_text_from_generated_pages(spark, data_root):
    def extract_article(page: str) -> str:
        parts = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages_df = read_pages(spark, str(data_root / "sf0.01"))
    expected = [
        (page_id, url, extract_article(page))
        for page_id, url, page in collect_sorted_rows(pages_df)
    ]
    assert collect_sorted_rows(extract_main_text(pages_df)) == expected


def test_trained_model_generalizes_from_labels(spark):
    def make_page(seed: int) -> tuple[int, str, str, str]:
        main_text = generate_text(seed, 5 + seed)
        boilerplate = generate_text(100 + seed, 50)
        return (
            seed,
            "",
            f"<article><p>{boilerplate}</article><aside><p>{main_text}</aside>",
            main_text,
        )

    schema = "page_id bigint, url string, html string, text string"
    model = train_content_model(
        make_dataframe(spark, map(make_page, range(30)), schema), max_pages=20
    )
    held_out_df = make_dataframe(spark, map(make_page, range(30, 40)), schema)
    assert collect_sorted_rows(
        extract_main_text(held_out_df, model)
    ) == collect_sorted_rows(held_out_df.drop("html"))


MARKUP = """<p> </p> <div> </div> <b> </b> <a> <li> <td> <tr> <svg> </svg> <h1> <br/> <p/>
    <![ <!-- &# < x"""


@hypothesis_settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*MARKUP.split(), " ", "<i class=ad>", "<p hidden>"]),
        max_size=30,
    )
)
def test_handles_malformed_markup(parts):
    (text,) = starter_model().main_texts(["".join(parts)])
    assert text == "\n".join(
        " ".join(line.split()) for line in text.split("\n") if line
    )


def test_deep_and_wide_pages_are_not_truncated():
    deep_page = "<div>" * 5_000 + f"<article><h1>Title</h1><p>{FIRST}&#{'9' * 5_000};"
    wide_page = "<nav><a>Home</a></nav><article>" + "<p>One more line.</p>" * 20_000
    texts = starter_model().main_texts([deep_page, wide_page])
    assert texts == [f"Title\n{FIRST}�", "\n".join(["One more line."] * 20_000)]


@pytest.mark.parametrize("opening", ["<a ", "<!--"])
def test_unterminated_markup_is_dropped_in_one_pass(opening):
    page = f"<article><p>{FIRST}</p>{opening * 100_000}"
    assert starter_model().main_texts([page]) == [FIRST]
