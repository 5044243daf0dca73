"""Test DOM parsing, the tree model against brute force, and text extraction from synthetic pages."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lateclock.llm.dom import MAX_DEPTH, parse_page
from lateclock.llm.dom_features import ARTICLE, FURNITURE, DomFeaturizer, mark_of
from lateclock.llm.extraction import extract_main_text, fit_extractor, label_by_markup
from lateclock.llm.tree_model import (
    BUCKETS,
    Forest,
    join_trees,
    likelihood_gradient,
    log_potentials,
    sum_product,
)
from tests.llm.support import prose, with_conflicting_columns
from tests.support import assert_rows_equal

TREE = Forest(
    parents=np.array([-1, 0, 1, 1, 0, 4, 5]),
    depths=np.array([0, 1, 2, 2, 1, 2, 3]),
    features=np.random.default_rng(0).integers(0, 5, (7, 2)),
    salience=np.random.default_rng(1).random(7),
)
WEIGHTS = np.random.default_rng(2).normal(size=(BUCKETS, 3))
FRAGMENTS = (
    """<p> </p> <div> </div> <li> <td> <tr> </table> <h1> <a href=x> </a> <svg> <script>
    </script> <title> <!-- --> <![x]> <![CDATA[ <? </ < > &# &#x0; &amp text <br/> <b
    <x-y> </x-y> <span/hidden> </span>""".split()
)


def brute_force_probabilities(weights: np.ndarray) -> dict[tuple[int, ...], float]:
    """Compute the probability of every labelling of the tree directly from the potentials."""
    logits = log_potentials(weights, TREE)
    products = {}
    for states in itertools.product((0, 1), repeat=7):
        edges = [
            logits[n, states[p] if p >= 0 else 1] for n, p in enumerate(TREE.parents)
        ]
        products[states] = np.prod(
            np.exp(states * (edges + logits[:, 2])) / (1 + np.exp(edges))
        )
    return {
        states: product / sum(products.values()) for states, product in products.items()
    }


def made_up_page(seed: int) -> tuple[str, str]:
    """Generate a page's HTML and main text. Odd seeds use plain `div` elements with random classes."""
    rng = random.Random(seed)

    def make_text(max_words: int) -> str:
        return prose(rng.getrandbits(30), rng.randint(max_words // 3, max_words))

    def wrap(tag: str, css_class: str, inner_html: str) -> str:
        tag, css_class = (
            ("div", f"c{rng.getrandbits(20)}") if seed % 2 else (tag, css_class)
        )
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    blocks = [make_text(9)] + [make_text(90) for _ in range(rng.randint(3, 8))]
    links = (
        "<ul>"
        + "".join(f'<li><a href="/">{make_text(3)}</a>' for _ in range(4))
        + "</ul>"
    )
    comments = "".join(
        wrap("div", "comment", f"<b>{make_text(3)}</b><p>{make_text(60)}")
        for _ in range(3)
    )
    parts = [
        wrap("nav", "menu", links),
        wrap("div", "cookie-notice", make_text(20)),
        wrap("article", "post", f"<h1>{blocks[0]}</h1><p>" + "<p>".join(blocks[1:])),
        wrap("section", "comments", comments),
        wrap(
            "aside", "sidebar", f"<h3>{make_text(3)}</h3><p>{make_text(40)}</p>{links}"
        ),
        wrap("footer", "end", make_text(12)),
    ]
    return f"<title>{blocks[0]}</title>" + "".join(parts), "\n".join(blocks)


def make_pages_df(spark, pages):
    return spark.createDataFrame(enumerate(pages), "page_id long, html string")


@pytest.fixture(scope="module")
def model(spark):
    labelled = [*map(made_up_page, range(300)), (None, ""), ("<p>unknown", None)]
    return fit_extractor(
        spark.createDataFrame(labelled, "html string, main_text string")
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a <b>b</b>c<p> d\n\t&amp;&nbsp;&#x1F600;&lt;p&gt; ",
            ["a bc", "d & 😀<p>"],
        ),
        ('<script>x="</p>"</script>a<style>p{}</style><!-- <p>c -->b', ["ab"]),
        (
            "<div>a<ul><li>b<li>c</ul>d<br>e</div></div></p>f",
            ["a", "b", "c", "d", "e", "f"],
        ),
        ("<div>a<button>b<div>c</div>d</div>e<noscript><p>f</noscript>", ["a", "e"]),
        ("<![odd]>a&#" + "9" * 5000 + ";", ["a\ufffd"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("<P title='1>0' x=it's>1 < 2 <3<svg/>!</P><!-->b", ["1 < 2 <3!", "b"]),
        ("a" + "<a " * 200_000, ["a"]),
        ("a" + "<!-- " * 200_000, ["a"]),
    ],
    ids="inline invisible unbalanced controls hostile deep quoted open-tag open-comment".split(),
)
def test_parse_page_returns_visible_text_blocks(html, blocks):
    nodes, _ = parse_page(html)
    assert [node.text for node in nodes if node.text] == blocks
    assert max(node.depth for node in nodes) <= MAX_DEPTH + 1


@pytest.mark.parametrize(
    "html, blocks",
    [
        ('<p>a<span style="display: none">b<span>c</span>d</span> e', ["a e"]),
        (
            '<p>a <ins class="big adsbygoogle">b</ins><span class="comment">c</span>',
            ["a c"],
        ),
        ("<p>a<img hidden>b<span hidden>c<p>d", ["ab", "d"]),
        ('<div>a <a class="ad" href="/"><div>b</div>c</a>d</div>', ["a d"]),
    ],
    ids="nested advert left-open around-a-block".split(),
)
def test_parse_page_drops_inline_hidden_text_and_ads(html, blocks):
    assert [node.text for node in parse_page(html)[0] if node.text] == blocks


def test_custom_element_is_block_level_only_between_blocks():
    nodes, _ = parse_page("<site-menu>a</site-menu><p><x-b>b</x-b> c</p>d <x-b>e</x-b>")
    assert [node.text for node in nodes if node.text] == ["a", "b c", "d e"]
    assert (nodes[1].tag, nodes[1].names, nodes[3].parent) == ("div", "site-menu", 0)


def test_class_names_are_matched_by_word():
    cases = {
        FURNITURE: ["adbox", "usercomments", "topNav", "post related"],
        ARTICLE: ["maincontent", "post has-sidebar tag-social comments-open"],
        "": ["commentary", "shadow", "address", "x" * 100_000],
    }
    assert all(
        mark_of("div", name) == label
        for label, names in cases.items()
        for name in names
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_produces_valid_tree(fragments):
    tree = DomFeaturizer().describe(*parse_page("".join(fragments)))
    assert (tree.depths[1:] == tree.depths[tree.parents[1:]] + 1).all()


def test_marginals_match_brute_force():
    expected = sum(
        np.array(states) * p for states, p in brute_force_probabilities(WEIGHTS).items()
    )
    forest = join_trees([TREE, TREE])
    marginals, _ = sum_product(log_potentials(WEIGHTS, forest), forest)
    assert marginals == pytest.approx(np.tile(expected, 2))


def test_log_likelihood_gradient_matches_finite_differences():
    states = (1, 1, 0, 1, 0, 0, 1)
    gradient = likelihood_gradient(WEIGHTS, TREE, np.array(states, float))
    for index in itertools.product(range(5), range(3)):
        perturbed = WEIGHTS.copy()
        perturbed[index] += 1e-6
        delta = np.log(
            brute_force_probabilities(perturbed)[states]
            / brute_force_probabilities(WEIGHTS)[states]
        )
        assert gradient[index] == pytest.approx(delta / 1e-6, abs=1e-4)


def test_extracts_main_text_from_held_out_pages(spark, model):
    pages, texts = zip(*map(made_up_page, range(1000, 1060)), strict=True)
    actual = extract_main_text(make_pages_df(spark, pages), model)
    assert_rows_equal(actual["page_id", "text"], enumerate(texts))


def test_extraction_handles_empty_long_and_duplicate_pages(spark, model):
    blocks = [prose(seed, 40) for seed in range(5000)]
    comments = '<div class="comment"><b>a reader</b><p>' + prose(1, 50) + "</div>"
    long_page = f'<article><h1>{"<p>".join(blocks)}</article><section class="comments">{comments * 900}'
    pages = make_pages_df(
        spark, [None, "", "<script>only()</script>", long_page, long_page]
    )
    actual = extract_main_text(
        with_conflicting_columns(pages).withColumn("text", pages.page_id), model
    )
    assert_rows_equal(
        actual["page_id", "text"], enumerate(["", "", "", *["\n".join(blocks)] * 2])
    )


def test_label_by_markup_requires_exactly_one_article(spark):
    (semantic_html, text), (plain_html, _) = made_up_page(0), made_up_page(1)
    actual = label_by_markup(
        make_pages_df(spark, [semantic_html, plain_html, semantic_html * 2, None])
    )
    assert_rows_equal(actual.dropna(), [(semantic_html, text)])


def test_untrained_extractor_keeps_all_blocks(spark):
    untrained = fit_extractor(label_by_markup(make_pages_df(spark, [])))
    assert extract_main_text(make_pages_df(spark, []), untrained).isEmpty()
    assert (
        extract_main_text(make_pages_df(spark, ["<nav>a</nav>b"]), untrained)
        .first()
        .text
        == "a\nb"
    )
