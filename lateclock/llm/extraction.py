"""Extract the main text of web pages with a DOM tree model trained on labelled pages.

Training reads a bounded sample. Extraction parses each full page once and requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from lateclock.llm.dom import TEXT_TAG, Node, parse_page
from lateclock.llm.dom_features import FURNITURE, DomFeaturizer, mark_of
from lateclock.llm.texts import chunk_texts, sanitize_text
from lateclock.llm.training import bounded_sample
from lateclock.llm.tree_model import (
    Forest,
    fit_weights,
    join_trees,
    log_potentials,
    sum_product,
)
from lateclock.workspace import materialize, drop_materialized

CONTENT_THRESHOLD = 0.5
MAX_PAGES = 2_000

_CHUNK_BYTES = 1 << 18
_TREE_SCHEMA = (
    "parents array<int>, depths array<int>, features array<int>, salience array<double>, "
    "labels array<double>"
)


@dataclass(frozen=True)
class ExtractionModel:
    weights: np.ndarray

    def main_texts(
        self, pages: Sequence[str], featurizer: DomFeaturizer, threshold: float
    ) -> list[str]:
        parsed = [parse_page(html) for html in pages]
        forest = join_trees([featurizer.describe(*page) for page in parsed])
        marginals, _ = sum_product(log_potentials(self.weights, forest), forest)
        is_content = iter((marginals >= threshold).tolist())
        return [
            "\n".join(node.text for node in nodes if next(is_content) and node.text)
            for nodes, _ in parsed
        ]


def label_by_markup(pages_df: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Sample up to `max_pages` pages and derive weak labels (`html`, `main_text`) from the markup.

    A page is labelled if it has exactly one `<article>` outside boilerplate such as menus, sidebars
    and comments. `main_text` is that element's text without boilerplate, or null for other pages.
    """

    @arrow_udf("string")
    def extract_articles(pages: pa.Array) -> pa.Array:
        texts = [
            _extract_article_text(parse_page(html)[0]) for html in pages.to_pylist()
        ]
        return pa.array(texts, pa.string())

    sample_df = bounded_sample(
        pages_df.select("page_id", "html"), col("page_id"), max_pages
    )
    return sample_df.select(sanitize_text("html")).withColumn(
        "main_text", extract_articles("html")
    )


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = MAX_PAGES, max_nodes: int = 3_000
) -> ExtractionModel:
    """Train the model on pages (`html`) labelled with `main_text`, one text block per line.

    Uses at most `max_pages` distinct pages, skipping those with more than `max_nodes` nodes or a
    null `main_text`. With no training pages, the model keeps every block.
    """

    @arrow_udf(_TREE_SCHEMA)
    def featurize(pages: pa.Array, texts: pa.Array) -> pa.Array:
        featurizer, trees = DomFeaturizer(), []
        for html, main_text in zip(pages.to_pylist(), texts.to_pylist(), strict=True):
            nodes, title = parse_page(html)
            if len(nodes) > max_nodes:
                nodes = nodes[:1]
            tree = featurizer.describe(nodes, title)._asdict() | {
                "labels": _align_labels(nodes, main_text)
            }
            trees.append({name: values.ravel() for name, values in tree.items()})
        return pa.array(trees)

    train_df = (
        labelled_df.select(sanitize_text("html"), "main_text").dropna().distinct()
    )
    train_df = materialize(train_df, "labelled-pages")
    key = struct("html", "main_text")
    sample_df = bounded_sample(train_df, key, max_pages).withColumn(
        "place", xxhash64(key)
    )
    featurized = sample_df.select(
        "place", featurize("html", "main_text").alias("tree")
    ).toArrow()
    drop_materialized(train_df)
    trees, labels = [], []
    for tree in featurized.sort_by("place")["tree"]:
        parents, depths, features, salience, node_labels = (
            v.values.to_numpy() for v in tree.values()
        )
        if len(parents) > 1:
            trees.append(
                Forest(parents, depths, features.reshape(len(parents), -1), salience)
            )
            labels.append(node_labels)
    return ExtractionModel(fit_weights(trees, labels))


def extract_main_text(
    pages_df: DataFrame, model: ExtractionModel, threshold: float = CONTENT_THRESHOLD
) -> DataFrame:
    """Add a `text` column with the blocks whose marginal probability is at least `threshold`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. A line break element ends a block. Pages that are null, empty
    or have no content yield an empty string. Malformed HTML is parsed on a best-effort basis.
    """

    @arrow_udf("string")
    def extract_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        featurizer = DomFeaturizer()
        for chunk in chunk_texts(batches, _CHUNK_BYTES):
            yield pa.array(
                model.main_texts(chunk.to_pylist(), featurizer, threshold), pa.string()
            )

    return pages_df.withColumn("text", extract_text(sanitize_text("html")))


def _extract_article_text(nodes: Sequence[Node]) -> str | None:
    boilerplate = [False] * len(nodes)
    in_article = [False] * len(nodes)
    article_count = 0
    for idx, node in enumerate(nodes[1:], 1):
        boilerplate[idx] = (
            boilerplate[node.parent] or mark_of(node.tag, node.names) == FURNITURE
        )
        in_article[idx] = not boilerplate[idx] and (
            in_article[node.parent] or node.tag == "article"
        )
        article_count += in_article[idx] and node.tag == "article"
    blocks = [
        node.text
        for node, keep in zip(nodes, in_article, strict=True)
        if keep and node.text
    ]
    return "\n".join(blocks) if article_count == 1 and blocks else None


def _align_labels(nodes: Sequence[Node], main_text: str) -> np.ndarray:
    """Label the root, blocks aligned with `main_text` and their ancestors as 1, the rest as 0."""
    leaves = [idx for idx, node in enumerate(nodes) if node.tag == TEXT_TAG]
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matcher = SequenceMatcher(
        None, [nodes[leaf].text for leaf in leaves], lines, autojunk=False
    )
    labels = np.eye(1, len(nodes))[0]
    for start, _, size in matcher.get_matching_blocks():
        labels[leaves[start : start + size]] = 1
    for idx in range(len(nodes) - 1, 0, -1):
        labels[nodes[idx].parent] = max(labels[nodes[idx].parent], labels[idx])
    return labels
