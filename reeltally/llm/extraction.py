"""Extract the main text of web pages with a tree-structured conditional random field (CRF).

A DOM node is labelled *content* if it contains any main text. Edge potentials couple each node to
its parent, so a short line inside an article is kept, while a long comment inside a comments
section is dropped. The main text consists of the text blocks with marginal probability above 0.5.

Rows are processed independently, regardless of id or URL, and without a shuffle. Null or empty
HTML, or a page with no content, produces an empty string.
"""

import functools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from reeltally.llm import dom
from reeltally.llm.corpus import coalesce_to_empty
from reeltally.llm.runtime import Batches, Columns, iter_blocks, map_batches
from reeltally.llm.starter_pages import generate_synthetic_pages
from reeltally.llm.tree_crf import Forest, edge_marginals, fit_weights

MAX_TRAINING_PAGES = 1_000
NUM_SYNTHETIC_PAGES = 500

Page = list[dom.Node]


@dataclass(frozen=True)
class ContentModel:
    """A feature-to-id mapping and per-feature weights. Id 0 is reserved for unseen features."""

    numbers: dict[tuple, int]
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Iterable[tuple[str, str]]) -> "ContentModel":
        """Train on (HTML, main text) pairs, where the main text has one block per line."""
        labelled = [(dom.parse(html), text) for html, text in examples]
        if not labelled:
            raise ValueError("there are no labelled pages to train on")
        pages = [page for page, _ in labelled]
        feature_rows = (
            row for page in pages for row in dom.extract_node_features(page)
        )
        unique_features = dict.fromkeys(
            feature for row in feature_rows for feature in enumerate(row)
        )
        feature_ids = {
            feature: feature_id for feature_id, feature in enumerate(unique_features, 1)
        }
        labels = np.concatenate([_label_nodes(page, text) for page, text in labelled])
        return cls(
            feature_ids,
            fit_weights(
                _build_forest(pages, feature_ids), labels, len(feature_ids) + 1
            ),
        )

    def main_texts(self, htmls: Sequence[str]) -> list[str]:
        """Return the newline-joined content blocks of one or more pages, in document order."""
        pages = list(map(dom.parse, htmls))
        marginals = edge_marginals(_build_forest(pages, self.numbers), self.weights)[
            :, :, 1
        ].sum(axis=1)
        is_content = iter((marginals > 0.5).tolist())
        return [
            "\n".join(n.text for n in page if next(is_content) and n.text)
            for page in pages
        ]


def train_content_model(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ContentModel:
    """Train on at most ``max_pages`` rows of ``html`` and main ``text``, sampled by hash."""
    examples_df = labelled_df.select(
        coalesce_to_empty("html"), coalesce_to_empty("text")
    )
    return ContentModel.fit(
        examples_df.orderBy(xxhash64("html", "text")).take(max_pages)
    )


@functools.cache
def starter_model() -> ContentModel:
    """Return the default model, trained on the output of ``generate_synthetic_pages``."""
    return ContentModel.fit(generate_synthetic_pages(NUM_SYNTHETIC_PAGES))


def extract_main_text(
    pages_df: DataFrame, model: ContentModel | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``. Defaults to ``starter_model``."""
    model = model or starter_model()

    def extract_partition(batches: Batches) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            texts = model.main_texts(block["text"].to_pylist())
            yield {"page_id": block["page_id"], "url": block["url"], "text": texts}

    input_df = pages_df.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        coalesce_to_empty("html").alias("text"),
    )
    return map_batches(
        input_df, extract_partition, "page_id bigint, url string, text string"
    )


def _build_forest(pages: Sequence[Page], feature_ids: dict[tuple, int]) -> Forest:
    parents = []
    depths = []
    row_ids = []
    unique_rows = {}
    for page in pages:
        offset = len(parents)
        parents += [-1, *(offset + node.parent for node in page[1:])]
        depths += [node.depth for node in page]
        row_ids += [
            unique_rows.setdefault(row, len(unique_rows))
            for row in dom.extract_node_features(page)
        ]
    features = np.array(
        [
            [feature_ids.get(feature, 0) for feature in enumerate(row)]
            for row in unique_rows
        ]
    )
    return Forest(np.array(parents), np.array(depths), np.array(row_ids), features)


def _label_nodes(page: Page, main_text: str) -> np.ndarray:
    """Return 1 for text blocks aligned with the main text and for their ancestors, otherwise 0."""
    block_indices = [index for index, node in enumerate(page) if node.text]
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matcher = SequenceMatcher(
        None, [page[index].text for index in block_indices], lines, autojunk=False
    )
    labels = np.zeros(len(page), int)
    for start, _, size in matcher.get_matching_blocks():
        labels[block_indices[start : start + size]] = 1
    for index in range(len(page) - 1, 0, -1):
        labels[page[index].parent] |= labels[index]
    return labels
