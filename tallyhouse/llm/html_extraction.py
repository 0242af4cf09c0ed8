"""Main text extraction from HTML using gradient-boosted trees and constrained decoding on the DOM.

The model predicts the log-odds that each node contains main text from its subtree's text and link
density, its tag and attribute keywords, its depth, and its siblings and ancestors. Classifying
nodes independently could keep a paragraph inside a rejected sidebar, so decoding finds the most
likely labelling in which every kept node has a kept parent and every kept element has a kept child.

The model is only a few kilobytes. Pages are scored within their input partition, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.boosting import BoostedTrees
from tallyhouse.llm.columns import (
    iter_bounded_slices,
    build_list_array,
    map_batches,
    named,
    ship_package,
    sanitize_text,
)
from tallyhouse.llm.dom import DomForest
from tallyhouse.llm.layouts import generate_synthetic_pages

SYNTHETIC_PAGE_COUNT = 1_200
MAX_NODES = 80_000

_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class MainTextExtractor:
    """Boosted-tree classifier that separates main text nodes from boilerplate."""

    trees: BoostedTrees

    def main_text(self, html: str = "html") -> Column:
        """Extract the main text of each full page, one block per line in document order.

        Character references are decoded and whitespace within a block is collapsed. Malformed
        markup is parsed on a best-effort basis. Null or empty pages, and pages with no main text,
        return an empty string. Ties are resolved by dropping the node.
        """
        return map_batches(sanitize_text(html), self._extract, "string", _BATCH_BYTES)

    def _extract(self, pages: pa.Array) -> pa.Array:
        forest = DomForest(pages.to_pylist())
        keep_mask = decode(forest, self.trees.log_odds(forest.features())).tolist()
        page_spans = pairwise([*forest.roots.tolist(), len(keep_mask)])
        page_blocks = (
            compress(forest.text[start:end], keep_mask[start:end])
            for start, end in page_spans
        )
        return pa.array(
            ["\n".join(filter(None, blocks)) for blocks in page_blocks], pa.string()
        )


def fit_extractor(
    pages: DataFrame,
    html: str = "html",
    main_text: str = "main_text",
    max_nodes: int = MAX_NODES,
) -> MainTextExtractor:
    """Fit an extractor on up to `max_nodes` nodes, sampled by hash from labelled pages.

    A node is labelled positive if a text block in its subtree matches a line of `main_text`. Pages
    with a null `main_text` are ignored. Raises `ValueError` if there are no labelled pages.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for html_slice in iter_bounded_slices(batch["html"], _BATCH_BYTES):
                yield _label_nodes(batch.slice(start, len(html_slice)))
                start += len(html_slice)

    ship_package(pages.sparkSession)
    training_pages = pages.select(
        sanitize_text(html).alias("html"), named(main_text).alias("main_text")
    )
    sample = (
        training_pages.filter("main_text IS NOT NULL")
        .withColumn("page", F.xxhash64("html"))
        .mapInArrow(
            label_batches, "page long, node long, features array<float>, label boolean"
        )
        .orderBy(F.xxhash64("page", "node"))
        .limit(max_nodes)
        .toArrow()
    )
    if not len(sample):
        raise ValueError("There are no labelled pages to learn from")
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
    return MainTextExtractor(
        BoostedTrees.fit(features.T.copy(), sample["label"].to_numpy())
    )


def default_extractor(spark: SparkSession) -> MainTextExtractor:
    """An extractor that needs no labelled pages, as it is fitted on composed ones."""
    return fit_extractor(generate_synthetic_pages(spark, SYNTHETIC_PAGE_COUNT))


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return the mask of nodes to keep that maximizes total log-odds under the tree constraints."""
    is_element = np.array([not text for text in forest.text])
    # Track each subtree's optimal gain if its root is kept, and the highest gain of any child.
    gain = log_odds.copy()
    best_child_gain = np.where(is_element, -np.inf, 0)
    for level in reversed(forest.levels):
        gain[level] += np.minimum(best_child_gain[level], 0)
        np.add.at(gain, forest.parent[level], np.maximum(gain[level], 0))
        np.maximum.at(best_child_gain, forest.parent[level], gain[level])
    gain[forest.roots] += np.minimum(best_child_gain[forest.roots], 0)
    keep_mask = gain > 0
    for level in forest.levels:
        parents = forest.parent[level]
        keep_mask[level] = keep_mask[parents] & (
            keep_mask[level] | (gain[level] == best_child_gain[parents])
        )
    return keep_mask


def _label_nodes(pages: pa.RecordBatch) -> pa.RecordBatch:
    forest = DomForest(pages["html"].to_pylist())
    page_idx = np.cumsum(forest.depth == 0) - 1
    main_lines = [
        set(text.split("\n")) - {""} for text in pages["main_text"].to_pylist()
    ]
    is_main = np.array(
        [text in main_lines[idx] for text, idx in zip(forest.text, page_idx)]
    )
    features = forest.features()
    return pa.record_batch(
        {
            "page": pages["page"].take(page_idx),
            "node": np.arange(len(page_idx)) - forest.roots[page_idx],
            "features": build_list_array(
                np.full(len(page_idx), len(features)), features.T.ravel()
            ),
            "label": forest.subtree_sums(is_main) > 0,
        }
    )
