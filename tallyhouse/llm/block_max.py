"""Exact top-k search by dot product in a block-max inverted index.

Examples get sequential ids and are split into blocks. Each term stores its postings and its maximum
weight per block (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011).
These maxima give an upper bound on the scores in a block, so a search scans blocks in descending
order of that bound and stops when no remaining block can contribute to the top k.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

BLOCK_EXAMPLES = 32

_INITIAL_BLOCKS = 4
_ROUNDING_TOLERANCE = 1e-12


class SparseVector(NamedTuple):
    """Distinct term ids in ascending order, with their positive weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """An inverted index of one or more sparse vectors with term ids below `term_count`."""

    def __init__(self, examples: Sequence[SparseVector], term_count: int) -> None:
        terms, weights = map(np.concatenate, zip(*examples))
        example_ids = np.repeat(
            np.arange(len(examples)), [len(example.terms) for example in examples]
        )
        term_order = np.argsort(terms, kind="stable")
        self._owners = example_ids[term_order]
        self._weights = weights[term_order]
        self._blocks = len(examples) // BLOCK_EXAMPLES + 1

        # A run holds the postings for one (term, block) pair.
        run_keys = (
            terms[term_order].astype(np.int64) * self._blocks
            + self._owners // BLOCK_EXAMPLES
        )
        run_starts = np.flatnonzero(np.diff(run_keys, prepend=-1))
        run_terms, self._run_blocks = np.divmod(run_keys[run_starts], self._blocks)
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._first_posting = np.append(run_starts, len(run_keys))
        self._first_run = np.searchsorted(run_terms, np.arange(term_count + 1))

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k example ids and scores by positive dot product; lower ids win ties."""
        runs, query_weights = _expand_ranges(
            self._first_run, query.terms, query.weights
        )
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(
            blocks, query_weights * self._run_maxima[runs], self._blocks
        )
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending_blocks):
            batch_blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            block_slots = np.full(self._blocks, -1)
            block_slots[batch_blocks] = np.arange(len(batch_blocks))
            in_batch = block_slots[blocks] >= 0
            postings, multipliers = _expand_ranges(
                self._first_posting, runs[in_batch], query_weights[in_batch]
            )
            posting_blocks, offsets = np.divmod(self._owners[postings], BLOCK_EXAMPLES)
            products = multipliers * self._weights[postings]
            batch_scores = np.bincount(
                block_slots[posting_blocks] * BLOCK_EXAMPLES + offsets, products
            )
            hits = np.flatnonzero(
                batch_scores >= scores[-1] if len(top_ids) == k else batch_scores
            )
            top_ids = np.append(
                top_ids,
                batch_blocks[hits // BLOCK_EXAMPLES] * BLOCK_EXAMPLES
                + hits % BLOCK_EXAMPLES,
            )
            scores = np.append(scores, batch_scores[hits])
            top_indices = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_indices]
            scores = scores[top_indices]
            batch_size = batch_size * 4
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + _ROUNDING_TOLERANCE >= scores[-1]
                ]
        return top_ids, scores


def _expand_ranges(
    offsets: np.ndarray, range_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all indices in the selected ranges, with each range's value repeated per index."""
    lengths = offsets[range_ids + 1] - offsets[range_ids]
    shifts = np.repeat(offsets[range_ids + 1] - lengths.cumsum(), lengths)
    return np.arange(len(shifts)) + shifts, np.repeat(values, lengths)
