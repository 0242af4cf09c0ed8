"""Language identification with string kernels.

The kernel of two texts is the number of character n-grams (up to length four) they share, divided
by the geometric mean of their n-gram counts. This is the normalized blended-spectrum presence
kernel of Ionescu et al., "Can characters reveal your native language?" (2014). A one-vs-rest ridge
regression is fitted per language. The Nystrom approximation restricts the regressions to kernels
against a few landmark texts, so tasks only need to sum small matrices.

A text's scores are the product of its presence vector, the landmark presence matrix and the
coefficients. The last two are premultiplied, leaving one matrix product per batch of texts.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    iter_bounded_slices,
    build_list_array,
    map_batches,
    named,
    sanitize_text,
)
from tallyhouse.llm.sampling import balanced_sample

UNDETERMINED = "und"
MAX_EXAMPLES = 8_000
LANDMARKS = 384
RIDGE = 0.03
MIN_SCORE = 0.2

_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PRODUCT_ROWS = 64
_PRODUCT_CELLS = 1 << 22
_TRAINING_TASKS = 8
_PREDICTION_SCHEMA = "lang string, score double"

type _Rows = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier with a per-language weight for each landmark n-gram."""

    languages: tuple[str, ...]
    _tables: Broadcast

    def predict(self, text: str = "text") -> Column:
        """Return a struct with the most likely `lang` of each full text and its `score` in [0, 1].

        Texts that are null or contain no letters get `und` with score 0, as do all texts if the
        training set was empty. Ties are broken alphabetically. A text in an unseen language is
        still assigned a known language, but with a low score.
        """
        labels = np.array([*self.languages, UNDETERMINED])
        tables = self._tables

        def predict_batch(texts: pa.Array) -> pa.Array:
            ngram_index, weights = tables.value
            ngram_sets = [gram_set(doc) for doc in texts.to_pylist()]
            raw_scores = _multiply_presence_vectors(
                ngram_sets, ngram_index, weights.__getitem__
            )
            has_letters = np.array([len(ngrams) > 0 for ngrams in ngram_sets])
            label_scores = np.column_stack(
                [raw_scores, np.where(has_letters, -np.inf, np.inf)]
            )
            scores = raw_scores.max(axis=1, initial=0).clip(max=1)
            return pa.StructArray.from_arrays(
                [labels[label_scores.argmax(1)], scores], ["lang", "score"]
            )

        return map_batches(sanitize_text(text), predict_batch, _PREDICTION_SCHEMA)

    def accepts(self, text: str = "text", min_score: float = MIN_SCORE) -> Column:
        """Return whether each text is in a known language; false if it is null or has no letters."""
        prediction = self.predict(text)
        return (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)


def fit_language_model(
    examples: DataFrame,
    text: str = "text",
    language: str = "lang",
    *,
    max_examples: int = MAX_EXAMPLES,
    landmarks: int = LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Fit a model on up to `max_examples` full texts, sampled evenly across languages.

    Rows with a null text or language, or with no letters, are ignored. Duplicates count once.
    """
    sc = examples.sparkSession.sparkContext
    labelled = examples.select(
        sanitize_text(text).alias("item"), named(language).cast("string").alias("label")
    )
    sample = balanced_sample(labelled, max_examples).filter(
        F.col("item").rlike(r"\p{L}")
    )
    languages = tuple(
        sorted(row.label for row in sample.select("label").distinct().collect())
    )
    ngrams_col = map_batches(F.col("item"), _extract_ngram_lists, "array<int>").alias(
        "grams"
    )

    rank_in_label = (
        F.row_number().over(Window.partitionBy("label").orderBy("draw")).alias("turn")
    )
    landmark_rows = (
        sample.select("draw", rank_in_label).orderBy("turn", "draw").take(landmarks)
    )
    landmark_sample = sample.filter(
        F.col("draw").isin([row.draw for row in landmark_rows])
    ).select("draw", ngrams_col)
    landmark_ngrams = [
        ngrams.values.to_numpy()
        for ngrams in landmark_sample.toArrow().sort_by("draw")["grams"]
    ]
    basis = Landmarks(landmark_ngrams)

    equations = _compute_normal_equations(sample, languages, sc.broadcast(basis))
    coefficients = _solve_ridge(
        basis.kernel(landmark_ngrams),
        *np.hsplit(equations, [len(landmark_ngrams)]),
        ridge,
    )
    return LanguageModel(
        languages, sc.broadcast((basis.column_of, basis.fold(coefficients)))
    )


def gram_set(text: str) -> np.ndarray:
    """Return a text's sorted, distinct n-gram hashes, or an empty array if it has no letters.

    Hashing is case-insensitive and treats all non-letter characters as the same character.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    code_points = code_points * _build_letter_mask().take(code_points)
    if not code_points.any():
        return np.empty(0, np.int32)
    hashes = [(code_points + 1) * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ code_points[length:]) * _HASH_MULTIPLIER)
    ngrams = (np.concatenate(hashes) >> (32 - _HASH_BITS)).view(np.int32)
    ngrams.sort()
    return ngrams[np.append(True, ngrams[1:] != ngrams[:-1])]


class Landmarks:
    """Bit-packed presence matrix with one row per landmark n-gram and one bit per landmark."""

    def __init__(self, landmark_ngrams: Sequence[np.ndarray]) -> None:
        in_vocabulary = np.zeros(1 << _HASH_BITS, bool)
        for ngrams in landmark_ngrams:
            in_vocabulary[ngrams] = True
        # Row 0 stays all zeros and is reserved for out-of-vocabulary n-grams.
        self.column_of = np.cumsum(in_vocabulary, dtype=np.int32) * in_vocabulary
        self._bits = np.zeros(
            (in_vocabulary.sum() + 1, len(landmark_ngrams) // 8 + 1), np.uint8
        )
        for idx, ngrams in enumerate(landmark_ngrams):
            self._bits[self.column_of[ngrams], idx // 8] |= 128 >> idx % 8
        self._scales = _compute_inverse_norms(landmark_ngrams)

    def kernel(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the kernel between each n-gram set and each landmark."""
        return (
            _multiply_presence_vectors(texts, self.column_of, self._presence)
            * self._scales
        )

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to per-n-gram weights."""
        scaled = coefficients * self._scales[:, None]
        rows = np.arange(len(self._bits))
        chunks = np.array_split(rows, self._bits.size * 8 // _PRODUCT_CELLS + 1)
        return np.vstack([self._presence(chunk) @ scaled for chunk in chunks])

    def _presence(self, rows: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._bits[rows], axis=1, count=len(self._scales)).astype(
            np.float32
        )


@cache
def _build_letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _extract_ngram_lists(texts: pa.Array) -> pa.Array:
    ngram_sets = [gram_set(text) for text in texts.to_pylist()]
    return build_list_array(
        [len(ngrams) for ngrams in ngram_sets], np.concatenate(ngram_sets)
    )


def _compute_inverse_norms(texts: Sequence[np.ndarray]) -> np.ndarray:
    return np.array([max(1, len(ngrams)) ** -0.5 for ngrams in texts])


def _multiply_presence_vectors(
    texts: Sequence[np.ndarray], ngram_index: np.ndarray, get_rows: _Rows
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by the matrix accessed via `get_rows`.

    Each batch is densified over only the n-grams that occur in it.
    """
    oov_row = get_rows(np.zeros(1, np.int32))
    result = np.zeros((len(texts), oov_row.shape[1]))
    chunk_size = _PRODUCT_CELLS // max(_PRODUCT_ROWS, oov_row.shape[1])
    for start in range(0, len(texts), _PRODUCT_ROWS):
        batch = [
            ngram_index.take(ngrams) for ngrams in texts[start : start + _PRODUCT_ROWS]
        ]
        is_active = np.bincount(np.concatenate(batch)) > 0
        active_columns = np.flatnonzero(is_active)
        dense_index = np.cumsum(is_active) - 1
        presence = np.zeros((len(batch), len(active_columns)), bool)
        for row, columns in zip(presence, batch, strict=True):
            row[dense_index.take(columns)] = True
        for offset in range(0, len(active_columns), chunk_size):
            chunk = presence[:, offset : offset + chunk_size].astype(oov_row.dtype)
            result[start : start + len(batch)] += chunk @ get_rows(
                active_columns[offset : offset + chunk_size]
            )
    return result * _compute_inverse_norms(texts)[:, None]


def _compute_normal_equations(
    sample: DataFrame, languages: Sequence[str], basis: Broadcast
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the example-landmark kernel matrix and Y the one-hot labels."""
    n_landmarks = basis.value.kernel([]).shape[1]
    shape = n_landmarks, n_landmarks + len(languages)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for texts in iter_bounded_slices(batch["item"]):
                kernel = basis.value.kernel(
                    [gram_set(text) for text in texts.to_pylist()]
                )
                slice_labels, labels = np.split(labels, [len(texts)])
                total += kernel.T @ np.hstack(
                    [kernel, slice_labels[:, None] == np.array(languages)]
                )
        yield pa.record_batch({"total": [total.tobytes()]})

    repartitioned = sample.select("item", "label").repartition(_TRAINING_TASKS)
    partial_sums = repartitioned.mapInArrow(
        aggregate_partition, "total binary"
    ).collect()
    return sum(
        (np.frombuffer(row.total).reshape(shape) for row in partial_sums),
        np.zeros(shape),
    )


def _solve_ridge(
    landmark_kernel: np.ndarray, gram: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve for landmark coefficients in a whitened basis, which is stable for similar landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    normal_matrix = whitening.T @ gram @ whitening + ridge * np.eye(whitening.shape[1])
    return whitening @ np.linalg.solve(normal_matrix, whitening.T @ targets)
