"""Toxicity scoring with k-nearest neighbours, returning the labelled neighbours as evidence.

Texts are TF-IDF vectors, compared by exact cosine similarity through a block-max index. Abuse is
often a few words in a long text, so over the full vocabulary the nearest examples would simply be
those on the same topic. Features are therefore limited to words and stems that are more common in
texts labelled toxic (Yang and Pedersen, "A Comparative Study on Feature Selection in Text
Categorization", 1997), plus one out-of-vocabulary term for all other words. Document frequencies
are computed over the whole corpus.

Neighbours' votes are weighted by inverse distance. A logistic curve converts each vote into a
probability. It is fitted on out-of-fold votes, for which each example is held out of both feature
selection and the index.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df
from tallyhouse.llm.block_max import BlockMaxIndex, SparseVector
from tallyhouse.llm.columns import build_list_array, map_batches, named, sanitize_text
from tallyhouse.llm.sampling import balanced_sample
from tallyhouse.llm.simhash import simhash
from tallyhouse.sources.scratch import materialize

MAX_EXAMPLES = 16_000
NEIGHBOURS = 10
THRESHOLD = 0.7

_FOLDS = 5
# Most near-duplicates are within this Hamming distance, versus one in a million unrelated pairs.
_NEAR_DUPLICATE_BITS = 13
_STEM_LETTERS = 5
_OTHER_WORDS = "<other>"
# Candidate feature selection thresholds: minimum lift (frequency in toxic texts relative to clean
# ones) and minimum likelihood-ratio statistic, for p-values of 0.001, 0.0001 and 0.00001. They are
# tried in order until the held-out fraction of variance unexplained is within the threshold below.
_TERM_FILTERS = ((25, 10.83), (8, 15.14), (2, 19.51))
_GOOD_FIT_THRESHOLD = 0.1
_MIN_DISTANCE = 0.02
_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<example: long, cosine: double, toxic: double>>"
)
_EVIDENCE_TYPE = pa.struct(
    {"example": pa.int64(), "cosine": pa.float64(), "toxic": pa.float64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN classifier, with the slope and intercept that calibrate its votes."""

    terms: tuple[str, ...]
    calibration: tuple[float, float]
    _jury: Broadcast

    def judge(self, text: str = "text") -> Column:
        """Score each full text, returning a struct of `score` (0 to 1) and `evidence`.

        Evidence lists the nearest examples: key, cosine similarity and fraction of toxic labels.
        Examples with identical vectors are merged under their smallest key. A null text or one
        without words has no evidence and is scored as a vote of zero. If the model was fitted
        without labels, every score is 0.
        """
        terms, (slope, intercept), knn_bc = (
            pa.array(self.terms),
            self.calibration,
            self._jury,
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            votes, evidence = knn_bc.value.hear(
                _to_sparse_vectors(count_terms(texts, terms))
            )
            scores = _logistic(slope * votes + intercept)
            return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])

        return map_batches(sanitize_text(text), predict_batch, _PREDICTION_SCHEMA)

    def accepts(self, text: str = "text", threshold: float = THRESHOLD) -> Column:
        """Return whether a text scores below the threshold."""
        return self.judge(text)["score"] < threshold


def fit_toxicity_model(
    corpus: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    *,
    max_examples: int = MAX_EXAMPLES,
    neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` corpus documents labelled 0 or 1 in `labels`.

    Keys are integers. Other labels, null keys and keys missing from the corpus are ignored. Exact
    and near-duplicates with the same label count once. If a key has several texts, the one that
    sorts first is used. The model keeps every discriminative term in the examples, so its size is
    bounded by their texts.
    """
    texts = corpus.select(
        named(key).cast("long").alias("item"), sanitize_text(text).alias("text")
    )
    typed_labels = labels.select(
        named(key).cast("long").alias("item"),
        named(label).try_cast("int").alias("label"),
    )
    sample = balanced_sample(typed_labels.filter("label IN (0, 1)"), max_examples)
    examples = _deduplicate_examples(
        texts.join(F.broadcast(sample), "item")
        .groupBy(F.col("item").alias("example"), "label", "weight")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)))
    )
    terms, term_stats = _select_terms(examples)
    vocabulary = pa.array(terms)
    counts = map_batches(
        F.col("text"),
        lambda batch: count_terms(batch, vocabulary),
        "array<struct<term: int, count: int>>",
    ).alias("counts")
    idf = _compute_idf(texts.select(counts), len(terms))
    training_set = examples.select(
        "example", "label", "weight", "fold", counts
    ).toArrow()
    training_set = training_set.sort_by(
        [("example", "ascending"), ("label", "ascending")]
    )

    trials = []
    for thresholds in _TERM_FILTERS:
        weights = idf * (term_stats >= thresholds).all(axis=2).T
        trials.append(
            (*_cross_validate(training_set, weights, neighbours), weights[_FOLDS])
        )
        if trials[-1][0] <= _GOOD_FIT_THRESHOLD:
            break
    _, calibration, weights = min(trials, key=itemgetter(0))
    knn = KnnClassifier(training_set, weights, neighbours)
    return ToxicityModel(
        terms, calibration, corpus.sparkSession.sparkContext.broadcast(knn)
    )


def count_terms(texts: pa.Array, terms: pa.Array) -> pa.ListArray:
    """Return the term frequencies of each text. Term 0 counts out-of-vocabulary words."""
    text_ids, words, stems = _tokenize_and_stem(texts)
    word_ids = (
        pc.index_in(words.dictionary, terms).fill_null(0).take(words.indices).to_numpy()
    )
    stem_ids = pc.index_in(stems, terms).fill_null(0).take(words.indices).to_numpy()
    packed = np.append(
        text_ids * len(terms) + word_ids,
        (text_ids * len(terms) + stem_ids)[stem_ids > 0],
    )
    pairs, counts = np.unique(packed, return_counts=True)
    pair_text_ids, term_ids = np.divmod(pairs, len(terms))
    columns = [term_ids.astype(np.int32), counts.astype(np.int32)]
    items = pa.StructArray.from_arrays(columns, ["term", "count"])
    return build_list_array(np.bincount(pair_text_ids, minlength=len(texts)), items)


class KnnClassifier:
    """A k-NN classifier backed by a block-max index. Terms with zero `idf` weight are ignored."""

    def __init__(self, examples: pa.Table, idf: np.ndarray, neighbours: int) -> None:
        self._idf, self._neighbours = idf, neighbours
        vectors = [
            self._weighted(counts) for counts in _to_sparse_vectors(examples["counts"])
        ]
        rows_by_vector: dict[bytes, list[int]] = {}
        for row, vector in enumerate(vectors):
            if len(vector.terms):
                rows_by_vector.setdefault(_vector_to_bytes(vector), []).append(row)

        def get_top_term(rows: list[int]) -> tuple[int, float]:
            terms, weights = vectors[rows[0]]
            return terms[weights.argmax()], weights.max()

        # Blocks of similar examples have tight bounds, which lets a search skip more of them.
        groups = sorted(rows_by_vector.values(), key=get_top_term)
        labels = examples["label"].to_numpy()
        first_rows = [rows[0] for rows in groups]
        self._keys = examples["example"].to_numpy()[first_rows]
        self._shares = np.array([labels[rows].mean() for rows in groups])
        indexed = [vectors[row] for row in first_rows] or [
            SparseVector(np.empty(0, int), np.empty(0))
        ]
        self._index = BlockMaxIndex(indexed, len(idf))

    def hear(self, texts: Sequence[SparseVector]) -> tuple[np.ndarray, pa.Array]:
        """Return each text's weighted vote, from 0 (clean) to 1 (toxic), and its neighbours."""
        index_by_vector: dict[bytes, int] = {}
        votes, evidence, indices = [], [], []
        for vector in map(self._weighted, texts):
            indices.append(
                index_by_vector.setdefault(_vector_to_bytes(vector), len(votes))
            )
            if indices[-1] == len(votes):
                nearest, cosines = self._index.nearest(vector, self._neighbours)
                toxic_rates = self._shares[nearest]
                weights = 1 / (1 - cosines + _MIN_DISTANCE)
                votes.append(
                    weights @ toxic_rates / weights.sum() if len(nearest) else 0.0
                )
                columns = self._keys[nearest], cosines.clip(max=1), toxic_rates
                evidence.append(list(zip(*(column.tolist() for column in columns))))
        indices = np.array(indices, np.int64)
        return np.array(votes)[indices], pa.array(
            evidence, pa.list_(_EVIDENCE_TYPE)
        ).take(indices)

    def _weighted(self, counts: SparseVector) -> SparseVector:
        weights = (1 + np.log(counts.weights)) * self._idf[counts.terms]
        terms = counts.terms[weights > 0]
        weights = weights[weights > 0]
        return SparseVector(terms, weights / np.sqrt(weights @ weights))


def _vector_to_bytes(vector: SparseVector) -> bytes:
    return vector.terms.tobytes() + vector.weights.tobytes()


def _to_sparse_vectors(counts: pa.Array | pa.ChunkedArray) -> list[SparseVector]:
    ends = pc.list_value_length(counts).to_numpy().cumsum()
    terms, values = (
        np.split(part.to_numpy(), ends) for part in pc.list_flatten(counts).flatten()
    )
    return list(map(SparseVector, terms[:-1], values[:-1]))


def _tokenize_and_stem(
    texts: pa.Array,
) -> tuple[np.ndarray, pa.DictionaryArray, pa.Array]:
    """Return each word's text index, the lowercased words, and the stems of the distinct words.

    Whitespace-delimited chunks are deduplicated first, leaving far fewer to split on punctuation.
    """
    chunks = pc.ascii_split_whitespace(texts)
    encoded = chunks.flatten().dictionary_encode()
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+", " "
    )
    parts = pc.ascii_split_whitespace(cleaned)
    non_empty = pc.not_equal(parts.flatten(), "")
    lengths = np.bincount(
        parts.value_parent_indices().filter(non_empty), minlength=len(parts)
    )
    words = parts.flatten().filter(non_empty).dictionary_encode()
    word_ids = build_list_array(lengths, words.indices).take(encoded.indices)
    text_ids = (
        chunks.value_parent_indices().take(word_ids.value_parent_indices()).to_numpy()
    )
    stems = pc.utf8_replace_slice(words.dictionary, _STEM_LETTERS, 2**31 - 1, "*")
    return (
        text_ids,
        pa.DictionaryArray.from_arrays(word_ids.flatten(), words.dictionary),
        stems,
    )


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    text_ids, words, stems = _tokenize_and_stem(texts)
    terms = pa.concat_arrays([words.dictionary, stems]).dictionary_encode()
    term_ids = terms.indices.to_numpy().reshape(2, -1)[:, words.indices.to_numpy()]
    pairs, _ = np.unique(text_ids << 32 | term_ids, return_counts=True)
    lengths = np.bincount(pairs >> 32, minlength=len(texts))
    return build_list_array(lengths, terms.dictionary.take(pairs & 0xFFFFFFFF))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that have a near-duplicate with the same label and a smaller key.

    The input must be a bounded sample. Duplicates are not independent evidence: a cluster of toxic
    ones would make all their words look discriminative, outweighing the words that really are.
    """
    fingerprinted = materialize(examples.withColumn("fingerprint", simhash()))
    collected = (
        fingerprinted.select("example", "label", "fingerprint")
        .toArrow()
        .sort_by("example")
    )
    duplicates = []
    for label in (0, 1):
        same_label = collected.filter(pc.field("label") == label)
        hashes = same_label["fingerprint"].to_numpy().view(np.uint64)
        duplicates += [
            (key, label)
            for row, key in enumerate(same_label["example"].to_pylist())
            if (
                np.bitwise_count(hashes[:row] ^ hashes[row]) <= _NEAR_DUPLICATE_BITS
            ).any()
        ]
    duplicates_df = create_literal_df(
        examples.sparkSession, duplicates, "example long, label int"
    )
    return fingerprinted.join(
        F.broadcast(duplicates_df), ["example", "label"], "left_anti"
    )


def _select_terms(examples: DataFrame) -> tuple[tuple[str, ...], np.ndarray]:
    """Return the discriminative terms with their lift and likelihood-ratio statistics.

    The statistics are computed with each fold held out in turn, and finally over all folds.
    """

    def count_by_label_and_fold(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(
                F.expr(
                    f"count_if(label = {label} AND fold <> {fold}) AS n_{label}_{fold}"
                )
                for label in (0, 1)
                for fold in range(_FOLDS + 1)
            )
        )

    totals = count_by_label_and_fold(examples).first()
    fold_counts = [
        [(name, totals[name]) for name in (f"n_0_{fold}", f"n_1_{fold}")]
        for fold in range(_FOLDS + 1)
    ]
    stat_exprs = [
        f"array({_lift_sql(*counts)}, {_likelihood_ratio_sql(*counts)})"
        for counts in fold_counts
    ]
    predicates = [
        f"merit[0] >= {lift} AND merit[1] >= {llr}" for lift, llr in _TERM_FILTERS
    ]
    term_col = F.explode(
        map_batches(F.col("text"), _extract_distinct_terms, "array<string>")
    ).alias("term")
    selected = (
        count_by_label_and_fold(examples.select("label", "fold", term_col), "term")
        .selectExpr("term", f"array({', '.join(stat_exprs)}) AS merits")
        .filter(f"exists(merits, merit -> {' OR '.join(predicates)})")
        .withColumn("evidence", F.col("merits")[_FOLDS][1])
        .toArrow()
        .sort_by([("evidence", "descending"), ("term", "ascending")])
    )
    flat_stats = pc.list_flatten(selected["merits"], recursive=True).to_numpy()
    term_stats = np.append(np.full((_FOLDS + 1, 2), np.inf), flat_stats).reshape(
        -1, _FOLDS + 1, 2
    )
    return (_OTHER_WORDS, *selected["term"].to_pylist()), term_stats


def _likelihood_ratio_sql(clean: tuple[str, int], toxic: tuple[str, int]) -> str:
    """Build SQL for the likelihood-ratio statistic.

    Each class is given as (column counting texts with the term, total number of texts).
    """

    def log_likelihood_sql(hits: str, total: int) -> str:
        counts = hits, f"({total} - {hits})"
        return " + ".join(
            f"IF({n} > 0, {n} * ln(try_divide({n}, {total})), 0)" for n in counts
        )

    pooled = log_likelihood_sql(f"({clean[0]} + {toxic[0]})", clean[1] + toxic[1])
    return f"2 * ({log_likelihood_sql(*clean)} + {log_likelihood_sql(*toxic)} - ({pooled}))"


def _lift_sql(clean: tuple[str, int], toxic: tuple[str, int]) -> str:
    return f"nvl(try_divide({toxic[0]} * {clean[1]}, {clean[0]} * {toxic[1]}), double('inf'))"


def _cross_validate(
    examples: pa.Table, idf: np.ndarray, neighbours: int
) -> tuple[float, tuple[float, float]]:
    """Return the fraction of variance unexplained and the calibration, from out-of-fold votes."""
    folds, labels, weights = (
        examples[name].to_numpy() for name in ("fold", "label", "weight")
    )
    votes = np.zeros(len(examples))
    for fold in range(_FOLDS):
        knn = KnnClassifier(examples.filter(folds != fold), idf[fold], neighbours)
        votes[folds == fold] = knn.hear(
            _to_sparse_vectors(examples["counts"].filter(folds == fold))
        )[0]
    slope, intercept = _calibrate(votes, labels, weights)
    if labels.all() or not labels.any():
        return 0.0, (slope, intercept)
    errors = labels - _logistic(slope * votes + intercept)
    deviations = labels - np.average(labels, weights=weights)
    return weights @ errors**2 / (weights @ deviations**2), (slope, intercept)


def _compute_idf(counts: DataFrame, vocab_size: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all documents."""
    # Append a sentinel term to every document; its frequency is the total document count.
    doc_terms = counts.select(
        F.explode(F.array_append("counts.term", vocab_size)).alias("term")
    )
    frequencies = np.zeros(vocab_size + 1)
    for term, doc_count in doc_terms.groupBy("term").count().collect():
        frequencies[term] = doc_count
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _calibrate(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method. The weights correct for class-balanced sampling."""
    if not labels.any():
        return 0.0, -np.inf
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = _logistic(inputs @ coefficients)
        hessian = (inputs.T * weights * fitted * (1 - fitted)) @ inputs + 1e-6 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, inputs.T @ (weights * (targets - fitted)))
        coefficients += step / max(1, abs(step).max() / 4)
    return float(coefficients[0]), float(coefficients[1])
