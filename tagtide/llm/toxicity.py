"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

Each text's score is a weighted sum of its sparse term features. The weights are shared across ordered thresholds:
``P(grade > k) = sigmoid(score - threshold[k])``. Terms are the case-folded words and their five-letter stems.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tagtide.llm.arrays import to_list_array, offsets_to_parent_indices
from tagtide.llm.bounded import bounded_sample
from tagtide.llm.optimize import minimize
from tagtide.llm.texts import document_id, sanitize_text
from tagtide.llm.words import WordEncodingCache, split_on_whitespace
from tagtide.llm.workers import cache_per_worker, with_computed_columns
from tagtide.workspace import materialize

MAX_EXAMPLES = 40_000
MAX_TERMS = 1_000

# Kana and Han are written without spaces, so each character counts as one word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[{_CJK_RANGES}]|[^\W{_CJK_RANGES}]+")
_STEM_LETTERS = 5
_TERM_BITS = 40
_CUE_MIN_TOXIC_SHARE = 0.9
_CUE_MIN_DOCUMENTS = 3


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ``weights`` for the hashed ``terms`` and ``thresholds`` between adjacent ``grades``."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability distribution over grades for each score."""
        return np.diff(_sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents and return their ``grade``, ``terms`` and ``counts``.

    ``labels`` has a ``doc_id`` and an integer ``grade``, where 0 is non-toxic. Labels with a null field or no matching
    document are ignored. Documents are deduplicated by id, keeping the maximum grade and the maximum text.
    """
    texts = docs.select(document_id(), sanitize_text().alias("text"))
    grades = (
        labels.filter("grade IS NOT NULL")
        .groupBy(document_id())
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    sampled_labels = bounded_sample(
        grades.join(texts.select("doc_id").distinct(), "doc_id"), max_examples, "doc_id"
    )
    sample = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
    )
    get_encoder = cache_per_worker(
        docs.sparkSession,
        lambda: WordEncodingCache(lambda words: map(_hash_terms, words), "i8"),
    )

    def extract_features(texts: pa.Array) -> list:
        _, rows, terms, counts = _count_terms(texts, get_encoder())
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return [to_list_array(offsets, terms), to_list_array(offsets, counts)]

    schema = "terms ARRAY<BIGINT>, counts ARRAY<BIGINT>"
    return materialize(
        with_computed_columns(sample, extract_features, schema, F.col("text")).drop(
            "text"
        ),
        "examples",
    )


def refine_grades(examples: DataFrame, n_levels: int = 3) -> DataFrame:
    """Convert binary labels to ordinal grades: 0 is unchanged, and toxic examples get 1 to ``n_levels``.

    Cues are terms that occur almost exclusively in toxic examples. Toxic examples are bucketed into quantiles by
    their number of cue occurrences. Manually graded examples do not need this step.
    """
    cue_stats = _compute_term_stats(examples, 0).filter(
        (F.col("holders") >= _CUE_MIN_DOCUMENTS)
        & (F.col("share") >= _CUE_MIN_TOXIC_SHARE)
    )
    cues = [
        row.term
        for row in cue_stats.orderBy(F.desc("holders"), "term")
        .limit(MAX_TERMS)
        .collect()
    ]
    if not cues:
        return examples
    cue_counts = F.zip_with(
        "terms",
        "counts",
        lambda term, count: F.when(term.isin(cues), count).otherwise(0),
    )
    with_cue_totals = examples.withColumn(
        "uses", F.aggregate(cue_counts, F.lit(0).cast("long"), lambda acc, x: acc + x)
    )
    cutoffs = with_cue_totals.filter("grade > 0").approxQuantile(
        "uses", [level / n_levels for level in range(1, n_levels)], 0
    )
    level = sum(((F.col("uses") > cutoff).cast("int") for cutoff in cutoffs), F.lit(1))
    return with_cue_totals.withColumn(
        "grade", F.when(F.col("grade") > 0, level).otherwise(0)
    ).drop("uses")


def fit_severity(
    examples: DataFrame, max_terms: int = MAX_TERMS, l1: float = 0.3, l2: float = 0.05
) -> SeverityModel:
    """Fit the model with an elastic net penalty on the ``max_terms`` terms most associated with toxic examples.

    Feature selection runs in Spark, so at most ``max_terms`` counts per example are collected to the driver. If all
    examples have the same grade, the model always predicts it; with no examples, it always predicts 0.
    """
    grade_counts = dict(examples.groupBy("grade").count().collect())
    grades = np.array(sorted(grade_counts) or [0])
    if len(grades) == 1:
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(0), grades)
    # Likelihood-ratio test of the toxic rate among examples containing a term against the overall toxic rate.
    base_rate = 1 - grade_counts[grades[0]] / sum(grade_counts.values())
    rate = F.col("share")
    kl_divergence = rate * F.log(rate / base_rate) + F.coalesce(
        (1 - rate) * F.log((1 - rate) / (1 - base_rate)), F.lit(0.0)
    )
    term_stats = _compute_term_stats(examples, int(grades[0])).filter(rate > base_rate)
    top_terms = term_stats.orderBy(
        F.desc(kl_divergence * F.col("holders")), "term"
    ).limit(max_terms)
    terms = np.array(sorted(row.term for row in top_terms.collect()), np.int64)

    selected_counts = F.filter(
        F.arrays_zip("terms", "counts"),
        lambda entry: entry["terms"].isin(terms.tolist()),
    )
    table = (
        examples.select("doc_id", "grade", selected_counts.alias("used"))
        .toArrow()
        .sort_by("doc_id")
    )
    term_counts = table["used"].combine_chunks()
    hashes, counts = (column.to_numpy() for column in term_counts.flatten().flatten())
    features = (
        offsets_to_parent_indices(term_counts.offsets.to_numpy()),
        np.searchsorted(terms, hashes),
        np.log1p(counts),
    )
    loss_fn = _make_ordinal_loss(
        *features, np.searchsorted(grades, table["grade"].to_numpy()), len(terms), l2
    )
    initial_params = np.zeros(len(terms) + len(grades) - 1)
    weights, threshold_params = np.split(
        minimize(
            loss_fn, initial_params, l1 * (np.arange(len(initial_params)) < len(terms))
        ),
        [len(terms)],
    )
    return SeverityModel(
        terms[weights != 0],
        weights[weights != 0],
        _decode_thresholds(threshold_params),
        grades,
    )


def score_severity(
    docs: DataFrame, model: SeverityModel, toxic_threshold: float = 0.5
) -> DataFrame:
    """Score each row's full text without a shuffle, adding these columns:

    - ``expected_severity`` and ``grade``: the mean and median predicted grade.
    - ``toxic_probability``: the probability of a grade above 0.
    - ``toxic``: whether that probability is at least ``toxic_threshold``.

    Null text or text with no words gets grade 0 with probability 1. Duplicate rows get identical scores.
    """

    def build_encoder(terms: np.ndarray) -> WordEncodingCache:
        term_to_index = {term: index for index, term in enumerate(terms.tolist())}
        return WordEncodingCache(
            lambda words: (
                [term_to_index[t] for t in _hash_terms(word) if t in term_to_index]
                for word in words
            ),
            "i8",
        )

    get_encoder = cache_per_worker(docs.sparkSession, build_encoder, model.terms)

    def score_batch(texts: pa.Array) -> list:
        n_words, rows, term_indices, counts = _count_terms(texts, get_encoder())
        scores = np.bincount(
            rows, model.weights[term_indices] * np.log1p(counts), len(texts)
        )
        probs = model.probabilities(scores)
        has_words = n_words > 0
        median = model.grades[(probs.cumsum(axis=1) > 0.5).argmax(axis=1)]
        toxic_prob = probs @ (model.grades > 0) * has_words
        return [
            probs @ model.grades * has_words,
            median * has_words,
            toxic_prob,
            toxic_prob >= toxic_threshold,
        ]

    schema = (
        "expected_severity DOUBLE, grade INT, toxic_probability DOUBLE, toxic BOOLEAN"
    )
    return with_computed_columns(docs, score_batch, schema, sanitize_text())


def drop_toxic(
    docs: DataFrame, model: SeverityModel, toxic_threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that ``score_severity`` flags as toxic and return the rest unchanged."""
    nested_docs = docs.select(F.struct("*").alias("document"), "text")
    return (
        score_severity(nested_docs, model, toxic_threshold)
        .filter("NOT toxic")
        .select("document.*")
    )


def _hash_terms(token: str) -> list[int]:
    words = _WORD.findall(token.casefold())
    stems = [f"{word[:_STEM_LETTERS]}-" for word in words if len(word) >= _STEM_LETTERS]
    return [
        xxh3_64_intdigest(term.encode()) >> (64 - _TERM_BITS) for term in words + stems
    ]


def _count_terms(texts: pa.Array, encoder: WordEncodingCache) -> tuple[np.ndarray, ...]:
    """Return the word count per text, then the rows, terms and counts of the sparse document-term matrix."""
    words = split_on_whitespace(texts)
    terms, offsets = encoder(words)
    packed_keys, counts = np.unique(
        offsets_to_parent_indices(offsets) << _TERM_BITS | terms, return_counts=True
    )
    return (
        np.diff(words.offsets),
        packed_keys >> _TERM_BITS,
        packed_keys & ((1 << _TERM_BITS) - 1),
        counts,
    )


def _compute_term_stats(examples: DataFrame, base_grade: int) -> DataFrame:
    """Return each term's document frequency (``holders``) and the ``share`` of those documents above ``base_grade``."""
    occurrences = examples.select(
        F.explode("terms").alias("term"),
        (F.col("grade") > base_grade).cast("int").alias("toxic"),
    )
    return occurrences.groupBy("term").agg(
        F.count("*").alias("holders"), F.avg("toxic").alias("share")
    )


def _make_ordinal_loss(
    rows, columns, values, levels: np.ndarray, n_weights: int, l2: float
) -> Callable:
    """Build a function that returns the L2-regularized negative log-likelihood and its gradient.

    Its parameter vector holds the weights, the first threshold and the log gaps between consecutive thresholds.
    """

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, threshold_params = np.split(params, [n_weights])
        scores = np.bincount(rows, values * weights[columns], len(levels))
        edges = np.concatenate(
            [[-np.inf], _decode_thresholds(threshold_params), [np.inf]]
        )
        lower = edges[levels] - scores
        upper = edges[levels + 1] - scores
        width = -np.expm1(-np.diff(edges))[levels]
        nll = np.sum(np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(width))
        grad_lower = _sigmoid(lower) + (1 - width) / width
        grad_upper = -_sigmoid(-upper) - (1 - width) / width
        grad_weights = -np.bincount(
            columns, values * (grad_lower + grad_upper)[rows], n_weights
        )
        grad_edges = np.bincount(levels, grad_lower, len(edges)) + np.bincount(
            levels + 1, grad_upper, len(edges)
        )
        grad_threshold_params = np.cumsum(grad_edges[-2:0:-1])[::-1] * np.append(
            1, np.diff(edges[1:-1])
        )
        return nll + l2 / 2 * weights @ weights, np.append(
            grad_weights + l2 * weights, grad_threshold_params
        )

    return loss_and_grad


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(
        np.append(threshold_params[0], np.exp(np.clip(threshold_params[1:], -15, 15)))
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
