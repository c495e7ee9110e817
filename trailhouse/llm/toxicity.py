"""Predict toxicity grades with cumulative-link ordinal regression.

A text's score is the dot product of its sparse features and a shared weight vector. Ordered
thresholds map the score to grades: ``P(grade > k) = sigmoid(score - threshold[k])``. See McCullagh,
"Regression Models for Ordinal Data" (1980).

Features are length-normalised word and stem frequencies. Weights are non-negative, so benign words
cannot cancel out toxic ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.llm.arrays import (
    to_list_array,
    map_texts,
    get_offsets,
    offsets_to_row_indices,
    to_struct_array,
    apply_text_udf,
)
from trailhouse.llm.words import (
    Words,
    collect_top_by_weight,
    extract_letter_words,
    lookup_vocabulary_indices,
)
from trailhouse.session import cut_lineage

MAX_EXAMPLES = 50_000
MAX_FEATURES = 4_000
STEM_LENGTH = 5
REG_PARAM = 0.5

# Added to the word count so that one word in a very short text doesn't get an extreme frequency.
_PADDING_WORDS = 50
# Minimum z-score and odds ratio of a feature's toxicity rate, relative to the base rate.
_MIN_EVIDENCE = 3.0
_MIN_ODDS_RATIO = 3.0
_TRAINING_STEPS = 400
_STEPS_PER_EPOCH = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Model fitted by :func:`fit_toxicity_model`, with one threshold between adjacent grades."""

    features: pa.StringArray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Score each full text as ``struct<severity, grade, toxic_probability>`` without a shuffle.

        The fields are the expected grade, the median grade, and the probability of a grade above 0.
        Null texts and texts without words have no features, so they get the minimum severity.
        """
        return apply_text_udf(
            self._predict, "severity double, grade long, toxic_probability double", text
        )

    def _predict(self, texts: pa.StringArray) -> pa.StructArray:
        row_idx, feature_idx, values = _build_sparse_features(texts, self.features)
        scores = np.bincount(row_idx, values * self.weights[feature_idx], len(texts))
        exceedance_probs = _sigmoid(scores[:, None] - self.thresholds)
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
        return to_struct_array(
            severity=grade_probs @ self.grades,
            grade=self.grades[(exceedance_probs > 0.5).sum(axis=1)],
            toxic_probability=np.minimum(grade_probs @ (self.grades > 0), 1),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    reg_param: float = REG_PARAM,
) -> ToxicityModel:
    """Fit a model on ``text`` from ``docs`` and ``grade`` from ``labels``, joined on ``doc_id``.

    Grades are integers, with 0 for clean text. At most ``max_examples`` labels are sampled by hash,
    which bounds the data broadcast and collected. Spark selects up to ``max_features`` features
    most associated with higher grades, and ``reg_param`` is the L1 penalty on their weights.

    Labels with a null ID or grade are ignored, as are other columns. Examples are deduplicated on
    text and grade. If the training data has only one grade, the model always predicts that grade;
    if it is empty, the model predicts 0.
    """
    sampled_labels = F.broadcast(_sample_labels(labels, max_examples))
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = cut_lineage(labelled_docs.select("text", "grade").distinct())
    grade_counts = dict(examples.groupBy("grade").count().collect()) or {0: 1}
    grades = np.array(sorted(grade_counts))
    features = _select_features(examples, grade_counts, max_features)

    def vectorize(batch: pa.RecordBatch) -> dict:
        row_idx, feature_idx, values = _build_sparse_features(batch["text"], features)
        offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
        sparse_columns = {
            "feature": to_list_array(feature_idx, offsets),
            "value": to_list_array(values.astype("float32"), offsets),
        }
        return {"grade": batch["grade"]} | sparse_columns

    train_df = map_texts(
        examples, vectorize, "grade long, feature array<int>, value array<float>"
    )
    weights, thresholds = _fit_cumulative_link(
        train_df.toArrow(), len(features), grades, reg_param
    )
    return ToxicityModel(features, weights, grades, thresholds)


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("grade").cast("long")).dropna()
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_labels.count(), 1)))
    return (
        valid_labels.filter(bucket < 2 * size)
        .orderBy(bucket, "doc_id", "grade")
        .limit(size)
    )


def _extract_word_features(words: Words) -> tuple[pa.StringArray, pa.StringArray]:
    """Return the distinct words and their stems, with a hyphen appended to each stem."""
    stems = pc.utf8_slice_codeunits(words.distinct, 0, STEM_LENGTH)
    return words.distinct, pc.binary_join_element_wise(stems, "-", "")


def _build_sparse_features(
    texts: pa.StringArray, features: pa.StringArray
) -> tuple[np.ndarray, ...]:
    """Return the feature matrix as COO arrays (row index, feature index, value), sorted by row."""
    words = extract_letter_words(texts)
    word_rows = offsets_to_row_indices(words.edges)
    keys = []
    for names in _extract_word_features(words):
        feature_idx = lookup_vocabulary_indices(names, features)[words.codes]
        keys.append(
            word_rows[feature_idx >= 0].astype(np.int64) << 32
            | feature_idx[feature_idx >= 0]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_idx = keys >> 32
    frequency_pct = 100 * counts / (np.diff(words.edges)[row_idx] + _PADDING_WORDS)
    return row_idx, keys.astype(np.int32), np.sqrt(frequency_pct)


def _count_features(batch: pa.RecordBatch) -> dict:
    """Compute each feature's document frequency in all ``texts`` and in ``toxic`` texts."""
    words = extract_letter_words(batch["text"])
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    names = pa.concat_arrays(_extract_word_features(words)).dictionary_encode()
    feature_idx = (
        names.indices.to_numpy().reshape(2, -1)[:, words.codes].astype(np.int64)
    )
    keys = np.sort(feature_idx << 32 | offsets_to_row_indices(words.edges), axis=None)
    feature_idx, row_idx = np.divmod(keys[np.diff(keys, prepend=-1) > 0], 2**32)
    toxic_counts = np.bincount(
        feature_idx[is_toxic[row_idx]], minlength=len(names.dictionary)
    )
    return {
        "feature": names.dictionary,
        "texts": np.bincount(feature_idx),
        "toxic": toxic_counts,
    }


def _select_features(
    examples: DataFrame, grade_counts: dict[int, int], limit: int
) -> pa.StringArray:
    """Select features significantly associated with grades above the lowest."""
    if len(grade_counts) < 2:
        return pa.array([], pa.string())
    binary_examples = examples.select(
        "text", (F.col("grade") > min(grade_counts)).alias("toxic")
    )
    base_rate = 1 - grade_counts[min(grade_counts)] / sum(grade_counts.values())
    n_texts, n_toxic = F.sum("texts"), F.sum("toxic")
    z_score = (n_toxic - base_rate * n_texts) / F.sqrt(
        base_rate * (1 - base_rate) * (n_texts + 2)
    )
    has_high_odds_ratio = n_toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * base_rate * (
        n_texts - n_toxic
    )
    feature_scores = (
        map_texts(
            binary_examples, _count_features, "feature string, texts long, toxic long"
        )
        .groupBy("feature")
        .agg(F.when(has_high_odds_ratio, z_score).alias("evidence"))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
    )
    return (
        collect_top_by_weight(cut_lineage(feature_scores), "evidence", limit)["feature"]
        .combine_chunks()
        .sort()
    )


def _fit_cumulative_link(
    examples: pa.Table, n_features: int, grades: np.ndarray, reg_param: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximising the penalised likelihood with projected Adam.

    Thresholds are parameterised as the first threshold plus increments. Weights and increments are
    constrained to be non-negative. Most weights stay at zero, so the full matrix is scanned only
    periodically; other steps use the active set of weights that are positive or about to increase.
    """
    feature_lists = examples["feature"].combine_chunks()
    all_values = examples["value"].combine_chunks().flatten().to_numpy()
    matrix = (
        offsets_to_row_indices(get_offsets(feature_lists)),
        feature_lists.flatten().to_numpy(),
        all_values,
    )
    grade_idx = np.searchsorted(grades, examples["grade"].to_numpy())
    grade_cdf = np.cumsum(np.bincount(grade_idx, minlength=len(grades)))[:-1] / max(
        len(grade_idx), 1
    )
    params = np.append(
        np.zeros(n_features), np.diff(np.log(grade_cdf / (1 - grade_cdf)), prepend=0)
    )
    lower_bounds = np.append(
        np.zeros(n_features), np.where(np.arange(len(grade_cdf)), 1e-6, -np.inf)
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(_TRAINING_STEPS):
        if is_full_scan := step % _STEPS_PER_EPOCH == 0:
            row_idx, feature_idx, values = matrix
        thresholds = np.concatenate(
            [[-np.inf], np.cumsum(params[n_features:]), [np.inf]]
        )
        scores = np.bincount(row_idx, values * params[feature_idx], len(grade_idx))
        upper_cdf = _sigmoid(thresholds[grade_idx + 1] - scores)
        lower_cdf = _sigmoid(thresholds[grade_idx] - scores)
        gap_term = 1 / np.expm1(np.diff(thresholds))[grade_idx]
        threshold_grad = np.bincount(grade_idx, lower_cdf + gap_term, len(grades))[1:]
        threshold_grad = (
            threshold_grad
            - np.bincount(grade_idx, 1 - upper_cdf + gap_term, len(grades))[:-1]
        )
        weight_grad = (
            np.bincount(
                feature_idx, values * (1 - upper_cdf - lower_cdf)[row_idx], n_features
            )
            + reg_param
        )
        gradient = np.append(weight_grad, np.cumsum(threshold_grad[::-1])[::-1])
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        learning_rate = 0.3 * (1 - step / _TRAINING_STEPS)
        params = np.maximum(
            params - learning_rate * first_moment / np.sqrt(second_moment + 1e-2),
            lower_bounds,
        )
        if is_full_scan:
            is_active = ((params > 0) | (gradient < 0))[feature_idx]
            row_idx, feature_idx, values = (column[is_active] for column in matrix)
    return params[:n_features], np.cumsum(params[n_features:])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
