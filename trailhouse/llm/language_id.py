"""Language identification by word-based backoff.

A known word is scored by its log relative frequency in each language. An out-of-vocabulary (OOV)
word gets the mean score of its longest known character n-grams, backing off from 4-grams to
3-grams and so on. The prediction is the language with the highest mean score over a text's words.
See Jauhiainen, Lindén and
Jauhiainen, "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.llm.arrays import (
    sizes_to_offsets,
    split_bytes,
    map_texts,
    offsets_to_row_indices,
    ranges,
    to_struct_array,
    row_sums,
    text_bytes,
    apply_text_udf,
)
from trailhouse.llm.words import (
    collect_top_by_weight,
    extract_letter_words,
    lookup_vocabulary_indices,
)
from trailhouse.session import cut_lineage

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 1_000
MODEL_WORDS = 500_000
MODEL_NGRAMS = 500_000

# A feature unseen in a language gets this fraction of the lowest frequency in the model.
_UNSEEN_FEATURE_FACTOR = 0.1


@dataclass(frozen=True)
class Frequencies:
    """Sparse log frequencies: ``gain[i]`` is the score of ``feature[i]`` in ``language[i]``.

    ``gain`` is relative to the score of an unseen feature, so missing entries count as 0.
    """

    features: pa.StringArray
    feature: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def gains(self, language: int) -> np.ndarray:
        """Return each feature's gain in one language, with a trailing 0 for the OOV index -1."""
        gains = np.zeros(len(self.features) + 1, np.float32)
        mask = self.language == language
        gains[self.feature[mask]] = self.gain[mask]
        return gains


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language identification model fitted by :func:`fit_language_identifier`."""

    languages: list[str]
    words: Frequencies
    ngrams: Frequencies

    def predict(self, text: Column | str) -> Column:
        """Return ``struct<lang_pred, score>`` for each full text, computed without a shuffle.

        The score is the predicted language's normalised per-word likelihood. A null text, a text
        without letters, or a model without languages gives ``und`` and 0. Ties, such as when no
        character is known, go to the language with the most training words.
        """
        return apply_text_udf(self._predict, "lang_pred string, score double", text)

    def _predict(self, texts: pa.StringArray) -> pa.StructArray:
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            means = self._mean_gains(texts)[has_letter]
            lang_ids[has_letter] = means.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                means - means.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(lang_ids),
            score=scores,
        )

    def _mean_gains(self, texts: pa.StringArray) -> np.ndarray:
        words = extract_letter_words(texts)
        word_ids = lookup_vocabulary_indices(words.distinct, self.words.features)
        oov_indices, ngram_ids = self._back_off(
            words.distinct, np.flatnonzero(word_ids < 0)
        )
        weights = 1 / np.bincount(oov_indices)[oov_indices]
        sums = []
        for language in range(len(self.languages)):
            backoff = np.bincount(
                oov_indices,
                weights * self.ngrams.gains(language)[ngram_ids],
                len(word_ids),
            )
            gains = self.words.gains(language)[word_ids] + backoff
            sums.append(row_sums(gains[words.codes], words.edges))
        return np.column_stack(sums) / np.maximum(np.diff(words.edges), 1)[:, None]

    def _back_off(self, words: pa.StringArray, oov_indices: np.ndarray) -> np.ndarray:
        """Return a two-row index array pairing each OOV word with its longest known n-grams."""
        pairs = []
        for length in range(MAX_NGRAM_LENGTH, 0, -1):
            ngrams, word_indices = _extract_ngrams(words.take(oov_indices), length)
            ngram_ids = lookup_vocabulary_indices(ngrams, self.ngrams.features)
            pairs.append(
                np.stack([oov_indices[word_indices], ngram_ids])[:, ngram_ids >= 0]
            )
            oov_indices = np.setdiff1d(oov_indices, pairs[-1][0])
        return np.hstack(pairs)


def fit_language_identifier(
    docs_df: DataFrame, max_words: int = MODEL_WORDS, max_ngrams: int = MODEL_NGRAMS
) -> LanguageIdentifier:
    """Fit a model on the ``text`` and ``lang`` of all rows; other columns are ignored.

    Words and n-grams are counted over all texts, with pre-aggregation per batch. The model, which
    is sent to the executors, keeps the top ``max_words`` and ``max_ngrams`` entries by relative
    frequency; rarer words are scored by their n-grams. Rows with a null language or no words are
    ignored, and duplicate rows are counted each time.
    """
    labelled_df = docs_df.select("lang", "text").filter(F.col("lang").isNotNull())
    counts_df = map_texts(
        labelled_df, _count_words, "lang string, feature string, count long"
    )
    words_df = cut_lineage(
        counts_df.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )
    totals = _language_totals(words_df)
    languages = sorted(totals, key=lambda language: (-totals[language], language))
    ngrams_df = cut_lineage(_count_ngrams(words_df))
    return LanguageIdentifier(
        languages,
        _build_frequencies(words_df, languages, totals, max_words),
        _build_frequencies(
            ngrams_df, languages, _language_totals(ngrams_df), max_ngrams
        ),
    )


def _count_words(batch: pa.RecordBatch) -> dict:
    words = extract_letter_words(batch["text"])
    languages = batch["lang"].dictionary_encode()
    lang_ids = languages.indices.to_numpy().astype(np.int64)[
        offsets_to_row_indices(words.edges)
    ]
    packed_pairs, counts = np.unique(lang_ids << 32 | words.codes, return_counts=True)
    return {
        "lang": languages.dictionary.take(packed_pairs >> 32),
        "feature": words.distinct.take(packed_pairs & 0xFFFFFFFF),
        "count": counts,
    }


def _count_ngrams(words_df: DataFrame) -> DataFrame:
    """Derive n-gram counts from word counts, padding each word with a space on both sides."""
    sizes = F.sequence(F.lit(1), F.least(F.lit(MAX_NGRAM_LENGTH), F.length("padded")))
    starts = F.sequence(F.lit(1), F.size("characters") - F.col("size") + 1)
    ngram = F.concat_ws("", F.slice("characters", F.col("start"), F.col("size")))
    return (
        words_df.withColumn("padded", F.concat(F.lit(" "), "feature", F.lit(" ")))
        .withColumn("characters", F.split("padded", ""))
        .withColumn("size", F.explode(sizes))
        .withColumn("start", F.explode(starts))
        .groupBy("lang", ngram.alias("feature"))
        .agg(F.sum("count").alias("count"))
    )


def _extract_ngrams(
    words: pa.StringArray, length: int
) -> tuple[pa.StringArray, np.ndarray]:
    """Return n-grams as in :func:`_count_ngrams`, except space unigrams, and their word indices."""
    padded = pc.binary_join_element_wise(" ", words, " ", "") if length > 1 else words
    data = text_bytes(padded)
    sizes = pc.utf8_length(padded).to_numpy()
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    counts = np.maximum(sizes - length + 1, 0)
    starts = ranges(sizes_to_offsets(sizes)[:-1], counts)
    n_bytes = char_offsets[starts + length] - char_offsets[starts]
    ngrams = split_bytes(
        data[ranges(char_offsets[starts], n_bytes)],
        sizes_to_offsets(n_bytes),
        pa.string(),
    )
    return ngrams, offsets_to_row_indices(sizes_to_offsets(counts))


def _language_totals(counts_df: DataFrame) -> dict[str, int]:
    totals = dict(
        counts_df.groupBy("lang").sum("count").orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    return totals


def _build_frequencies(
    counts_df: DataFrame, languages: list[str], totals: dict[str, int], limit: int
) -> Frequencies:
    lang_id = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    total = F.lit([totals[name] for name in languages]).cast("array<long>")[lang_id]
    freqs_df = counts_df.select(
        "feature", lang_id.alias("language"), (F.col("count") / total).alias("share")
    )
    top_k = collect_top_by_weight(freqs_df, "share", limit)
    features = top_k["feature"].combine_chunks().dictionary_encode()
    freqs = top_k["share"].to_numpy()
    return Frequencies(
        features.dictionary,
        features.indices.to_numpy(),
        top_k["language"].to_numpy().astype(np.int16),
        np.log(freqs / (_UNSEEN_FEATURE_FACTOR * freqs.min(initial=1))).astype(
            np.float32
        ),
    )
