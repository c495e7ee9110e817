"""Split batches of texts into words and select a vocabulary from word counts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.llm.arrays import split_bytes, get_offsets, slice_by_size, text_bytes

LETTER, MARK, NUMBER, WHITE_SPACE, OTHER = range(5)

_WHITE_SPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_BINS_PER_DOUBLING = 64
_MAX_CACHE_BYTES = 10 << 20
_BYTES_PER_CALL = 1 << 17


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch, so each distinct word is processed once per batch.

    Text ``i`` consists of the words ``distinct[codes[edges[i]:edges[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words, with text boundaries given by ``offsets``."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class EncodingCache:
    """Size-bounded cache of the token IDs that ``encode`` returns for distinct words."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], kind: pa.DataType
    ) -> None:
        self._encode = encode
        self._words = pa.array([], kind)
        self._ids = pa.array([], pa.list_(pa.int32()))

    def of(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word, encoding any cache misses."""
        # Build the hash table from the batch, since it has fewer words than the cache.
        batch_idx = lookup_vocabulary_indices(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        misses = words.filter(cache_idx < 0)
        chunks = (
            misses[rows]
            for rows in slice_by_size(np.diff(get_offsets(misses)), _BYTES_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode, chunks)])
        indices = np.where(
            cache_idx < 0, len(self._words) + np.cumsum(cache_idx < 0) - 1, cache_idx
        )
        if self._words.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(indices)


def split_on_whitespace(texts: pa.StringArray) -> Words:
    """Split texts into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return Words.of(words.flatten(), get_offsets(words))


def extract_letter_words(texts: pa.StringArray) -> Words:
    """Extract lowercased runs of letters and combining marks."""
    texts = pc.utf8_lower(texts)
    masked_bytes = np.where(
        classify_bytes(texts) <= MARK, text_bytes(texts), np.uint8(ord(" "))
    )
    return split_on_whitespace(
        split_bytes(masked_bytes, get_offsets(texts), pa.string())
    )


def classify_bytes(texts: pa.StringArray) -> np.ndarray:
    """Return the Unicode class of the character that each byte belongs to."""
    data = text_bytes(texts)
    lookup_table = _classify_characters(
        pa.array([chr(code) for code in range(256)])
    ).tobytes()
    classes = np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    offsets = np.append(np.flatnonzero(data[non_ascii_idx] >= 0xC0), len(non_ascii_idx))
    characters = Words.of(
        split_bytes(data[non_ascii_idx], offsets, pa.string()), offsets
    )
    classes[non_ascii_idx] = np.repeat(
        _classify_characters(characters.distinct)[characters.codes], np.diff(offsets)
    )
    return classes


def collect_top_by_weight(df: DataFrame, weight: Column | str, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest positive ``weight``, never splitting ties.

    The cut-off comes from a log-scale histogram, which avoids sorting the rows or gathering them
    in a single task. ``df`` is scanned twice.
    """
    weight_bin = F.floor(F.log2(weight) * _BINS_PER_DOUBLING)
    cumulative_count = 0
    for bin_id, count in sorted(df.groupBy(weight_bin).count().collect(), reverse=True):
        cumulative_count += count
        if cumulative_count > limit:
            return df.filter(weight_bin > bin_id).toArrow()
    return df.toArrow()


def lookup_vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each word's first occurrence in ``vocabulary``, or -1 if absent."""
    return pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()


def _classify_characters(characters: pa.StringArray) -> np.ndarray:
    class_masks = {
        LETTER: pc.utf8_is_alpha(characters),
        MARK: pc.match_substring_regex(characters, r"\pM"),
        NUMBER: pc.utf8_is_numeric(characters),
        WHITE_SPACE: pc.match_substring_regex(characters, _WHITE_SPACE_PATTERN),
    }
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in class_masks.values()]
    return np.select(conditions, list(class_masks), OTHER).astype(np.uint8)
