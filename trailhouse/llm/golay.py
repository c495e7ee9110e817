"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords, and decodes
to it. Its one-bit neighbours decode to the same codeword or one of five others. Two words that
differ in one bit have opposite parity, so if the odd-parity word is indexed by all these codewords
and the even-parity word by its nearest one, they always share an index.

A fingerprint is split into three segments. Three differing bits either fall one per segment, or
leave one segment equal and another at most one bit apart. Keys cover both cases, so fingerprints
within Hamming distance 3 always share a key, while unrelated ones collide about once in 50 million
pairs.
"""

from itertools import combinations, permutations

import numpy as np

from trailhouse.llm.arrays import sizes_to_offsets, ranges

MAX_DISTANCE = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 of the (23, 12) code.
_GENERATOR = 0b110001110101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def nearest_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the codeword nearest to each word."""
    masks = [1 << bit for bit in range(_WORD_BITS)]
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(masks, weight)]
    )
    error_by_syndrome = errors[np.argsort(_syndromes(errors))].astype(words.dtype)
    return (words ^ error_by_syndrome[_syndromes(words)]) >> _CHECK_BITS


def nearby_codeword_indices(
    words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's one to six codeword indices as a flat array, and the count per word."""
    masks = np.append(0, 1 << np.arange(width)).astype(np.int32)
    parity = (np.bitwise_count(words) & 1)[:, None]
    indices = np.sort(
        nearest_codeword_indices(words.astype(np.int32)[:, None] ^ masks * parity),
        axis=1,
    )
    is_distinct = np.diff(indices, axis=1, prepend=-1) > 0
    return indices[is_distinct], is_distinct.sum(axis=1)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all hash keys, about 50 per fingerprint, and the index of each key's fingerprint."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    codewords = [
        nearby_codeword_indices(words, width)
        for words, (_, width) in zip(segments, _SEGMENTS)
    ]
    tables = [(segments[exact], [fuzzy]) for exact, fuzzy in permutations(range(3), 2)]
    tables.append((np.zeros_like(fingerprints), [0, 1, 2]))
    all_keys, all_row_indices = [], []
    for table_id, (keys, fuzzy_segments) in enumerate(tables):
        row_indices = np.arange(len(fingerprints))
        for indices, counts in (codewords[segment] for segment in fuzzy_segments):
            suffixes = indices[
                ranges(sizes_to_offsets(counts)[row_indices], counts[row_indices])
            ]
            keys = np.repeat(keys, counts[row_indices]) << _INDEX_BITS | suffixes
            row_indices = np.repeat(row_indices, counts[row_indices])
        all_keys.append(keys * len(tables) + table_id)
        all_row_indices.append(row_indices)
    return np.concatenate(all_keys), np.concatenate(all_row_indices)


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words
