"""Byte-level BPE using speculative encoding with verification.

Merging pair by pair is slow. A token sequence is the BPE encoding of its text if and only if every
adjacent pair is the encoding of its own text. So greedy longest match generates candidate tokens
for each word, all adjacent pairs are validated in bulk, and only words that fail validation fall
back to merging in rank order.

Encoding and decoding are column expressions and never shuffle. Each distinct word in a batch is
encoded once.
"""

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from trailhouse.llm.arrays import (
    BATCH_BYTES,
    sizes_to_offsets,
    split_bytes,
    to_list_array,
    get_offsets,
    offsets_to_row_indices,
    to_struct_array,
    slice_by_size,
    expand_codes,
    text_bytes,
    apply_text_udf,
)
from trailhouse.llm.words import (
    MARK,
    OTHER,
    WHITE_SPACE,
    EncodingCache,
    Words,
    classify_bytes,
    lookup_vocabulary_indices,
)

# Contraction suffixes that byte-level tokenizers split off after an apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_NO_MERGE_RANK = np.iinfo(np.int32).max
_LONG_WORD_BYTES = 64


class BytePairCodec:
    """Byte-level BPE encoder and decoder that matches the ``tokenizers`` library.

    No special tokens are added, and nothing is truncated or padded. Special tokens that appear in
    the text are encoded as their ids. Unsupported tokenizer configurations raise ``ValueError``.
    """

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            config = json.load(file)
        _require_byte_level(config)
        vocab = config["model"]["vocab"]
        byte_decoder = byte_alphabet()
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            i: text.translate(byte_decoder).encode("latin-1")
            for text, i in vocab.items()
        }
        rules = config["model"]["merges"]
        pairs = (rule.split(" ") if isinstance(rule, str) else rule for rule in rules)
        self.merges = Merges(
            np.array(
                [
                    vocab[chr(codepoint)]
                    for codepoint in sorted(byte_decoder, key=byte_decoder.get)
                ]
            ),
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs],
        )
        self.trie = Trie(
            {id_to_bytes[i]: i for i in self.merges.whole_tokens().tolist()}
        )
        id_to_bytes |= {i: token.encode() for token, i in self._specials.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )
        self._encodings = EncodingCache(self._encode_words, pa.binary())

    def encode(self, text: Column | str) -> Column:
        """Encode each text as ``array<int>`` token ids. Null or empty text yields an empty array."""
        return apply_text_udf(self.encode_texts, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to text, including special tokens.

        A null array yields an empty string, null and unknown ids are skipped, and invalid
        UTF-8 is replaced with U+FFFD.
        """

        def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for sequences in arrays:
                for row_slice in slice_by_size(
                    np.diff(get_offsets(sequences)), BATCH_BYTES // 4
                ):
                    yield self.decode_ids(sequences[row_slice])

        return F.arrow_udf(apply, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Run :meth:`encode` then :meth:`decode` in one UDF, returning ``struct<ids, decoded>``."""

        def encode_and_decode(texts: pa.StringArray) -> pa.StructArray:
            ids = self.encode_texts(texts)
            return to_struct_array(ids=ids, decoded=self.decode_ids(ids))

        return apply_text_udf(encode_and_decode, "ids array<int>, decoded string", text)

    def encode_texts(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode one Arrow batch of texts. See :meth:`encode`."""
        words = split_words(texts, list(self._specials))
        return expand_codes(
            words.codes, words.edges, self._encodings.of(words.distinct)
        )

    def decode_ids(self, sequences: pa.ListArray) -> pa.StringArray:
        """Decode one Arrow batch of token id sequences. See :meth:`decode`."""
        empty_id = len(self._spellings) - 1
        ids = pc.fill_null(sequences.flatten(), -1).to_numpy()
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        )
        texts = split_bytes(
            text_bytes(tokens), get_offsets(tokens)[get_offsets(sequences)], pa.binary()
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        candidates = self.trie.longest_matches(words)
        invalid_rows = self.merges.failing_rows(candidates)
        merged = self.merges.merge(words.take(invalid_rows))
        special_encodings = pa.array(
            [[i] for i in self._specials.values()], candidates.type
        )
        special_idx = lookup_vocabulary_indices(
            words, pa.array(list(self._specials), pa.binary())
        )
        indices = np.arange(len(candidates))
        indices[invalid_rows] = len(candidates) + np.arange(len(invalid_rows))
        indices[special_idx >= 0] = (
            len(candidates) + len(merged) + special_idx[special_idx >= 0]
        )
        return pa.concat_arrays([candidates, merged, special_encodings]).take(indices)


class Merges:
    """BPE merge rules ``(left, right, result)`` in rank order, plus the token id of each byte."""

    def __init__(self, byte_ids: np.ndarray, rules: list[tuple[int, int, int]]) -> None:
        self._byte_ids = byte_ids.astype(np.int32)
        self._left, self._right, self._result = (
            np.array(rules, np.int32).reshape(-1, 3).T.copy()
        )
        self._pairs = pd.Index(_pair_keys(self._left, self._right))
        merged_ids, first_rule = np.unique(self._result, return_index=True)
        self._made_by = np.full(
            merged_ids.max(initial=byte_ids.max()) + 1, -1, np.int32
        )
        self._made_by[merged_ids] = first_rule

    def whole_tokens(self) -> np.ndarray:
        """Return the tokens whose bytes encode to that same token. Only these are valid candidates."""
        ranks = np.arange(len(self._result))
        is_ordered = (
            np.maximum(self._made_by[self._left], self._made_by[self._right]) < ranks
        )
        if not is_ordered.all():
            raise ValueError("a merge uses a token that only a later merge makes")
        is_valid = self._compatible(self._left, self._right, ranks)
        reachable = np.zeros(len(self._made_by), bool)
        reachable[self._byte_ids] = True
        pending = ranks[is_valid & (self._made_by[self._result] == ranks)]
        while (
            ready := reachable[self._left[pending]] & reachable[self._right[pending]]
        ).any():
            reachable[self._result[pending[ready]]] = True
            pending = pending[~ready]
        return np.flatnonzero(reachable)

    def failing_rows(self, candidates: pa.ListArray) -> np.ndarray:
        """Return the indices of rows with an adjacent token pair that BPE would not produce."""
        ids = candidates.flatten().to_numpy()
        row_idx = offsets_to_row_indices(get_offsets(candidates))
        pair_idx = np.flatnonzero(row_idx[:-1] == row_idx[1:])
        is_valid = self._compatible(
            ids[pair_idx], ids[pair_idx + 1], np.full(len(pair_idx), _NO_MERGE_RANK)
        )
        return np.unique(row_idx[pair_idx[~is_valid]])

    def merge(self, words: pa.BinaryArray) -> pa.ListArray:
        """Compute exact BPE encodings, vectorized for short words and heap-based for long ones."""
        is_long = np.diff(get_offsets(words)) > _LONG_WORD_BYTES
        short_ids = self._merge_together(words.filter(~is_long))
        long_ids = pa.array(
            map(self._merge_one, words.filter(is_long).to_pylist()), short_ids.type
        )
        indices = (
            np.where(is_long, len(short_ids) + np.cumsum(is_long), np.cumsum(~is_long))
            - 1
        )
        return pa.concat_arrays([short_ids, long_ids]).take(indices)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(_pair_keys(left, right))
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        The merges that built the tokens are undone in reverse order. Each step exposes an earlier
        pair at the boundary, which must not take priority over the merge that consumed one of its
        tokens. Rank ties go to the leftmost pair.
        """
        is_valid = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_valid[pair_idx[crosses_boundary]] = False
            last_rank = np.maximum(self._made_by[left], self._made_by[right])
            active = np.flatnonzero(~crosses_boundary & (last_rank >= 0))
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            last_rank = last_rank[active]
            undo_right = self._made_by[right] == last_rank
            left = np.where(undo_right, left, self._right[last_rank])
            right = np.where(undo_right, self._left[last_rank], right)
            rank_limit = last_rank + undo_right
        return is_valid

    def _merge_together(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode words in bulk, merging each active word's leftmost lowest-rank pair per step."""
        offsets = get_offsets(words)
        ids = self._byte_ids[text_bytes(words)]
        word_idx = offsets_to_row_indices(offsets)
        active = np.arange(len(ids))
        while len(active):
            starts = np.flatnonzero(np.diff(word_idx[active], prepend=-1))
            ranks = np.append(
                self._ranks(ids[active[:-1]], ids[active[1:]]), _NO_MERGE_RANK
            )
            ranks[starts - 1] = _NO_MERGE_RANK
            min_keys = np.minimum.reduceat(ranks << 32 | np.arange(len(active)), starts)
            min_ranks, pos = np.divmod(min_keys, 2**32)
            can_merge = min_ranks < _NO_MERGE_RANK
            ids[active[pos[can_merge]]] = self._result[min_ranks[can_merge]]
            ids[active[pos[can_merge] + 1]] = -1
            active = active[
                np.repeat(can_merge, np.diff(starts, append=len(active)))
                & (ids[active] >= 0)
            ]
        return to_list_array(ids[ids >= 0], sizes_to_offsets(ids >= 0)[offsets])

    def _merge_one(self, word: bytes) -> list[int]:
        byte_ids = self._byte_ids[np.frombuffer(word, np.uint8)]
        ids, size = byte_ids.tolist(), len(word)
        ranks = [*self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(), _NO_MERGE_RANK]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank < _NO_MERGE_RANK
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right] = int(self._result[rank]), -1
            ranks[pos] = ranks[right] = _NO_MERGE_RANK
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    key = ids[left] << 32 | ids[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(key)
                        if key in self._pairs
                        else _NO_MERGE_RANK
                    )
                    if ranks[left] < _NO_MERGE_RANK:
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in ids if token >= 0]


class Trie:
    """Prefix tree mapping byte sequences to token ids. Must include all 256 single-byte tokens."""

    def __init__(self, tokens: dict[bytes, int]) -> None:
        prefixes = sorted(
            {token[:end] for token in tokens for end in range(len(token) + 1)}
        )
        node_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [-1, *(node_ids[p[:-1]] << 8 | p[-1] for p in prefixes[1:])]
        )
        self._token = np.array(
            [tokens.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def longest_matches(self, words: pa.BinaryArray) -> pa.ListArray:
        """Tokenize each word from left to right by greedy longest match."""
        data = text_bytes(words)
        offsets = get_offsets(words)
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        token_ids = np.zeros(len(data), np.int32)
        token_end = np.zeros(len(data), np.int64)
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        depth = 0
        while len(start):
            node = self._steps.get_indexer(node << 8 | data[start + depth])
            depth += 1
            matched = np.flatnonzero((node >= 0) & (self._token[node] >= 0))
            token_ids[start[matched]] = self._token[node[matched]]
            token_end[start[matched]] = start[matched] + depth
            active = (node >= 0) & (start + depth < word_end[start])
            start, node = start[active], node[active]
        is_token_start = np.zeros(len(data), bool)
        pos = offsets[:-1]
        while len(pos):
            is_token_start[pos] = True
            pos = token_end[pos][token_end[pos] < word_end[pos]]
        return to_list_array(
            token_ids[is_token_start], sizes_to_offsets(is_token_start)[offsets]
        )


def split_words(texts: pa.StringArray, special_tokens: list[str]) -> Words:
    """Split texts into words like the byte-level pre-tokenizer. Merges never span words.

    A word is a special token; a contraction; a run of letters, numbers or other symbols with an
    optional leading space; or any remaining whitespace.
    """
    data = text_bytes(texts)
    classes = classify_bytes(texts)
    offsets = get_offsets(texts)
    classes[classes == MARK] = OTHER
    special_spans = _find_special_tokens(texts, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 3, bool)
    is_hard_boundary[offsets] = is_hard_boundary[special_spans] = True
    is_word_start = is_hard_boundary[: len(data) + 1].copy()
    is_whitespace = classes == WHITE_SPACE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_word_start[1:-1]
    )
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
    is_word_start[last_whitespace] = True
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[is_word_start[apostrophes]]
    for suffix in CONTRACTIONS:
        pos = apostrophes
        for step, byte in enumerate(suffix, 1):
            pos = pos[~is_hard_boundary[pos + step]]
            pos = pos[data[pos + step] == byte]
        is_word_start[pos + 1], is_word_start[pos + 1 + len(suffix)] = False, True
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False
    word_offsets = np.flatnonzero(is_word_start)
    return Words.of(
        split_bytes(data, word_offsets, pa.binary()),
        np.searchsorted(word_offsets, offsets),
    )


def byte_alphabet() -> dict[int, int]:
    """Map each code point in the byte-level alphabet to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))


def _find_special_tokens(
    texts: pa.StringArray, special_tokens: list[str]
) -> np.ndarray:
    """Return the ``(start, end)`` byte offsets of each special token in the concatenated texts."""
    spans = []
    if special_tokens:
        pattern = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len)[::-1])).encode()
        )
        data = text_bytes(texts).data
        offsets = get_offsets(texts).tolist()
        for start, end in zip(offsets, offsets[1:]):
            spans += [match.span() for match in pattern.finditer(data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
