"""Encode full texts with a word-level tokenizer from the ``tokenizers`` library."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trailhouse.llm.arrays import expand_codes
from trailhouse.llm.bpe import byte_alphabet
from trailhouse.llm.words import EncodingCache, split_on_whitespace

# Latin letters for which normalisation is equivalent to lowercasing.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ſ]+"
_PLAIN_WORD = f"^(?P<letters>{_LETTERS})(?P<signs>[[:punct:]]*)$"
_PROBE_TEXT = "The  Café's\n42 ÜBER-words, naïve!? e\u0301."
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class WordEncoder:
    """Encode texts to the same IDs as ``Tokenizer.encode``, without special tokens or truncation.

    Raises ``ValueError`` unless the tokenizer lowercases, drops whitespace and splits letters from
    punctuation. These properties let each distinct word be encoded only once, and words of plain
    letters go directly to the library's BPE model, which is about three times as fast.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._signs = {byte: char for char, byte in byte_alphabet().items()}
        self._encodings = EncodingCache(self._encode_words, pa.string())
        if self(pa.array([_PROBE_TEXT])).to_pylist() != self._encode_fully(
            [_PROBE_TEXT]
        ):
            raise ValueError(
                f"{tokenizer_file} is not a lower-casing, word-level tokenizer"
            )

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        words = split_on_whitespace(texts)
        letters, punctuation = pc.extract_regex(words.distinct, _PLAIN_WORD).flatten()
        normalised = pc.binary_join_element_wise(
            pc.utf8_lower(letters), punctuation, " "
        )
        pretokens = split_on_whitespace(pc.coalesce(normalised, words.distinct))
        ids = expand_codes(
            pretokens.codes, pretokens.edges, self._encodings.of(pretokens.distinct)
        )
        return expand_codes(words.codes, words.edges, ids)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        is_alphabetic = pc.match_substring_regex(words, f"^{_LETTERS}$")
        is_plain = pc.and_(is_alphabetic, pc.utf8_is_lower(words)).to_numpy(
            zero_copy_only=False
        )
        tokenize = self._tokenizer.model.tokenize
        byte_level_words = (
            (
                word
                if word.isascii()
                else word.encode().decode("latin-1").translate(self._signs)
            )
            for word in words.filter(is_plain).to_numpy(zero_copy_only=False)
        )
        plain_ids = [
            [token.id for token in tokenize(word)] for word in byte_level_words
        ]
        fallback_ids = self._encode_fully(words.filter(~is_plain).to_pylist())
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.array(plain_ids + fallback_ids, _TOKEN_IDS_TYPE).take(indices)

    def _encode_fully(self, texts: list[str]) -> list[list[int]]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encoded]
