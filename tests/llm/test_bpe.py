"""Tests for speculative BPE, using the tokenizers library as the reference implementation."""

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.helpers import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text, table
from trailhouse.llm.bpe import BytePairCodec, byte_alphabet

TEXT_FRAGMENTS = [
    "a",
    "s",
    "'",
    "'s",
    "'re",
    "ll",
    " ",
    "  ",
    "\n",
    "\xa0",
    "　",
    "é",
    "́",
    "1",
]
TEXT_FRAGMENTS += ["²", "!", "<|endoftext|>", "<|", "the", "😀", "aaaa", "\x1c", "\x85"]


@pytest.fixture(scope="module")
def codec(byte_tokenizer):
    return BytePairCodec(byte_tokenizer)


@pytest.fixture(scope="module")
def library(byte_tokenizer):
    return Tokenizer.from_file(byte_tokenizer)


def encode_with_reference(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_texts_round_trip_without_shuffle(spark, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(0), 2_000).replace(" ", ""),
        " " * 500,
        "=" * 777,
    ]
    result_df = create_documents_df(spark, texts, clashing="ids decoded").select(
        codec.encode("text"),
        codec.decode(codec.encode("text")),
        codec.round_trip("text"),
    )
    expected = list(
        zip(encode_with_reference(library, texts), [text or "" for text in texts])
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert result_df.collect() == [(*pair, pair) for pair in expected]


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_batch_encoding_matches_reference(codec, library, texts):
    assert codec.encode_texts(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


def test_verification_rejects_exactly_the_incorrect_proposals(codec, library):
    words = sorted(
        set(
            generate_text(random.Random(1), 3_000, "th e in g an ti on er re s").split()
        )
    )
    proposed_ids = codec.trie.longest_matches(pa.array(words, pa.binary()))
    is_mismatch = [
        a != b
        for a, b in zip(proposed_ids.to_pylist(), encode_with_reference(library, words))
    ]
    assert 0 < sum(is_mismatch) < len(words)
    assert codec.merges.failing_rows(proposed_ids).tolist() == [
        i for i, mismatch in enumerate(is_mismatch) if mismatch
    ]


@pytest.mark.parametrize("seed", range(8))
def test_random_merge_rules_with_ties_and_unreachable_tokens(tmp_path, seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = {
        token: i for i, token in enumerate([*map(chr, byte_alphabet()), *tokens[2:]])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    words = ["".join(letters) for letters in product("ab", repeat=9)]
    words.append("".join(rng.choices("ab", k=400)))
    encoded = BytePairCodec(str(tmp_path / "tokenizer.json")).encode_texts(
        pa.array(words)
    )
    assert encoded.to_pylist() == encode_with_reference(tokenizer, words)


def test_decoding_arbitrary_ids_matches_reference(spark, codec, library):
    rng = random.Random(2)
    id_sequences = [
        rng.choices([*range(256), 8582, 50256, 60_000], k=6) for _ in range(300)
    ]
    records = [(ids,) for ids in [*id_sequences, None, [], [None, 64, -1]]]
    decoded = (
        table(spark, "ids array<int>", records).select(codec.decode("ids")).collect()
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    assert [text for (text,) in decoded] == [*expected, "", "", "a"]


def test_rejects_non_byte_level_tokenizer(word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(word_tokenizer)
