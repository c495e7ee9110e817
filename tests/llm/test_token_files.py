"""Round-trip tests for Re-Pair compression, bit packing and token files."""

import random
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from trailhouse.llm.re_pair import compress
from trailhouse.llm.token_files import (
    pack_bits,
    read_token_files,
    read_token_range,
    unpack_bits,
    write_token_files,
)
from trailhouse.llm.word_encoder import WordEncoder

TEXT_FRAGMENTS = [
    "The",
    "é",
    "Ü",
    "ß",
    "J",
    "̌",
    "İ",
    "Σ",
    "'s",
    "'",
    ".",
    ",",
    "!",
    "7",
    " ",
    "\n",
]
TEXT_FRAGMENTS += [
    "\xa0",
    "\x1c",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "×",
    "中",
    "Œ",
    "#",
    "<",
    "̸",
]


@pytest.fixture(scope="module")
def encoder(word_tokenizer):
    return WordEncoder(word_tokenizer)


@pytest.fixture(scope="module")
def library(word_tokenizer):
    return Tokenizer.from_file(word_tokenizer)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 20)),
        max_size=8,
    ),
    st.integers(0, 200),
    st.integers(0, 200),
    st.sampled_from([2, 4]),
)
def test_expand_recovers_any_slice_of_input(repeats, start, stop, min_count):
    ids = [token for pattern, count in repeats for token in pattern * count]
    grammar = compress(np.array(ids, int), min_count)
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_compress_replaces_most_frequent_pair_first_and_nests_rules():
    grammar = compress(np.array([1, 2, 3, 9, 1, 2, 3, 8, 1, 2]), min_count=2)
    assert grammar.rules.tolist() == [[1, 2], [10, 3]]
    assert grammar.lengths.tolist() == [2, 3]
    assert grammar.sequence.tolist() == [11, 9, 11, 8, 10]


@pytest.mark.parametrize(
    "piece", [[7], range(500), [0, 9_000_000, 5]], ids=["run", "text", "wide"]
)
def test_repeated_pattern_compresses_to_about_one_copy(piece):
    ids = np.resize(np.array(piece), 300_000)
    grammar = compress(ids)
    assert len(grammar.rules) + len(grammar.sequence) < len(piece) + 100
    assert (grammar.expand() == ids).all()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_bit_packing_round_trip(values):
    assert unpack_bits(pack_bits(np.array(values, np.int64))).tolist() == values


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_word_encoder_matches_full_text_tokenization(encoder, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(pa.array(texts)).to_pylist() == expected


def test_word_encoder_handles_latin_letters_before_punctuation(encoder, library):
    texts = [
        " ".join(f"a{chr(codepoint)}{punct}" for punct in punctuation)
        for codepoint in range(0x41, 0x190)
    ]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(pa.array(texts)).to_pylist() == expected


def test_word_encoder_rejects_whitespace_preserving_tokenizer(byte_tokenizer):
    with pytest.raises(ValueError, match="word-level"):
        WordEncoder(byte_tokenizer)


def test_token_files_store_one_stream_ordered_by_doc_id(
    spark, encoder, library, tmp_path
):
    rng, output_dir = random.Random(0), str(tmp_path)
    texts = EDGE_CASE_TEXTS + [generate_text(rng, 200) for _ in range(60)]
    ordered = [(None, "no id"), (-1, "a"), (-1, "a"), (-1, "b"), *enumerate(texts)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    shuffled = rng.sample(ordered, len(ordered))
    docs = table(
        session, "doc_id long, text string", shuffled, clashing="part start ids"
    )
    write_token_files(docs, output_dir, encoder, end_id=1, shard_tokens=2_000)
    shards = spark.read.parquet(f"{output_dir}/shards")
    assert 1 < shards.select("part").distinct().count() < shards.count()

    stream, expected = [], []
    for doc_id, text in ordered:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert read_token_files(spark, output_dir).orderBy("start").collect() == expected
    start = len(stream) - 9_001
    chunks = sorted(read_token_range(spark, output_dir, start, start + 7_777).collect())
    assert chunks[0].start == start
    actual = np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4")
    assert actual.tolist() == stream[start : start + 7_777]
