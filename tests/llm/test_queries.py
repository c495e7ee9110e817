"""Tests for the corpus queries on typical, edge-case and empty tables."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.helpers import rows
from tests.llm.corpora import sql_rows
from trailhouse.llm import queries

on_all_tables = pytest.mark.parametrize(
    "tables", ["small", "odd_corpus", "empty_corpus"], indirect=True
)


def read_texts(data_dir):
    return sql_rows(
        data_dir, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@on_all_tables
def test_exact_duplicates(spark, tables):
    expected = sql_rows(tables, queries.EXACT_DUPLICATES_SQL)
    assert rows(queries.exact_duplicates(spark, tables)) == rows(expected)


@on_all_tables
def test_nearest_embeddings(spark, tables):
    expected = sql_rows(tables, queries.NEAREST_EMBEDDINGS_SQL)
    assert rows(queries.nearest_embeddings(spark, tables)) == rows(expected)


@on_all_tables
def test_document_likelihoods(spark, tables, small):
    actual = sorted(queries.document_likelihoods(spark, tables).collect())
    expected = sorted(sql_rows(tables, queries.UNIGRAM_SCORES_SQL))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], 1e-9
    )
    assert all(-np.inf < row.score < 0 for row in actual)
    if tables == small:
        score, base_score = np.sum(
            [(row.score, row.base_score) for row in actual if row.held_out], axis=0
        )
        assert score > 0.97 * base_score


@on_all_tables
def test_bpe_round_trip(spark, tables, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = []
    for doc_id, text in read_texts(tables):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        )
    assert rows(queries.bpe_round_trip(spark, tables)) == rows(expected)


@on_all_tables
def test_token_file_contents(spark, tables, word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = []
    offset = 0
    for doc_id, text in read_texts(tables):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert rows(queries.token_file_contents(spark, tables)) == rows(expected)


@on_all_tables
def test_document_languages(spark, tables, small):
    languages = dict(sql_rows(tables, "SELECT doc_id, lang FROM documents"))
    actual = queries.document_languages(spark, tables).collect()
    assert sorted(row.doc_id for row in actual) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    if tables == small:
        assert (
            np.mean([r.lang_pred == languages[r.doc_id] for r in actual if r.held_out])
            > 0.95
        )


@on_all_tables
@pytest.mark.filterwarnings("ignore::trailhouse.llm.mixing.UnreachableMixWarning")
def test_mixed_documents_count_words_as_tokens(spark, tables):
    expected = [
        (doc_id, len(text.encode().split())) for doc_id, text in read_texts(tables)
    ]
    result_df = queries.mixed_documents(spark, tables).select("doc_id", "n_tokens")
    assert rows(result_df) == rows(expected)


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"], indirect=True)
@pytest.mark.parametrize("query", [queries.near_duplicates, queries.document_toxicity])
def test_returns_one_row_per_document_without_nulls(spark, query, tables):
    actual = query(spark, tables).collect()
    assert sorted(row.doc_id for row in actual) == [
        doc_id for doc_id, _ in read_texts(tables)
    ]
    assert all(None not in tuple(row) for row in actual)
