"""Tests for the corpus pipeline on known cases. All texts, and the toxic term, are synthetic."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import generate_text, table, write_tables
from trailhouse.llm.corpus import SCHEMAS
from trailhouse.sources.parquet import store_table

pytestmark = pytest.mark.filterwarnings(
    "ignore::trailhouse.llm.mixing.UnreachableMixWarning"
)

CONFLICTING_COLUMNS = (
    "kept keep_id count fingerprint component_id topic n_tokens probability sampled ids"
)


def test_each_stage_drops_only_expected_documents(spark, tmp_path, byte_tokenizer):
    rng = random.Random(0)
    texts = {doc_id: generate_text(rng, 60) for doc_id in range(120)} | {
        120: generate_text(rng, 30_000)
    }
    toxic_texts = {
        doc_id: f"{generate_text(rng, 60)} zoglot zoglot" for doc_id in range(200, 230)
    }
    texts |= toxic_texts | {
        300: texts[7],
        301: f"{texts[120]} ka",
        302: None,
        303: "",
        None: "no id",
    }
    records = [
        (
            doc_id,
            text,
            rng.choice(["en", None]),
            rng.choice(["a", "a", "b", None]),
            None,
        )
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, 1, int(doc_id in toxic_texts))
        for doc_id in [*range(80), *range(200, 220)]
    ]
    data_dir = write_tables(tmp_path, documents=records, labels=labels)
    docs = table(
        spark, SCHEMAS["documents"], [*records, records[5]], CONFLICTING_COLUMNS
    )
    input_columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = store_table(stage(spark, docs, data_dir), str(tmp_path / name))
        ids_by_stage[name] = [row.doc_id for row in docs.select("doc_id").collect()]

    assert set(ids_by_stage["toxicity"]) == texts.keys() - toxic_texts.keys()
    assert sorted(ids_by_stage["exact_dedup"]) == sorted(
        set(ids_by_stage["toxicity"]) - {7, 302, None}
    )
    assert set(ids_by_stage["simhash_near_dedup"]) == set(
        ids_by_stage["exact_dedup"]
    ) - {301}
    assert set() < set(ids_by_stage["mixing"]) < set(ids_by_stage["simhash_near_dedup"])
    assert sorted(ids_by_stage["bpe"]) == sorted(ids_by_stage["mixing"])
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    for row in docs.collect():
        assert row.ids == tokenizer.encode(texts[row.doc_id]).ids and row.round_trips


@pytest.mark.parametrize("tables", ["small", "empty_corpus"], indirect=True)
def test_pipeline_end_to_end(spark, tables, small):
    encoded_df = corpus_pipeline.run(spark, tables)
    assert encoded_df.columns == [
        "doc_id",
        "lang",
        "source",
        "ids",
        "n_tokens",
        "round_trips",
    ]
    assert encoded_df.count() == encoded_df.select("ids").distinct().count()
    assert encoded_df.isEmpty() == (tables != small)
