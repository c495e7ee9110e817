"""Corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage
and ``sf_dir`` is the directory of exported tables. Every stage except the last only filters the
rows of ``docs`` and preserves all input columns, regardless of their names.

All stages treat null text as an empty string and return no rows for empty input. From exact
deduplication onward, ``doc_id`` is the document key: rows with a null id are dropped, duplicate
rows are collapsed to one, and different texts that share an id are kept or dropped together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.llm import corpus
from trailhouse.llm.bpe import BytePairCodec
from trailhouse.llm.exact_dedup import DigestIndex
from trailhouse.llm.simhash import near_duplicate_groups
from trailhouse.session import new_work_folder
from trailhouse.sources.parquet import store_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using an ordinal model trained on the labelled documents."""
    prediction = corpus.toxicity_model(spark, sf_dir).predict("text")
    return docs.filter(prediction["toxic_probability"] <= corpus.TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest ``doc_id``."""
    dedup_df = DigestIndex(spark, new_work_folder(spark, "digest-index")).deduplicate(
        docs
    )
    return _filter_by_doc_ids(docs, dedup_df.filter("kept")).dropDuplicates(
        ["doc_id", "text"]
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per connected component (SimHash Hamming distance <= 3)."""
    components_df = near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return _filter_by_doc_ids(
        docs, components_df.filter(F.col("doc_id") == F.col("component_id"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token shares by source, language and topic."""
    return corpus.training_sample(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and flag whether they decode to the original text."""
    codec = BytePairCodec(corpus.tokenizer_file(corpus.BYTE_TOKENIZER))
    round_trip_col = codec.round_trip("text").alias("coded")
    return docs.select("doc_id", "lang", "source", "text", round_trip_col).select(
        "doc_id",
        "lang",
        "source",
        "coded.ids",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and rereading it."""
    work_dir = new_work_folder(spark, "corpus")
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def _filter_by_doc_ids(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    return docs.join(selected_df.select("doc_id"), "doc_id", "left_semi")
