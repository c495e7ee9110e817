"""Schemas of the exported corpus tables, and configuration for the operators that run on them."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.llm.arrays import get_offsets, row_sums, text_bytes, apply_text_udf
from trailhouse.llm.mixing import fit_mixture, keyword_topic, mix
from trailhouse.llm.toxicity import ToxicityModel, fit_toxicity_model
from trailhouse.session import cut_lineage

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
TOXICITY_THRESHOLD = 0.5

# Exponents applied to the observed proportions: sources are flattened most, and topics least.
MIX_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.9}
# Documents have no topic column, so the topic is inferred from these keywords.
TOPIC_KEYWORDS = {
    "legal": ("License", "license", "Copyright"),
    "technical": ("password", "token =", "://"),
    "contact": ("@",),
    "tabular": (" | ",),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(folder, name)


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Fit a model on the labelled documents with three grades: clean, toxic, low-quality toxic."""
    toxic = F.col("toxic")
    is_low_quality = F.col("quality").eqNullSafe(0)
    grade = (toxic * (1 + is_low_quality.cast("int"))).alias("grade")
    grades_df = read_table(spark, tables_dir, "labels").select("doc_id", grade)
    return fit_toxicity_model(read_table(spark, tables_dir, "documents"), grades_df)


def training_mix(docs_df: DataFrame) -> DataFrame:
    """Apply :func:`~trailhouse.llm.mixing.mix` with ``MIX_TARGETS``, counting words as tokens."""
    return mix(cut_lineage(_select_mix_columns(docs_df)), MIX_TARGETS)


def training_sample(docs_df: DataFrame) -> DataFrame:
    """Return the full rows that :func:`training_mix` marks as sampled, without shuffling them."""
    return fit_mixture(_select_mix_columns(docs_df), MIX_TARGETS).sample(
        docs_df, topic=_topic()
    )


def _select_mix_columns(docs_df: DataFrame) -> DataFrame:
    n_words = apply_text_udf(_count_words, "long", "text")
    return docs_df.select(
        "doc_id", "source", "lang", _topic().alias("topic"), n_words.alias("n_tokens")
    )


def _topic() -> Column:
    return keyword_topic("text", TOPIC_KEYWORDS, other="general")


def _count_words(texts: pa.StringArray) -> pa.Array:
    data = text_bytes(texts)
    offsets = get_offsets(texts)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    can_start_word = np.append(True, is_whitespace)
    can_start_word[offsets] = True
    return pa.array(row_sums(can_start_word[:-1] & ~is_whitespace, offsets))
