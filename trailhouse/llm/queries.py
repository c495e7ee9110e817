"""Queries that run each operator on a full exported table. All take ``(spark, tables)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhouse.llm import corpus
from trailhouse.llm.bpe import BytePairCodec
from trailhouse.llm.corpus import read_table, tokenizer_file
from trailhouse.llm.exact_dedup import DigestIndex
from trailhouse.llm.language_id import fit_language_identifier
from trailhouse.llm.language_model import fit_language_model
from trailhouse.llm.search import quantise_embeddings, top_k
from trailhouse.llm.simhash import near_duplicate_groups
from trailhouse.llm.token_files import read_token_files, write_token_files
from trailhouse.llm.word_encoder import WordEncoder
from trailhouse.session import new_work_folder

QUERY_STRIDE = 100
BACKFILL_LOADS = 2


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(tokenizer_file(corpus.BYTE_TOKENIZER))
    encoded_df = _read_documents(spark, tables).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    ids_csv = F.array_join(F.col("coded.ids").cast("array<string>"), ",")
    return encoded_df.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents for evaluation."""
    docs = _read_documents(spark, tables)
    held_out = _is_held_out(5)
    prediction = (
        fit_language_identifier(docs.filter(~held_out))
        .predict("text")
        .alias("predicted")
    )
    predictions_df = docs.select("doc_id", held_out.alias("held_out"), prediction)
    return predictions_df.select("doc_id", "held_out", "predicted.*")


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's neural and unigram log10 probabilities, with a 10% holdout."""
    docs = _read_documents(spark, tables)
    held_out = _is_held_out(10)
    model = fit_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the latest one with identical text, using a new digest index."""
    index = DigestIndex(spark, new_work_folder(spark, "digest-index"))
    return index.deduplicate(_read_documents(spark, tables), BACKFILL_LOADS)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(_read_documents(spark, tables))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's sampling probability and whether it is in the training mix."""
    return corpus.training_mix(_read_documents(spark, tables))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's expected severity, its grade, and whether it is flagged as toxic."""
    prediction = corpus.toxicity_model(spark, tables).predict("text").alias("predicted")
    predictions_df = (
        _read_documents(spark, tables)
        .select("doc_id", prediction)
        .select("doc_id", "predicted.*")
    )
    return predictions_df.withColumn(
        "toxic", F.col("toxic_probability") > corpus.TOXICITY_THRESHOLD
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th vector by quantised inner product."""
    vectors = quantise_embeddings(read_table(spark, tables, "embeddings"))
    return top_k(vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors)


def token_file_contents(spark: SparkSession, tables: str) -> DataFrame:
    """Write compressed token files and return each document's offset, length and checksum."""
    output_dir = new_work_folder(spark, "token-files")
    encoder = WordEncoder(tokenizer_file(corpus.WORD_TOKENIZER))
    write_token_files(
        _read_documents(spark, tables), output_dir, encoder, corpus.END_ID
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents")


def _is_held_out(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 0


UNIGRAM_SCORES_SQL = r"""
WITH RECURSIVE checksums (doc_id, digits, step, crc) AS (
    SELECT doc_id, CAST(doc_id AS VARCHAR), 0, CAST(4294967295 AS BIGINT) FROM documents
    UNION ALL
    SELECT doc_id, digits, step + 1,
           xor(crc >> 1, (xor(crc, ascii(digits[step // 8 + 1]) >> (step % 8)) & 1) * 3988292384)
    FROM checksums WHERE step < 8 * length(digits)
), tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 10 = 0 AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents JOIN checksums USING (doc_id) WHERE step = 8 * length(digits)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT CAST(coalesce(sum(seen), 0) AS BIGINT) FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1)
                 / (SELECT coalesce(sum(seen), 0) + 0.1 * (count(*) + 1) FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           CAST(coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.weights, v.weights)]), 0)
                AS BIGINT) AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""
