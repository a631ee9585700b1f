"""The operators applied to the tables of a folder: one function of (spark, folder) each."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.llm.bpe import decoded_text, encode_texts, ids_sha256
from hydrolens.llm.columns import HELD_OUT_FOLD, fold, tokenizer_file
from hydrolens.llm.decontamination import find_leaks
from hydrolens.llm.filter_audit import audit_orders, failure_counts
from hydrolens.llm.language_id import learn_dictionaries, predict_language
from hydrolens.llm.near_duplicates import near_duplicates
from hydrolens.llm.packing import pack_documents
from hydrolens.llm.personal_data import replace_personal_data
from hydrolens.llm.quality_classifier import GOOD, fit_neighbours, quality_score
from hydrolens.llm.quality_rules import judge_quality
from hydrolens.llm.token_counts import count_tokens
from hydrolens.llm.toxicity import fit_severity, score_toxicity

BYTE_BPE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

SURROGATE_KEY = "spark.hydrolens.surrogateKey"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """The secret of the session's setting ``spark.hydrolens.surrogateKey``, for surrogates that stay the same between runs.

    Without it each run has a random key that is kept nowhere, so that nobody can undo its surrogates.
    """
    return spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    tokenizer = tokenizer_file(BYTE_BPE)
    encoded = encode_texts(read(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    # In one step, so that both digests are made by the same Python worker.
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), ids_sha256("token_ids").alias("ids_sha256"),
                          F.sha2(decoded_text("token_ids", tokenizer), 256).alias("decoded_sha256"))


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in place of personal data, and how many there are."""
    return replace_personal_data(read(spark, folder, "documents"), surrogate_key(spark)).select(
        "doc_id", "text", "n_entities", "n_clashes")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether rules and isolation forest keep it."""
    return judge_quality(read(spark, folder, "documents"), read(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    documents = read(spark, folder, "documents")
    model = fit_neighbours(documents, read(spark, folder, "labels"))
    return (documents.select("doc_id", (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"),
                             quality_score(F.col("text"), model, documents).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document and whether it exceeds a context of 512 tokens."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(documents, tokenizer_file(BYTE_BPE)).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    documents = read(spark, folder, "documents")
    found = predict_language(F.col("text"), learn_dictionaries(documents))
    return documents.select("doc_id", (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"),
                            found.alias("found")).select("doc_id", "held_out", "found.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates(read(spark, folder, "documents")).drop("text_key")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of toxic language in every document."""
    documents = read(spark, folder, "documents")
    return score_toxicity(documents.select("doc_id", "text"), fit_severity(documents, read(spark, folder, "labels"))) \
        .drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in each language and each order in which they could run."""
    return audit_orders(failure_counts(read(spark, folder, "documents"), read(spark, folder, "labels")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_file(BYTE_BPE)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
