"""From raw documents to token ids: filter, deduplicate, decontaminate, anonymise, encode.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``run`` writes
the result of each as Parquet in the session's shared checkpoint folder and
reads it as the next one's ``docs``, so no stage is computed twice and none
depends on executors that may be gone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hydrolens.llm.bpe import encode_texts
from hydrolens.llm.columns import tokenizer_file
from hydrolens.llm.decontamination import drop_leaks
from hydrolens.llm.jobs import BYTE_BPE, read, surrogate_key
from hydrolens.llm.near_duplicates import keep_one_per_class
from hydrolens.llm.personal_data import replace_personal_data
from hydrolens.llm.quality_classifier import keep_good
from hydrolens.sources import output_root


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read(spark, folder, "labels"))


def one_per_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one_per_class(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_leaks(docs, read(spark, folder, "benchmark"))


def anonymised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return replace_personal_data(docs, surrogate_key(spark)).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their token ids."""
    return encode_texts(docs, tokenizer_file(BYTE_BPE))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_per_class),
    ("benchmark decontamination", without_benchmark),
    ("personal data", anonymised),
    ("token ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    shared = output_root(spark)
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{shared}/corpus-{uuid.uuid4()}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
