"""Classifiers: exact statistics by brute force, held-out accuracy on the sample, odd rows."""

import os
import re

import pytest
from pyspark.sql import functions as F

from hydrolens.llm import jobs
from hydrolens.llm.language_id import predict_language
from hydrolens.llm.quality_classifier import fit_neighbours, quality_score
from hydrolens.llm.quality_rules import judge_quality, text_counts
from hydrolens.llm.toxicity import score_toxicity

ODD = [(1, None), (2, ""), (3, "12 34 !!"), (None, "word " * 30_000), (4, "tie"), (4, "tie")]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_rule_statistics(spark):
    for text in ("", " \n\n ", "a b c a b c d", "a a a a", "x\ny\nx\n x\n\n", "ünï # <b> z\x1cq " * 3, "one\vtwo\ftwo"):
        assert text_counts(text)[:5] == brute_counts(text), text


def accuracy(found, truth, column, label):
    rows = found.join(truth, "doc_id").select(column, label).collect()
    return sum(int(a) == int(b) for a, b in rows) / len(rows)


def test_held_out_quality_and_language(spark, folder):
    labels = jobs.read(spark, folder, "labels")
    assert accuracy(jobs.document_quality(spark, folder).where("held_out"), labels, "predicted", "quality") > 0.97
    found = jobs.document_languages(spark, folder).where("held_out").join(
        jobs.read(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()


def test_quality_of_texts_that_differ_in_words_only(spark):
    # Made-up sentences: both kinds have words of the same lengths, in the same order of signs.
    good, bad = ["river", "valve", "meter", "basin"], ["prize", "bonus", "click", "offer"]
    texts = [" ".join(f"The {words[(i + k) % 4]} and {words[(i * k) % 4]}." for k in range(3 + i % 5))
             for i in range(60) for words in (good, bad)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("quality"))
    model = fit_neighbours(docs, labels)
    asked = spark.createDataFrame([("The basin and valve. The meter and river.",), ("The offer and click. The bonus and prize.",)], "text string")
    scores = [r[0] for r in asked.select(quality_score(F.col("text"), model, asked)).collect()]
    assert scores[0] > 0.9 and scores[1] < 0.1


def test_toxic_and_odd_texts_are_told_apart(spark, folder):
    labels = jobs.read(spark, folder, "labels")
    toxic = jobs.toxic_documents(spark, folder).withColumnRenamed("toxic", "found").join(labels, "doc_id")
    assert toxic.where("found = 1 and toxic = 0").count() <= 2
    assert toxic.where("found = 1 and toxic = 1").count() > 0.5 * toxic.where("toxic = 1").count()
    rules = jobs.quality_rules(spark, folder).join(labels, "doc_id")
    assert rules.where("kept and quality = 0").count() <= 2
    assert rules.where("not kept and not base_failed and quality = 1").count() < 0.03 * rules.count()


def test_nulls_and_missing_models(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    judged = judge_quality(docs, labels)
    assert judged.count() == len(ODD) and judged.where("kept").count() == 0
    assert [r.toxic for r in score_toxicity(docs, None).collect()] == [0] * len(ODD)
    assert {r[0] for r in docs.select(quality_score(F.col("text"), None, docs)).collect()} == {0.5}
    found = docs.select(predict_language(F.col("text"), {"xx": b"word tie"}).alias("p")).select("p.lang_pred").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "xx", "xx", "xx"]
