"""The whole corpus pipeline on the smallest sample."""

from pyspark.sql import functions as F

import corpus_pipeline
from hydrolens.llm.bpe import decode_ids
from hydrolens.llm.columns import tokenizer_file


def test_what_is_left_is_clean_and_encoded(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    done = decode_ids(corpus_pipeline.run(spark, sf0001), tokenizer_file("byte_bpe_50k.json")).cache()
    rows = done.collect()
    assert 0 < len(rows) < documents.count() and len({r.doc_id for r in rows}) == len(rows)
    assert {*documents.columns, "token_ids"} <= set(done.columns)
    assert all(r.decoded == (r.text or "") for r in rows)
    assert len({r.text for r in rows}) == len(rows)
    # Texts differ from the stored ones only where personal data was replaced, by as many characters.
    before = documents.select("doc_id", F.col("text").alias("stored"))
    changed = done.join(before, "doc_id").where("text != stored")
    assert 0 < changed.count() < len(rows) / 2 and changed.where(r"NOT stored RLIKE '[0-9@]|\\p{Lu}\\p{L}+ \\p{Lu}'").count() == 0
