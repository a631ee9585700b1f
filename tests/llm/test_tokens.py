"""The codec and token counts against the tokenizers library."""

import os
import re

from pyspark.sql import functions as F

from hydrolens.llm import jobs
from hydrolens.llm.bpe import BytePairCodec, decode_ids, encode_texts
from hydrolens.llm.columns import tokenizer_file
from hydrolens.llm.token_counts import count_tokens

PATH = tokenizer_file("byte_bpe_50k.json")
TEXTS = [None, "", " ", "a", "Hello, world! It's 2024.\n\n  Next", "<|endoftext|> in <|endoftext|>text", "naïve Ünï 日本語 😀",
         "x" * 3_000, "word " * 2_000, "ab" * 300 + "\r\n\t end", "\x00\x1c\x85\xa0|", "same", "same"]


def expected(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(PATH)
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    done = decode_ids(encode_texts(rows, PATH), PATH).orderBy("doc_id").collect()
    assert [row.token_ids for row in done] == expected(TEXTS)
    assert [row.decoded for row in done] == [text or "" for text in TEXTS]


def test_sample_documents_equal_the_library(spark, data_dir):
    texts = [r.text for r in spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).collect()]
    codec = BytePairCodec(PATH)
    assert [len(codec.encode(text)) // 4 for text in texts] == list(map(len, expected(texts)))


def test_cuts_are_never_inside_a_token():
    codec = BytePairCodec(PATH)
    for word in ("überflüssig", "日本語", "thing", "a\x00b"):
        assert b"".join(codec.fragments(word.encode())) == word.encode()
    assert list(codec.fragments(b"thing")) == [b"thing"]
    assert len(list(codec.fragments("日本".encode() + b"\x00q\x00"))) > 1


def test_counts_equal_the_library(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "n_tokens int, text string")
    counted = count_tokens(rows.withColumn("doc_id", F.col("n_tokens")), PATH).orderBy("doc_id").collect()
    assert [row.n_tokens for row in counted] == list(map(len, expected(TEXTS)))
    assert count_tokens(rows.limit(0), PATH).count() == 0


def test_digests_of_ids_and_text_share_a_python_worker(spark, sf0001, capsys):
    jobs.encoded_documents(spark, sf0001).explain()
    assert len(re.findall(r"^[ +:*()\d-]*ArrowEvalPython", capsys.readouterr().out, re.M)) == 2
