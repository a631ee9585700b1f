"""A stored search index of the data tables' text, and word counts answered from it.

Three tables are stored.  ``words`` has every word of a table with the number of
rows that hold it, ``parts`` the words by their runs of three letters, so words
that contain a term are found without reading all of them, and ``rows`` the word
set of each row.  Most terms are part of one word, whose count is the answer.
Only for others are rows looked up, so that none counts twice.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.operators.search import searchable_cells
from hydrolens.sources.readers import write_table

WORD = r"[\p{L}\p{Nd}]+"
# Shorter terms cannot be looked up by their parts.
SHORTEST = 3


def words_of(text: Column) -> Column:
    """The distinct longest runs of letters and digits of a lower-cased text; null gives none."""
    return F.array_distinct(F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>")))


def _parts(word: Column) -> Column:
    starts = F.sequence(F.lit(1), F.length(word) - (SHORTEST - 1))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(word, at, F.lit(SHORTEST))))


def build_index(tables: dict[str, DataFrame], folder: str) -> None:
    """Write the index of cleaned tables, by dataset name, to a new folder."""
    words = F.filter(words_of(F.col("cells")), lambda w: F.length(w) >= SHORTEST)
    sets = []
    for name, table in tables.items():
        cells = F.filter(F.array(*searchable_cells(table)), lambda c: c.isNotNull())
        # A line end keeps words of neighbouring cells apart.
        texts = table.select(F.array_join(cells, "\n").alias("cells"))
        sets.append(texts.select(F.lit(name).alias("dataset"), F.sort_array(words).alias("words")))
    rows = reduce(DataFrame.unionByName, sets)
    write_table(rows, os.path.join(folder, "rows"))
    spark = rows.sparkSession
    counts = (spark.read.parquet(os.path.join(folder, "rows")).select("dataset", F.explode("words").alias("word"))
              .groupBy("dataset", "word").agg(F.count("*").alias("matches")))
    write_table(counts, os.path.join(folder, "words"))
    parts = spark.read.parquet(os.path.join(folder, "words")).select("dataset", "word", "matches", F.explode(_parts(F.col("word"))).alias("part"))
    write_table(parts, os.path.join(folder, "parts"))


def count_matches(spark: SparkSession, folder: str, terms: DataFrame) -> DataFrame:
    """Rows (term, dataset, matches): in how many rows of each table a text or date cell contains the term.

    ``terms`` has distinct lower-cased ``term`` of letters and digits, of at
    least three characters; others are not found.
    """
    asked = terms.where(F.length("term") >= SHORTEST).select("term", F.substring("term", 1, SHORTEST).alias("part"))
    found = (spark.read.parquet(os.path.join(folder, "parts")).join(asked, "part").where(F.contains("word", "term"))
             .select("term", "dataset", "word", "matches"))
    by_term = found.groupBy("term", "dataset").agg(F.count("*").alias("n_words"), F.max("matches").alias("matches"))
    several = by_term.where("n_words > 1").select("term", "dataset")
    # Stored, so that Spark knows its size: while it is small, the rows stay where they are.
    looked_up = os.path.join(folder, f"looked-up-{uuid.uuid4().hex[:12]}")
    write_table(found.join(several, ["term", "dataset"]).select("term", "dataset", "word"), looked_up)
    # A row counts with the first of its words that contain the term.
    first = F.filter("words", lambda word: F.contains(word, F.col("term")))[0]
    rows = (spark.read.parquet(os.path.join(folder, "rows")).select("dataset", "words", F.explode("words").alias("word"))
            .join(spark.read.parquet(looked_up), ["dataset", "word"]).where(F.col("word") == first)
            .groupBy("term", "dataset").agg(F.count("*").alias("matches")))
    return by_term.where("n_words = 1").select("term", "dataset", "matches").unionByName(rows)


def asked_words(questions: DataFrame) -> DataFrame:
    """Each word of the questions with the number of questions that have it: term, questions."""
    return (questions.select(F.explode(words_of(F.lower("text"))).alias("term")).where(F.length("term") >= SHORTEST)
            .groupBy("term").agg(F.count("*").alias("questions")))
