"""What quality filters remove in every order in which they could run.

A document that fails several filters is removed by the first of them in the
order, so what a filter seems worth depends on what ran before it.  All orders
are numbered lexicographically.  Those in which a set of failed filters makes a
document go at a given step share a prefix and so have neighbouring numbers.
Counts are added where such an interval begins and taken off where it ends; one
running sum over the numbers then gives the totals of all orders.
"""

from __future__ import annotations

import hashlib
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.llm.columns import per_text, settled

FILTERS = ("A", "B", "C", "D", "E")
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = "#$%&*|"
CAPITALS = bytes(range(65, 91))
COPY = 1 << FILTERS.index("E")


def text_failures(text: str | None) -> tuple[int, bytes]:
    """The filters A to D that a text fails, as bits, and a digest of the text.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over
    3% of the characters are capitals A to Z.  D: has one of ``SYMBOLS``.  A
    null text is an empty one.
    """
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    failed = (len(words) < MIN_WORDS,
              100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * (len(data) - len(data.translate(None, CAPITALS))) > MAX_CAPITALS_PERCENT * len(text),
              any(symbol in text for symbol in SYMBOLS))
    return sum(fails << bit for bit, fails in enumerate(failed)), hashlib.blake2b(data, digest_size=16).digest()


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and failed filters: part, failed (bits), n, good, toxic.

    The part is the language, an empty string where it is null.  Filter E is
    failed by a document whose text a smaller doc_id has too; without a doc_id
    it is not failed.  ``good`` and ``toxic`` count documents with such a label.
    """
    marks = labels.groupBy("doc_id").agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                                         F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    read = per_text(lambda: text_failures, {"failed": "int", "digest": "binary"})
    kind = ["digest", "part", "failed", "good", "toxic"]
    rows = (documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), read("text").alias("read"))
            .select("doc_id", "part", "read.*").join(marks, "doc_id", "left")
            .fillna(False, ["good", "toxic"]).groupBy("doc_id", *kind).agg(F.count("*").alias("n")))
    # Copies are counted by kind before their first id is looked for, so a text of any number of copies is a few rows.
    texts = rows.groupBy(*kind).agg(
        F.min("doc_id").alias("first"), F.sum("n").alias("n"), F.coalesce(F.min_by("n", "doc_id"), F.lit(0)).alias("n_first"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("n_unnamed"))
    earliest = F.min("first").over(Window.partitionBy("digest"))
    split = (texts.withColumn("fresh", F.col("n_unnamed") + F.when(F.col("first") == earliest, F.col("n_first")).otherwise(0))
             .select("part", "good", "toxic", F.explode(F.array(
                 F.struct("failed", F.col("fresh").alias("n")),
                 F.struct((F.col("failed") + COPY).alias("failed"), (F.col("n") - F.col("fresh")).alias("n")))).alias("c"))
             .select("part", "good", "toxic", "c.*"))
    return split.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def lehmer_rank(prefix: tuple[int, ...], size: int) -> int:
    """The lexicographic number of the first order of ``size`` filters that begins with ``prefix``."""
    return sum((filter_ - sum(earlier < filter_ for earlier in prefix[:at])) * factorial(size - 1 - at)
               for at, filter_ in enumerate(prefix))


def removal_intervals(size: int) -> list[tuple[int, int, int, int]]:
    """Rows (failed, step, first, end): orders in which documents that fail ``failed`` go at ``step``."""
    found = []
    for step in range(1, size + 1):
        for prefix in permutations(range(size), step):
            first = lehmer_rank(prefix, size)
            passed = sum(1 << filter_ for filter_ in prefix[:-1])
            found += [(failed, step, first, first + factorial(size - step)) for failed in range(1 << size)
                      if failed >> prefix[-1] & 1 and not failed & passed]
    return found


def audit_orders(counts: DataFrame, filters: tuple[str, ...] = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, for the counts of ``failure_counts``.

    kept: documents left after the step.  removed: removed at it.  redundant:
    fail its filter, but were removed before.  unique_fails: fail no other
    filter.  good_lost, toxic_lost: those removed at it with such a label.
    shapley: what its filter removes, summed over all orders.  A part without
    failures has rows of zeros; no documents give no rows.
    """
    spark, size = counts.sparkSession, len(filters)
    counts = settled(counts)
    orders = spark.createDataFrame(
        [(rank, step, filters[bit], bit, "".join(filters[i] for i in order))
         for rank, order in enumerate(permutations(range(size))) for step, bit in enumerate(order, 1)],
        "rank int, step int, filter string, bit int, filter_order string")
    intervals = spark.createDataFrame(removal_intervals(size), "failed int, step int, first int, end int")
    values = ["n", "good", "toxic"]

    changes = (counts.join(F.broadcast(intervals), "failed").select("part", "step", F.explode(F.array(
        F.struct(F.col("first").alias("rank"), *values),
        F.struct(F.col("end").alias("rank"), *[(-F.col(v)).alias(v) for v in values]))).alias("c"))
        .select("part", "step", "c.*"))
    parts = counts.groupBy("part").agg(F.sum("n").alias("total"), *[
        F.sum(F.when(F.col("failed").bitwiseAND(1 << bit) > 0, F.col("n")).otherwise(0)).alias(f"fails_{bit}")
        for bit in range(size)], *[
        F.sum(F.when(F.col("failed") == 1 << bit, F.col("n")).otherwise(0)).alias(f"only_{bit}") for bit in range(size)])
    places = (parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(size))).alias("step"))
              .select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(factorial(size) - 1))).alias("rank"),
                      *[F.lit(0).cast("long").alias(v) for v in values]))
    running = Window.partitionBy("part", "step").orderBy("rank")
    removed = (changes.unionByName(places).groupBy("part", "step", "rank").agg(*[F.sum(v).alias(v) for v in values])
               .select("part", "step", "rank", *[F.sum(v).over(running).alias(v) for v in values])
               .join(F.broadcast(orders), ["rank", "step"]))

    of_filter = F.array(*[F.struct(F.col(f"fails_{bit}").alias("fails"), F.col(f"only_{bit}").alias("only"))
                          for bit in range(size)])
    sums = parts.select("part", "total", of_filter.alias("of_filter"))
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return removed.join(sums, "part").withColumn("own", F.col("of_filter")[F.col("bit")]).select(
        "part", "filter_order", "step", "filter",
        (F.col("total") - F.sum("n").over(so_far)).alias("kept"), F.col("n").alias("removed"),
        (F.col("own.fails") - F.col("n")).alias("redundant"), F.col("own.only").alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "bit")).alias("shapley"))
