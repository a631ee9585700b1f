"""Column catalog: example values, searchable documents, embeddings, retrieval.

* :func:`column_examples` finds the few smallest distinct values of every
  column in one scan per table: each task keeps only the ``n`` smallest
  distinct values per column of its partition (Arrow inside the task),
  and the per-partition survivors (``n`` per column per task) are merged.
* :func:`catalog_documents` turns table schemas, notes and examples into one
  text document per table and per column.
* :func:`embed_texts` maps text to a fixed-length L2-normalised vector of
  hashed token counts, with native expressions only.
* :func:`nearest_documents` ranks documents per query by cosine similarity
  through a token-bucket join, so only query-document pairs sharing a token
  bucket are ever formed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

EMBEDDING_DIM = 512
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Labels that every catalog document repeats say nothing about it.
LABELS = r"(?m)^(Dataset|Description|Columns|Column|Note|Examples):"

_LOCAL_SCHEMA = StructType([
    StructField("column", StringType()), StructField("whole", LongType()), StructField("num", DoubleType()),
    StructField("txt", StringType()), StructField("ts", TimestampNTZType()),
])


def _kind(dt) -> str:
    if isinstance(dt, (IntegerType, LongType)):
        return "int"
    if isinstance(dt, NumericType):
        return "num"
    if isinstance(dt, (TimestampType, TimestampNTZType)):
        return "ts"
    return "txt"


def plain_decimal(value: float) -> str:
    """The shortest digits that give the number, without exponent and with at least one after the point."""
    text = f"{Decimal(repr(value)):f}"
    return text if "." in text or value - value != 0 else text + ".0"


def _smallest_per_partition(kinds: dict[str, str], n: int):
    """Per task: the ``n`` smallest distinct non-null values of every column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep: dict[str, list] = {c: [] for c in kinds}
        for batch in batches:
            for c in kinds:
                vals = [v for v in batch.column(c).unique().to_pylist() if v is not None and v == v]
                keep[c] = heapq.nsmallest(n, set(keep[c]).union(vals))
        rows = [{"column": c, "whole": v if kinds[c] == "int" else None,
                 "num": float(v) if kinds[c] == "num" else None,
                 "txt": v if kinds[c] == "txt" else plain_decimal(float(v)) if kinds[c] == "num" else None,
                 "ts": v if kinds[c] == "ts" else None} for c, vals in keep.items() for v in vals]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("column", pa.string()), ("whole", pa.int64()), ("num", pa.float64()), ("txt", pa.string()),
            ("ts", pa.timestamp("us"))]))
    return run


def format_value(kind: str) -> Column:
    """Example value as text: plain decimals, plain integers, second-precision times."""
    if kind == "int":
        return F.col("whole").cast("string")
    if kind == "ts":
        frac = F.date_format("ts", "SSSSSS")
        base = F.date_format("ts", "yyyy-MM-dd HH:mm:ss")
        return F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))
    return F.col("txt")


def column_examples(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """Up to ``n`` smallest distinct non-null values of every column, as text."""
    parts = []
    for name, df in tables.items():
        kinds = {f.name: _kind(f.dataType) for f in df.schema.fields}
        local = df.mapInArrow(_smallest_per_partition(kinds, n), _LOCAL_SCHEMA)
        kind_map = F.create_map(*[x for c, k in kinds.items() for x in (F.lit(c), F.lit(k))])
        merged = local.dropDuplicates(["column", "whole", "num", "txt", "ts"]).withColumn(
            "_kind", kind_map[F.col("column")])
        w = Window.partitionBy("column").orderBy("whole", "num", "txt", "ts")
        top = merged.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
        value = F.coalesce(*[F.when(F.col("_kind") == k, format_value(k))
                             for k in ("int", "num", "ts", "txt")])
        parts.append(top.select(F.lit(name).alias("dataset"), "column", "position",
                                value.alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_documents(spark, columns: DataFrame, notes: DataFrame, examples: DataFrame) -> DataFrame:
    """One document per dataset and per column.

    ``columns``: (dataset, column, ordinal) of every table, ``notes``: the
    dataset notes table, ``examples``: :func:`column_examples` output.
    Only datasets present in both ``columns`` and ``notes`` get documents.
    """
    cols = columns.join(notes.select("dataset", "description", "column_notes"), "dataset")
    ds_docs = (cols.groupBy("dataset", "description")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(
                   F.struct("ordinal", "column"))), lambda s: s["column"]), ", ").alias("_cols"))
               .select(F.concat(F.lit("dataset::"), "dataset").alias("id"),
                       F.lit("dataset").alias("kind"), "dataset",
                       F.lit(None).cast("string").alias("column"),
                       F.concat(F.lit("Dataset: "), "dataset", F.lit("\nDescription: "),
                                "description", F.lit("\nColumns: "), "_cols").alias("text")))
    lines = notes.select("dataset", F.posexplode(F.split("column_notes", "\n")).alias("_ln", "_line"))
    note = (columns.join(lines, "dataset")
            .where(F.instr(F.col("_line"), F.col("column")) > 0)
            .groupBy("dataset", "column")
            .agg(F.min_by(F.col("_line"), F.col("_ln")).alias("_note")))
    ex = (examples.groupBy("dataset", "column")
          .agg(F.array_join(F.transform(F.array_sort(F.collect_list(
              F.struct("position", "value"))), lambda s: s["value"]), ", ").alias("_ex")))
    col_docs = (cols.select("dataset", "column").join(note, ["dataset", "column"], "left")
                .join(ex, ["dataset", "column"], "left")
                .select(F.concat(F.lit("column::"), "dataset", F.lit("::"), "column").alias("id"),
                        F.lit("column").alias("kind"), "dataset", "column",
                        F.concat(F.lit("Dataset: "), "dataset", F.lit("\nColumn: "), "column",
                                 F.lit("\nNote: "), F.coalesce(F.trim(F.regexp_replace(
                                     "_note", r"^\s+|\s+$", "")), F.lit("")),
                                 F.lit("\nExamples: "), F.coalesce("_ex", F.lit(""))).alias("text")))
    return ds_docs.unionByName(col_docs)


def schema_columns(spark, tables: dict[str, DataFrame]) -> DataFrame:
    """(dataset, column, ordinal) rows from table schemas (metadata only)."""
    rows = [(name, c, i) for name, df in tables.items() for i, c in enumerate(df.columns)]
    return spark.createDataFrame(rows, "dataset string, column string, ordinal int")


def _tokens(text: Column) -> Column:
    """Lower-case words and parts of column names, without a plural s."""
    words = F.regexp_extract_all(F.lower(F.regexp_replace(text, LABELS, "")), F.lit(TOKEN_PATTERN), F.lit(0))
    return F.transform(words, lambda word: F.regexp_replace(word, r"(?<=\p{L}{2})s$", ""))


def token_weights(df: DataFrame, id_col: str, text_col: str, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Sparse embedding: (id, bucket, weight), weights L2-normalised per id."""
    counts = (df.select(F.col(id_col).alias("id"), F.explode(_tokens(F.col(text_col))).alias("_tok"))
              .select("id", F.pmod(F.xxhash64("_tok"), F.lit(dim)).cast("int").alias("bucket"))
              .groupBy("id", "bucket").agg(F.count(F.lit(1)).cast("double").alias("_c")))
    norm = F.sqrt(F.sum(F.col("_c") * F.col("_c")).over(Window.partitionBy("id")))
    return counts.select("id", "bucket", (F.col("_c") / norm).alias("weight"))


def embed_texts(df: DataFrame, id_col: str, text_col: str, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Dense ``dim``-long L2-normalised hashed-token vectors, one per id."""
    sparse = token_weights(df, id_col, text_col, dim)
    entries = sparse.groupBy("id").agg(F.map_from_entries(F.collect_list(
        F.struct("bucket", "weight"))).alias("_m"))
    vec = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                      lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0)))
    ids = df.select(F.col(id_col).alias("id")).distinct()
    return (ids.join(entries, "id", "left")
            .select("id", F.when(F.col("_m").isNull(),
                                 F.array_repeat(F.lit(0.0), dim)).otherwise(vec).alias("vector")))


def nearest_documents(queries: DataFrame, docs: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` documents closest to each query by cosine similarity of weighted words.

    ``queries`` has (query_id, text); ``docs`` has (id, text).  A word weighs
    more the fewer documents have it.  Scores come from a join on the words
    themselves, so only pairs that share one are formed; ties (including
    all-zero scores) break by document id, and queries with fewer than ``k``
    overlapping documents are topped up with the lowest-id documents at score 0.
    """
    def counts(df: DataFrame, id_col: str) -> DataFrame:
        return (df.select(F.col(id_col), F.explode(_tokens(F.col("text"))).alias("word"))
                .groupBy(id_col, "word").agg(F.sqrt(F.count("*")).alias("n")))

    def weighted(words: DataFrame, id_col: str, weight: str) -> DataFrame:
        value = F.col("n") * F.col("rarity")
        length = F.sqrt(F.sum(value * value).over(Window.partitionBy(id_col)))
        return words.join(rarity, "word").select(id_col, "word", (value / length).alias(weight))

    in_docs = counts(docs.withColumnRenamed("id", "doc_id"), "doc_id")
    total = docs.agg(F.count("*").alias("total"))
    rarity = (in_docs.groupBy("word").agg(F.count("*").alias("found")).join(F.broadcast(total))
              .select("word", (F.log((F.col("total") + 1) / F.col("found"))).alias("rarity")))
    scored = (weighted(counts(queries, "query_id"), "query_id", "_qw").join(weighted(in_docs, "doc_id", "_dw"), "word")
              .groupBy("query_id", "doc_id").agg(F.sum(F.col("_qw") * F.col("_dw")).alias("score")))
    # The k lowest document ids, joined to every query on a constant key: k rows, bounded.
    filler_docs = docs.select(F.col("id").alias("doc_id")).orderBy("doc_id").limit(k) \
        .withColumn("_k", F.lit(0))
    filler = (queries.select("query_id").distinct().withColumn("_k", F.lit(0))
              .join(F.broadcast(filler_docs), "_k").select("query_id", "doc_id",
                                                           F.lit(0.0).alias("score")))
    best = scored.unionByName(filler).groupBy("query_id", "doc_id").agg(F.max("score").alias("score"))
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("doc_id"))
    return best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
