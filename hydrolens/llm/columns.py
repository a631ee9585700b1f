"""Shared helpers: per-text Arrow functions, cut lineage, stable sampling."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.sources import output_root

HELD_OUT_FOLD = 2


def per_text(make: Callable[[], Callable[[str | None], tuple]], fields: dict[str, str]):
    """An Arrow UDF that maps each text to a struct of ``fields`` (name to Spark type).

    ``make`` runs once per task and returns the function applied to every text,
    so that models and caches are built once and live as long as the task.
    """
    ddl = "struct<" + ", ".join(f"{name}:{kind}" for name, kind in fields.items()) + ">"
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
             "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    types = [kinds[kind] for kind in fields.values()]
    names = list(fields)

    @F.arrow_udf(ddl)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = make()
        for batch in batches:
            rows = [apply(value.as_py()) for value in batch]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.StructArray.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types)], names=names)

    return run


def fold(doc_id: Column) -> Column:
    """crc32 of the id written as text, modulo 4; null ids fall in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4, F.lit(0))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Unlike a cached table it survives the loss of executors, and later steps do
    not repeat the work that led to it.
    """
    output_root(df.sparkSession)  # a local session without a checkpoint folder gets one here
    return df.checkpoint(eager=True)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
