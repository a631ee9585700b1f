"""Readers for raw exports and writers for cleaned tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.sources.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of one exported table below a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_pattern(root: str, name: str) -> str:
    """One exported table as a stream's source, whether it is a file or a folder of files.

    A stream takes a plain path for a folder, so the name is given as a pattern.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_raw(spark: SparkSession, root_or_paths: str | Iterable[str], name: str) -> DataFrame:
    """Read one raw table with its declared schema, columns bound by name.

    ``root_or_paths`` is either a data folder holding ``<name>.parquet`` or an
    explicit list of export files or globs (all files of one export).  Raises
    ``FileNotFoundError`` when nothing matches, before any job runs.
    """
    schema = RAW_SCHEMAS[name]
    if isinstance(root_or_paths, str):
        paths = [table_path(root_or_paths, name)]
    else:
        paths = list(root_or_paths)
    if not paths:
        raise FileNotFoundError(f"no {name} export files given")
    try:
        return spark.read.schema(schema).parquet(*paths)
    except Exception as exc:  # AnalysisException: PATH_NOT_FOUND / empty glob
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"no {name} export file found at {paths}") from exc
        raise


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder), the
    shared location the cluster names.  Only a local-mode session without one
    gets a fresh folder of its own, as test sessions do.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    import tempfile

    root = tempfile.mkdtemp(prefix="hydrolens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_table_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one written table below :func:`output_root`."""
    return os.path.join(output_root(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to a new folder, optionally partitioned.

    Partitioned rows are first rebalanced by the partition columns: each task
    writes few folders, and Spark splits a partition value that holds many rows
    over as many tasks as its size needs.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_table(spark: SparkSession, path: str, columns: list[str], schema=None) -> DataFrame:
    """Read a written table back, columns in the given order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).select(*columns)


def folder_values(df: DataFrame, column: str) -> list[str]:
    """The values of a column that a stored table is partitioned by, from the names of its folders; no row is read."""
    return sorted({path.rsplit(f"/{column}=", 1)[1].split("/")[0] for path in df.inputFiles()})


def paths_by_header(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """The files that ``paths`` and globs stand for, grouped by their first line."""
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("at"),
                                          "_metadata.file_block_start").where("file_block_start = 0")
    found: dict[str, list[str]] = {}
    for row in lines.groupBy("path").agg(F.min_by("value", "at").alias("header")).orderBy("path").collect():
        found.setdefault(row["header"], []).append(row["path"])
    return found


def read_csv_export(spark: SparkSession, paths: Iterable[str], name: str) -> DataFrame:
    """Read CSV exports of one table, aligning columns by header name.

    ``paths`` are files, folders or globs.  Files are read with their own
    header (one scan for all files with the same), so files whose columns are
    in a different order, or lack a column, line up by name instead of by
    position; quoted cells may hold line breaks and doubled quotes.  The union
    is then typed to the declared schema: numbers only when the text is a plain
    decimal, timestamps by ``yyyy-MM-dd HH:mm:ss[.SSSSSS]``, everything else as
    text.  Raises ``FileNotFoundError`` when no file is given or none exists.
    """
    from hydrolens.functions import parse_decimal_text
    from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampNTZType

    paths = list(paths)
    if not paths:
        raise FileNotFoundError(f"no {name} export files given")
    schema = RAW_SCHEMAS[name]
    try:
        groups = paths_by_header(spark, paths)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"no {name} export file found at {paths}") from exc
        raise
    if not groups:
        raise FileNotFoundError(f"only empty {name} export files at {paths}")
    frames = [spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
              .option("escape", '"').csv(files) for files in groups.values()]
    raw = frames[0]
    for f in frames[1:]:
        raw = raw.unionByName(f, allowMissingColumns=True)
    cols = []
    for field in schema.fields:
        c = F.col(field.name) if field.name in raw.columns else F.lit(None).cast("string")
        if isinstance(field.dataType, DoubleType):
            c = parse_decimal_text(c)
        elif isinstance(field.dataType, (IntegerType, LongType)):
            c = parse_decimal_text(c).cast(field.dataType)
        elif isinstance(field.dataType, TimestampNTZType):
            c = F.try_to_timestamp(c).cast("timestamp_ntz")
        cols.append(c.alias(field.name))
    return raw.select(*cols)
