"""Audit of raw tables: missing and unreadable cells, repeated headers and repeated rows.

All cells of a table are judged in one scan.  Repeated rows are found by a
fingerprint of 128 bits, so only fingerprints are shuffled, not rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from hydrolens.functions import parse_decimal_text, parse_mon_yy, parse_year, parse_ymd
from hydrolens.sources.schemas import SANITATION_SERVICE_MEASURES, WATER_SERVICE_MEASURES

DATE_PARSERS = {"date": lambda c: parse_ymd(c, "-"), "date_YYMMDD": lambda c: parse_ymd(c, "/"),
                "date_MMYY": parse_mon_yy, "date_YY": parse_year}
TEXT_MEASURES = {"water_service": WATER_SERVICE_MEASURES, "s_service": SANITATION_SERVICE_MEASURES}
HEADER_COLUMN = "date_MMYY"


def _fingerprint(columns: list[str]) -> list[Column]:
    """Two independent hashes of a row, in which a null differs from every value and place."""
    cells = [F.col(f"`{c}`") for c in columns]
    nulls = [cell.isNull() for cell in cells]
    return [F.xxhash64(*cells, *nulls).alias("low"), F.xxhash64(F.lit("other"), *nulls, *reversed(cells)).alias("high")]


def table_problems(name: str, raw: DataFrame) -> DataFrame:
    """One row per column and problem that occurs: dataset, column, problem, rows, share_pct.

    A row that repeats the header counts as that only.  ``missing``: null or
    blank text.  ``unreadable``: a date or number that cannot be read, or a
    number that is NaN or infinite.  ``repeated row``, column ``*``: rows beyond
    the first of equal ones.
    """
    is_header = F.col(HEADER_COLUMN).eqNullSafe(F.lit(HEADER_COLUMN)) if HEADER_COLUMN in raw.columns else F.lit(False)
    body = ~is_header
    checks = [(HEADER_COLUMN, "repeated header", is_header)] if HEADER_COLUMN in raw.columns else []
    for field in raw.schema.fields:
        cell = F.col(f"`{field.name}`")
        missing, unreadable = cell.isNull(), None
        if isinstance(field.dataType, StringType):
            missing = missing | ~cell.rlike(r"\S")
            if field.name in DATE_PARSERS:
                unreadable = DATE_PARSERS[field.name](cell).isNull()
            elif field.name in TEXT_MEASURES.get(name, []):
                unreadable = parse_decimal_text(cell).isNull()
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            unreadable = F.isnan(cell) | (F.abs(cell) == float("inf"))
        checks.append((field.name, "missing", body & missing))
        if unreadable is not None:
            checks.append((field.name, "unreadable", body & ~missing & unreadable))
    counts = raw.agg(F.count("*").alias("total"), *[F.count_if(found).alias(f"n{at}") for at, (_, _, found) in enumerate(checks)])
    cells = F.array(*[F.struct(F.lit(column).alias("column"), F.lit(problem).alias("problem"), F.col(f"n{at}").alias("rows"))
                      for at, (column, problem, _) in enumerate(checks)])
    by_cell = counts.select("total", F.explode(cells).alias("c")).select("total", "c.*")
    repeated = (raw.select(is_header.alias("is_header"), *_fingerprint(raw.columns)).groupBy("low", "high")
                .agg(F.count("*").alias("n"), F.count_if(~F.col("is_header")).alias("body"))
                .agg(F.sum("n").alias("total"), F.sum(F.greatest(F.col("body") - 1, F.lit(0))).alias("rows"))
                .select("total", F.lit("*").alias("column"), F.lit("repeated row").alias("problem"), "rows"))
    return by_cell.unionByName(repeated).where("rows > 0").select(
        F.lit(name).alias("dataset"), "column", "problem", "rows", (100 * F.col("rows") / F.col("total")).alias("share_pct"))


def raw_data_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """The problems of several raw tables, see :func:`table_problems`."""
    return reduce(DataFrame.unionByName, [table_problems(name, raw) for name, raw in tables.items()])
