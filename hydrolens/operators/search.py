"""Keyword and typed column search over the cleaned data tables.

The column's Spark type decides how it is searched: numbers compare as
numbers, text by case-insensitive literal substring, dates by their
``yyyy-MM-dd`` text.  Keyword search counts every term in one scan per
table with conditional counts, instead of one scan per term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from hydrolens.functions import parse_decimal_text

_DATE_TYPES = (DateType, TimestampType, TimestampNTZType)


def searchable_cells(df: DataFrame) -> list[Column]:
    """Lower-cased text of every text cell and ``yyyy-MM-dd`` of every date cell."""
    cells = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            cells.append(F.lower(F.col(f.name)))
        elif isinstance(f.dataType, _DATE_TYPES):
            cells.append(F.date_format(F.col(f.name), "yyyy-MM-dd"))
    return cells


def keyword_match(df: DataFrame, term: str) -> Column:
    """True when any text or date cell contains ``term`` ignoring case; never for ''."""
    if term == "":
        return F.lit(False)
    needle = F.lit(term.lower())
    hits = [F.coalesce(c.contains(needle), F.lit(False)) for c in searchable_cells(df)]
    out = F.lit(False)
    for h in hits:
        out = out | h
    return out


def keyword_search(tables: dict[str, DataFrame], terms: list[str]) -> DataFrame:
    """Rows matching each term per table: (term, dataset, matches), matches > 0."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count(F.when(keyword_match(df, term), 1)).alias(f"_t{i}")
                          for i, term in enumerate(terms)])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(term).alias("term"), F.lit(name).alias("dataset"),
                     F.col(f"_t{i}").alias("matches"))
            for i, term in enumerate(terms)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("matches") > 0)


def keyword_rows(df: DataFrame, terms: list[str], dataset: str) -> DataFrame:
    """The matching rows of one table, for all terms in one scan: term, dataset, texts, numbers.

    ``texts`` holds the row's text and date cells and ``numbers`` its numeric
    cells, by column name and without nulls.
    """
    def cells(kinds: tuple, read, kind: str) -> Column:
        found = [F.when(F.col(f.name).isNotNull(), F.struct(
            F.lit(f.name).alias("name"), read(f).cast(kind).alias("value")))
            for f in sorted(df.schema.fields, key=lambda f: f.name) if isinstance(f.dataType, kinds)]
        empty = F.array().cast(f"array<struct<name:string,value:{kind}>>")
        return F.filter(F.array(*found), lambda c: c.isNotNull()) if found else empty

    def as_text(field) -> Column:
        return F.date_format(field.name, "yyyy-MM-dd") if isinstance(field.dataType, _DATE_TYPES) else F.col(field.name)

    matched = F.filter(F.array(*[F.when(keyword_match(df, term), F.lit(term)) for term in terms]), lambda t: t.isNotNull())
    return df.select(F.explode(matched).alias("term"), F.lit(dataset).alias("dataset"),
                     cells((StringType, *_DATE_TYPES), as_text, "string").alias("texts"),
                     cells((NumericType,), lambda f: F.col(f.name), "double").alias("numbers"))


def numeric_filter(df: DataFrame, col: str, op: str, value: float) -> DataFrame:
    """``>=``, ``<=`` or ``==`` on a column read as a number; nulls never match."""
    x = parse_decimal_text(F.col(col)) if not isinstance(df.schema[col].dataType, NumericType) \
        else F.col(col)
    v = F.lit(float(value))
    cond = {">=": x >= v, "<=": x <= v, "==": x == v}.get(op)
    if cond is None:
        raise ValueError(f"unsupported numeric operator {op!r}")
    return df.where(cond)


def text_filter(df: DataFrame, col: str, op: str, value: str) -> DataFrame:
    """Case-insensitive literal contains, starts with or ends with; nulls never match."""
    x, v = F.lower(F.col(col)), F.lit(value.lower())
    cond = {"contains": x.contains(v), "starts with": x.startswith(v),
            "ends with": x.endswith(v)}.get(op)
    if cond is None:
        raise ValueError(f"unsupported text operator {op!r}")
    return df.where(cond)


def date_filter(df: DataFrame, col: str, fragment: str) -> DataFrame:
    """Rows whose date written ``yyyy-MM-dd`` contains ``fragment``."""
    return df.where(F.date_format(F.col(col), "yyyy-MM-dd").contains(F.lit(fragment)))
