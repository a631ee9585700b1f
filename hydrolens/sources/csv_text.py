"""Export files kept as text: one row per file, its whole CSV content in a column."""

from __future__ import annotations

import csv
import io
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.functions import month_start, parse_decimal_text, parse_ymd, title_case

# Columns of each kind of export file: text cells, then measures.
FILE_COLUMNS = {
    "billing": (["country", "zone", "customer_id", "source"], ["consumption_m3", "billed", "paid"]),
    "production": (["country", "source"], ["production_m3", "service_hours"]),
}
TEXTS = ["country", "zone", "customer_id", "source"]
MEASURES = ["consumption_m3", "billed", "paid", "production_m3", "service_hours"]
RECORD_COLUMNS = ["dataset", "file_name", *TEXTS, "date", *MEASURES, "month_start"]

# The longest cell that a file may have; the csv module's own limit is 131,072 characters.
LONGEST_CELL = 2 ** 31 - 1


def file_kind(file_name: Column) -> Column:
    """``billing`` or ``production`` by the file's name, null for other files."""
    return F.when(file_name.rlike(r"(?s)^billing_.*\.csv\z"), "billing").when(
        file_name.rlike(r"(?s)^production_.*\.csv\z"), "production")


def read_cells(content: str, names: list[str]) -> Iterator[dict[str, str | None]]:
    """The records of a CSV text as cells by column name.

    Columns are bound by the file's own header, whatever their order; others
    are left out and missing ones are null, as are empty cells and ``NA``.
    Lines that repeat the header and empty lines are dropped.  Quoted cells may
    hold commas, line breaks and doubled quotes.
    """
    csv.field_size_limit(LONGEST_CELL)
    records = csv.reader(io.StringIO(content, newline=""))
    header = next(records, [])
    place = {name: header.index(name) for name in names if name in header}
    for record in records:
        if record and record != header:
            yield {name: record[at] for name, at in place.items() if at < len(record) and record[at] not in ("", "NA")}


def file_records(files: DataFrame) -> DataFrame:
    """One row per record of billing and production files, with ``raw_date`` and, where it cannot be read, a ``reason``.

    ``files`` has file_name and content.  Works on streams as well.
    """
    names = [*TEXTS, "date", *MEASURES]

    @F.arrow_udf(f"array<struct<{','.join(f'{name}:string' for name in names)}>>")
    def cells(contents: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([(name, pa.string()) for name in names]))
        for batch in contents:
            yield pa.array([list(read_cells(content.as_py() or "", names)) for content in batch], kind)

    records = (files.withColumn("dataset", file_kind(F.col("file_name"))).where("dataset IS NOT NULL")
               .select("dataset", "file_name", F.explode(cells("content")).alias("cell")).select("dataset", "file_name", "cell.*"))
    date = F.coalesce(parse_ymd("date", "-"), parse_ymd("date", "/"))

    def known(name: str, value: Column) -> Column:
        """A column counts only in files of the kinds that have it."""
        kinds = [kind for kind, columns in FILE_COLUMNS.items() if name in itertools.chain(*columns)]
        return F.when(F.col("dataset").isin(kinds), value).alias(name)
    return records.select(
        "dataset", "file_name", title_case("country").alias("country"), *[known(n, F.col(n)) for n in TEXTS[1:]],
        date.alias("date"), *[known(n, parse_decimal_text(n)) for n in MEASURES], month_start(date).alias("month_start"),
        F.col("date").alias("raw_date"),
        F.when(F.col("date").isNull(), "missing date").when(date.isNull(), "unparseable date").alias("reason"))
