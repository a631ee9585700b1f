"""Streaming jobs over an export folder, run until the folder is drained.

Each job streams the folder's export file(s) with an ``availableNow``
trigger, writes its change log and checkpoint below the session's
checkpoint folder, waits for the drain and returns the current table.
Given the same ``state_dir`` later, a job resumes and picks up only files that
arrived since; without one it starts afresh in a folder of its own.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.operators.operations import monthly_nrw
from hydrolens.plans import tables
from hydrolens.sources import folder_values, fresh_table_path, output_root, read_raw, table_path, table_pattern, write_table
from hydrolens.sources.clean_sql import with_clean
from hydrolens.streaming import current_bills, exports, totals


def _dirs(spark: SparkSession, name: str, state_dir: str | None) -> tuple[str, str]:
    base = state_dir or os.path.join(output_root(spark), "streams", f"{name}-{uuid.uuid4().hex[:12]}")
    return os.path.join(base, "sink"), os.path.join(base, "checkpoint")


def stream_billing_monthly(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Monthly billed, paid and consumption totals per country from the billing stream."""
    sink, ckpt = _dirs(spark, "billing_monthly", state_dir)
    q = totals.billing_monthly_stream(spark, table_pattern(root, "billing"), sink, ckpt)
    q.awaitTermination()
    return totals.current_from_changes(spark, sink, ["country", "month_start"],
                                       totals.BILLING_MONTHLY_COLUMNS)


STREAM_BILLING_MONTHLY_SQL = with_clean("""
SELECT country, month_start, coalesce(sum(billed), 0) AS billed, coalesce(sum(paid), 0) AS paid,
       coalesce(sum(consumption_m3), 0) AS consumption_m3, count(*) AS rows
FROM clean_billing WHERE country IS NOT NULL GROUP BY 1, 2""")


def stream_production_daily(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Daily production totals and mean service hours per country from the log stream."""
    sink, ckpt = _dirs(spark, "production_daily", state_dir)
    q = totals.production_daily_stream(spark, table_pattern(root, "production"), sink, ckpt)
    q.awaitTermination()
    return totals.current_from_changes(spark, sink, ["country", "date"],
                                       totals.PRODUCTION_DAILY_COLUMNS)


STREAM_PRODUCTION_DAILY_SQL = with_clean("""
SELECT country, date, coalesce(sum(production_m3), 0) AS production_m3,
       avg(service_hours) AS avg_service_hours, count(*) AS rows
FROM clean_production WHERE country IS NOT NULL GROUP BY 1, 2""")


def stream_monthly_nrw(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """The monthly NRW series maintained from the production and billing streams."""
    sink, ckpt = _dirs(spark, "monthly_nrw", state_dir)
    q = totals.monthly_nrw_stream(spark, table_pattern(root, "production"), table_pattern(root, "billing"), sink, ckpt)
    q.awaitTermination()
    return totals.monthly_nrw_current(spark, sink)


def upsert_billing_corrections(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """One current bill per customer and date, latest loaded version winning."""
    table, ckpt = _dirs(spark, "current_bills", state_dir)
    current_bills.merge_stream(spark, table_pattern(root, "billing"), table, ckpt).awaitTermination()
    return current_bills.read_bills(spark, table).drop("month_start", "month_batch", "month_writes")


def current_bills_table(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The stored table of current bills after merging each year of arrivals as one batch.

    Given the same ``table_dir`` later, it goes on behind the last merged batch.
    """
    table = table_dir or os.path.join(output_root(spark), "tables", f"current-bills-{uuid.uuid4().hex[:12]}")
    # Sorted into folders by year first, so that each batch reads its own bills only.
    arrived = fresh_table_path(spark, "arrived-bills")
    bills = read_raw(spark, root, "billing").withColumn("year", F.year("loaded_at")).where("year IS NOT NULL")
    bills.write.partitionBy("year").parquet(arrived)
    bills = spark.read.schema(bills.schema).parquet(arrived)
    for year in sorted(map(int, folder_values(bills, "year"))):
        current_bills.merge_batch(bills.where(F.col("year") == year), table, year)
    return current_bills.read_bills(spark, table)


def _export_tables(spark: SparkSession, root: str, state_dir: str | None) -> tuple[str, dict[str, DataFrame]]:
    base = state_dir or os.path.join(output_root(spark), "streams", f"exports-{uuid.uuid4().hex[:12]}")
    landing = os.path.join(base, "landing")
    exports.land_files(spark.read.schema(exports.FILES_SCHEMA).parquet(table_path(root, "export_files")), landing)
    return base, exports.take_in(spark, landing, os.path.join(base, "tables"))


def load_export_files(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """All bills and production logs of the folder's CSV exports, taken in as a stream."""
    _, loaded = _export_tables(spark, root, state_dir)
    return loaded["billing"].unionByName(loaded["production"])


def refresh_monthly_nrw(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """The monthly NRW series after newly arrived export files, beside its values before them."""
    base, loaded = _export_tables(spark, root, state_dir)
    stored = {"billing": tables.billing(spark, root), "production": tables.production(spark, root)}
    revised = monthly_nrw(*(stored[name].unionByName(loaded[name], allowMissingColumns=True)
                            for name in ("production", "billing")))
    before = monthly_nrw(stored["production"], stored["billing"]).select(
        "country", "month_start", F.col("nrw_pct").alias("nrw_pct_before"))
    new = loaded["billing"].select("country", "month_start").unionAll(loaded["production"].select("country", "month_start"))
    series = (revised.drop("year", "month").join(before, ["country", "month_start"], "left")
              .join(new.groupBy("country", "month_start").agg(F.count("*").alias("new_records")), ["country", "month_start"], "left")
              .fillna(0, ["new_records"]))
    path = os.path.join(base, f"monthly_nrw-{uuid.uuid4().hex[:12]}")
    write_table(series, path)
    return spark.read.parquet(path)


STREAM_MONTHLY_NRW_SQL = with_clean(""",
mp AS (SELECT country, month_start, coalesce(sum(production_m3), 0) AS production_m3,
              avg(service_hours) AS avg_service_hours
       FROM clean_production WHERE country IS NOT NULL GROUP BY 1, 2),
mb AS (SELECT country, month_start, coalesce(sum(consumption_m3), 0) AS billed_volume_m3,
              coalesce(sum(billed), 0) AS billed_amount, coalesce(sum(paid), 0) AS paid_amount
       FROM clean_billing WHERE country IS NOT NULL GROUP BY 1, 2)
SELECT country, month_start, production_m3, avg_service_hours, billed_volume_m3, billed_amount,
       paid_amount, 100 * (production_m3 - billed_volume_m3) / production_m3 AS nrw_pct
FROM mp JOIN mb USING (country, month_start) WHERE production_m3 > 0""")

UPSERT_BILLING_CORRECTIONS_SQL = """
WITH b AS (
  SELECT customer_id,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
         country AS raw_country, zone, consumption_m3, billed, paid, source, loaded_at
  FROM billing),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id, date
        ORDER BY loaded_at DESC NULLS LAST, billed DESC NULLS LAST, paid DESC NULLS LAST,
                 consumption_m3 DESC NULLS LAST, source DESC NULLS LAST, zone DESC NULLS LAST,
                 raw_country DESC NULLS LAST) AS rn
      FROM b WHERE date IS NOT NULL)
SELECT customer_id, date,
       array_to_string(list_transform(regexp_extract_all(raw_country, '(\\p{L}+|\\P{L}+)'),
                       lambda w: upper(w[1]) || lower(w[2:])), '') AS country,
       zone, consumption_m3, billed, paid, source, loaded_at
FROM r WHERE rn = 1"""
