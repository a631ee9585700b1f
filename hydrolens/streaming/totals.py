"""Incremental totals over arriving billing and production files.

Each job reads an export folder as a Structured Streaming file source, keeps
running totals per key in Spark's state store and writes every micro-batch's
changed rows to a change log (``changes/batch=<id>``).  The current table is
the latest change per key.  The checkpoint folder makes a restarted job
resume after its last committed batch, so no row is lost or counted twice.
There is no watermark: a row counts however late it arrives, and one bill with
a date far ahead cannot shut out others.  State stays small all the same, with
one row per country and month or day.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hydrolens.functions import month_start, parse_ymd, title_case
from hydrolens.sources.schemas import BILLING, PRODUCTION


def _source(spark: SparkSession, folder: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _change_log_writer(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes a second, identical attempt; readers take one.
        path = os.path.join(sink_dir, "changes", f"batch={batch_id}", f"attempt={uuid.uuid4().hex}")
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(path)
    return write


def _run(df: DataFrame, sink_dir: str, checkpoint_dir: str, name: str) -> StreamingQuery:
    return (df.writeStream.outputMode("update").queryName(f"{name}_{uuid.uuid4().hex[:8]}")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(_change_log_writer(sink_dir))
            .trigger(availableNow=True).start())


def current_from_changes(spark: SparkSession, sink_dir: str, keys: list[str],
                         columns: list[str]) -> DataFrame:
    """The current table: each key's row from its latest batch."""
    changes = spark.read.parquet(os.path.join(sink_dir, "changes"))
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return (changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*columns))


def _billing_rows(raw: DataFrame) -> DataFrame:
    d = parse_ymd(F.col("date"), "-")
    return (raw.select(title_case("country").alias("country"), d.alias("date"),
                       "billed", "paid", "consumption_m3")
            .where(F.col("country").isNotNull() & F.col("date").isNotNull())
            .withColumn("month_ts", F.to_timestamp(month_start("date"))))


def billing_monthly_stream(spark: SparkSession, source_dir: str, sink_dir: str,
                           checkpoint_dir: str, max_files: int | None = None) -> StreamingQuery:
    """Start the monthly billing totals stream (runs until the folder is drained)."""
    rows = _billing_rows(_source(spark, source_dir, BILLING, max_files))
    agg = (rows.groupBy("country", "month_ts")
           .agg(F.coalesce(F.sum("billed"), F.lit(0.0)).alias("billed"),
                F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid"),
                F.coalesce(F.sum("consumption_m3"), F.lit(0.0)).alias("consumption_m3"),
                F.count(F.lit(1)).alias("rows"))
           .withColumn("month_start", F.to_date("month_ts")))
    return _run(agg, sink_dir, checkpoint_dir, "billing_monthly")


BILLING_MONTHLY_COLUMNS = ["country", "month_start", "billed", "paid", "consumption_m3", "rows"]


def _production_rows(raw: DataFrame) -> DataFrame:
    d = parse_ymd(F.col("date_YYMMDD"), "/")
    return (raw.select(title_case("country").alias("country"), d.alias("date"),
                       "production_m3", "service_hours")
            .where(F.col("country").isNotNull() & F.col("date").isNotNull()))


def production_daily_stream(spark: SparkSession, source_dir: str, sink_dir: str,
                            checkpoint_dir: str, max_files: int | None = None) -> StreamingQuery:
    """Start the daily production totals stream."""
    rows = _production_rows(_source(spark, source_dir, PRODUCTION, max_files))
    agg = (rows.withColumn("day_ts", F.to_timestamp("date"))
           .groupBy("country", "day_ts")
           .agg(F.coalesce(F.sum("production_m3"), F.lit(0.0)).alias("production_m3"),
                F.avg("service_hours").alias("avg_service_hours"),
                F.count(F.lit(1)).alias("rows"))
           .withColumn("date", F.to_date("day_ts")))
    return _run(agg, sink_dir, checkpoint_dir, "production_daily")


PRODUCTION_DAILY_COLUMNS = ["country", "date", "production_m3", "avg_service_hours", "rows"]


def monthly_nrw_stream(spark: SparkSession, production_dir: str, billing_dir: str,
                       sink_dir: str, checkpoint_dir: str, max_files: int | None = None) -> StreamingQuery:
    """Start the monthly NRW stream over both exports.

    Both streams are tagged and unioned into one stateful aggregation per
    country and month, so the two sides need no stream-stream join; the
    NRW share is derived from the totals when the current table is read.
    """
    prod = _production_rows(_source(spark, production_dir, PRODUCTION, max_files))
    bill = _billing_rows(_source(spark, billing_dir, BILLING, max_files))
    p = prod.select("country", F.to_timestamp(month_start("date")).alias("month_ts"),
                    F.col("production_m3").alias("p_m3"), F.col("service_hours").alias("p_hours"),
                    F.lit(1).alias("p_row"), F.lit(None).cast("double").alias("b_m3"),
                    F.lit(None).cast("double").alias("b_amount"),
                    F.lit(None).cast("double").alias("b_paid"), F.lit(0).alias("b_row"))
    b = bill.select("country", "month_ts", F.lit(None).cast("double").alias("p_m3"),
                    F.lit(None).cast("double").alias("p_hours"), F.lit(0).alias("p_row"),
                    F.col("consumption_m3").alias("b_m3"), F.col("billed").alias("b_amount"),
                    F.col("paid").alias("b_paid"), F.lit(1).alias("b_row"))
    agg = (p.unionByName(b)
           .groupBy("country", "month_ts")
           .agg(F.coalesce(F.sum("p_m3"), F.lit(0.0)).alias("production_m3"),
                F.sum("p_hours").alias("_hours_sum"), F.count("p_hours").alias("_hours_n"),
                F.sum("p_row").alias("_p_rows"),
                F.coalesce(F.sum("b_m3"), F.lit(0.0)).alias("billed_volume_m3"),
                F.coalesce(F.sum("b_amount"), F.lit(0.0)).alias("billed_amount"),
                F.coalesce(F.sum("b_paid"), F.lit(0.0)).alias("paid_amount"),
                F.sum("b_row").alias("_b_rows"))
           .withColumn("month_start", F.to_date("month_ts")))
    return _run(agg, sink_dir, checkpoint_dir, "monthly_nrw")


def monthly_nrw_current(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current monthly NRW series from the stream's change log."""
    cur = current_from_changes(spark, sink_dir, ["country", "month_start"],
                               ["country", "month_start", "production_m3", "_hours_sum",
                                "_hours_n", "_p_rows", "billed_volume_m3", "billed_amount",
                                "paid_amount", "_b_rows"])
    return (cur.where((F.col("_p_rows") > 0) & (F.col("_b_rows") > 0) & (F.col("production_m3") > 0))
            .select("country", "month_start", "production_m3",
                    F.when(F.col("_hours_n") > 0, F.col("_hours_sum") / F.col("_hours_n"))
                    .alias("avg_service_hours"),
                    "billed_volume_m3", "billed_amount", "paid_amount",
                    ((F.col("production_m3") - F.col("billed_volume_m3")) / F.col("production_m3")
                     * F.lit(100.0)).alias("nrw_pct")))
