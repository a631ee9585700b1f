"""A stored table of current bills in one folder per bill month.

Merging a batch writes new folders for the months it has bills of and then a
log entry that names them.  Readers follow the log, so a merge is visible as a
whole or not at all, files of other months stay as they are, and a batch in the
log is not merged again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hydrolens.functions import month_start, title_case
from hydrolens.sources.readers import folder_values, write_table
from hydrolens.sources.schemas import BILLING
from hydrolens.streaming.corrections import ORDER, bills_with_date

_LOG_SCHEMA = "batch int, month_start date, folder string"
_BILLS_SCHEMA = ("customer_id string, date date, loaded_at timestamp_ntz, billed double, paid double, consumption_m3 double, "
                 "source string, zone string, country string")


def merge_log(spark: SparkSession, table: str) -> DataFrame:
    """Rows (batch, month_start, folder) of all finished merges."""
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(os.path.join(table, "log"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG_SCHEMA)


def _newest_folders(log: DataFrame) -> dict[str, str]:
    """The newest folder of each month; one log row a month reaches the driver."""
    newest = log.groupBy(F.col("month_start").cast("string").alias("month")).agg(F.max_by("folder", "batch").alias("folder"))
    return {row["month"]: row["folder"] for row in newest.collect()}


def _stored(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(_BILLS_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], _BILLS_SCHEMA)


def merge_batch(bills: DataFrame, table: str, batch: int) -> None:
    """Merge raw bills into the table; a batch that was merged before changes nothing.  Batches are numbered upwards."""
    spark = bills.sparkSession
    log = merge_log(spark, table)
    if not log.where(F.col("batch") == batch).isEmpty():
        return
    arrived = bills_with_date(bills).select("customer_id", "date", *ORDER)
    newest, months = _newest_folders(log), []
    if newest:  # else no month has bills to merge with, and the bills need not be read for their months first
        months = [row["month"] for row in arrived.select(month_start("date").cast("string").alias("month")).distinct().collect()]
    best = F.max(F.struct(*ORDER)).alias("best")
    current = (_stored(spark, [newest[month] for month in months if month in newest]).unionByName(arrived)
               .groupBy("customer_id", "date").agg(best)
               .select("customer_id", "date", "best.*", month_start("date").alias("month_start")))
    data = os.path.join(table, "months", f"{batch}-{uuid.uuid4().hex[:12]}")
    write_table(current, data, partition_by=["month_start"])
    months = months or folder_values(_stored(spark, [data]), "month_start")
    changed = spark.createDataFrame([(month, f"{data}/month_start={month}") for month in months], "month string, folder string")
    changed.select(F.lit(batch).alias("batch"), F.col("month").cast("date").alias("month_start"), "folder").coalesce(1).write.mode(
        "append").parquet(os.path.join(table, "log"))


def read_bills(spark: SparkSession, table: str) -> DataFrame:
    """The current bills, with the latest batch that changed their month and how many did."""
    log = merge_log(spark, table)
    changes = log.groupBy("month_start").agg(F.max("batch").alias("month_batch"), F.count("*").cast("int").alias("month_writes"))
    return (_stored(spark, [*_newest_folders(log).values()]).withColumn("month_start", month_start("date")).join(changes, "month_start")
            .select("customer_id", "date", "month_start", title_case("country").alias("country"), "zone", "consumption_m3", "billed",
                    "paid", "source", "loaded_at", "month_batch", "month_writes"))


def merge_stream(spark: SparkSession, source_dir: str, table: str, checkpoint_dir: str, max_files: int | None = None) -> StreamingQuery:
    """Merge every billing file that has arrived into the table, each micro-batch as one batch.

    Started again with the same folders, it goes on behind the last merged batch.
    """
    reader = spark.readStream.schema(BILLING)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return (reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda bills, batch: merge_batch(bills, table, batch))
            .trigger(availableNow=True).start())
