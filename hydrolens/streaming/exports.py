"""Export files taken in as they arrive, into typed tables.

Each table has its own stream over the folder of arriving files and is written
by Spark's file sink, whose log names the files of finished batches.  After a
stop a stream goes on behind the last finished batch, so no file is lost or
read twice.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.sources.csv_text import FILE_COLUMNS, RECORD_COLUMNS, file_kind, file_records

FILES_SCHEMA = "file_id long, file_name string, arrived_at timestamp_ntz, content string"
QUARANTINE = "quarantine"


def land_files(files: DataFrame, landing: str) -> None:
    """Add files to the folder that the streams watch, those of each month of arrival after those before.

    Files whose ``file_id`` is there already are left out.
    """
    try:
        landed = files.sparkSession.read.schema(FILES_SCHEMA).parquet(landing)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        files = files.join(landed.select("file_id"), "file_id", "left_anti").select(landed.columns)
    month = F.date_format("arrived_at", "yyyy-MM")
    for row in files.select(month.alias("month")).distinct().orderBy("month").collect():
        files.where(month.eqNullSafe(F.lit(row["month"]))).write.mode("append").parquet(landing)


def take_in(spark: SparkSession, landing: str, state: str, files_per_batch: int | None = None) -> dict[str, DataFrame]:
    """Take in all files that arrived in ``landing`` since the last call and return the tables.

    ``billing`` and ``production`` hold the records with a readable date,
    ``quarantine`` the others with file name and reason.  They and the streams'
    progress are kept below ``state``.  Raises ``FileNotFoundError`` if no
    billing or no production file ever arrived.
    """
    arrived = spark.read.schema(FILES_SCHEMA).parquet(landing).select(file_kind(F.col("file_name")).alias("kind")).distinct()
    kinds = {row["kind"] for row in arrived.collect()}
    for kind in FILE_COLUMNS:
        if kind not in kinds:
            raise FileNotFoundError(f"no {kind} export file in {landing}")
    running = []
    for table in (*FILE_COLUMNS, QUARANTINE):
        reader = spark.readStream.schema(FILES_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        files = reader.parquet(landing)
        if table == QUARANTINE:
            rows = file_records(files).where("reason IS NOT NULL").drop("date", "month_start")
        else:
            rows = file_records(files.where(file_kind(F.col("file_name")) == table)).where("reason IS NULL").select(*RECORD_COLUMNS)
        running.append(rows.writeStream.format("parquet").option("path", os.path.join(state, table))
                       .option("checkpointLocation", os.path.join(state, "progress", table))
                       .trigger(availableNow=True).start())
    for query in running:
        query.awaitTermination()
    return {table: spark.read.parquet(os.path.join(state, table)) for table in (*FILE_COLUMNS, QUARANTINE)}
