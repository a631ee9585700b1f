"""The rule by which one bill per customer and date is current.

It is the greatest row by ``loaded_at`` and then by the other columns (nulls
lowest).  Because that choice is a maximum, applying batches in any order, in
any split, or twice gives the same table, and an older ``loaded_at`` can never
replace a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.functions import parse_ymd, title_case

# Of several bills of a customer and date the greatest in this order is current.
ORDER = ["loaded_at", "billed", "paid", "consumption_m3", "source", "zone", "country"]


def bills_with_date(raw: DataFrame) -> DataFrame:
    """Billing rows with a readable date; raw country kept for tie-breaks."""
    return (raw.withColumn("date", parse_ymd(F.col("date"), "-"))
            .where(F.col("date").isNotNull())
            .select("customer_id", "date", "country", "zone", "consumption_m3", "billed", "paid",
                    "source", "loaded_at"))


def current_bills(rows: DataFrame) -> DataFrame:
    """One current row per (customer_id, date): the greatest by the merge order."""
    best = F.max(F.struct(*[F.col(c) for c in ORDER])).alias("_best")
    return (rows.groupBy("customer_id", "date").agg(best)
            .select("customer_id", "date", title_case(F.col("_best.country")).alias("country"),
                    F.col("_best.zone").alias("zone"),
                    F.col("_best.consumption_m3").alias("consumption_m3"),
                    F.col("_best.billed").alias("billed"), F.col("_best.paid").alias("paid"),
                    F.col("_best.source").alias("source"),
                    F.col("_best.loaded_at").alias("loaded_at")))
