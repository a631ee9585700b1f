"""Approximate aggregates with stated error bounds.

Both sketches merge map-side partial states, so a country holding a third of
all bills costs one small sketch per partition, never a buffer of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1%, so 5% is five standard deviations.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / QUANTILE_ACCURACY (0.01% of n).
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(billing: DataFrame) -> DataFrame:
    """Estimated distinct customers and exact row count per country and month."""
    return (billing.where(F.col("country").isNotNull())
            .groupBy("country", "month_start")
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers"),
                 F.count(F.lit(1)).alias("rows")))


def approx_consumption_quantiles(billing: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of consumption per bill and country."""
    q = F.percentile_approx("consumption_m3", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)),
                            QUANTILE_ACCURACY)
    return (billing.where(F.col("country").isNotNull() & F.col("consumption_m3").isNotNull())
            .groupBy("country")
            .agg(F.count("consumption_m3").alias("n"), q.alias("_q"))
            .select("country", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))
