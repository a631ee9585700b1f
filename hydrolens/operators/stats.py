"""Exact order statistics that scale past one aggregation buffer.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which does not survive a group holding a third of a large table.
:func:`exact_median` instead brackets the median with ``percentile_approx``
(deterministic rank error ``n / accuracy``), counts the values below the
bracket exactly and ranks only the values inside it, so the largest
intermediate is a small fraction of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rank error of the approximate bracket is n / ACCURACY; the bracket is
# HALF_WIDTH (ten times that) either side of the middle.
ACCURACY = 100_000
HALF_WIDTH = 1e-4


def exact_median(df: DataFrame, value: str, keys: list[str] | tuple[str, ...] = (),
                 out: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``keys`` (all rows when empty).

    The middle value, or the mean of the two middle values for an even count;
    nulls are ignored; groups without values give no row.  There must be few
    groups, such as countries: their statistics are broadcast, the values never are.
    """
    keys = list(keys)
    gkeys = keys or ["_all"]
    vals = df.select(*([F.col(k) for k in keys] or [F.lit(0).alias("_all")]),
                     F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    qs = F.percentile_approx("_v", F.array(F.lit(0.5 - HALF_WIDTH), F.lit(0.5 + HALF_WIDTH)),
                             ACCURACY)
    stats = (vals.groupBy(*gkeys)
             .agg(F.count("_v").alias("_n"), qs.alias("_q"))
             .select(*gkeys, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi")))
    tagged = (vals.join(F.broadcast(stats), gkeys)
              .where(F.col("_v") <= F.col("_hi"))
              .withColumn("_w", F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))))
    # Values below the bracket collapse into one NULL-keyed count per group.
    counts = tagged.groupBy(*gkeys, "_w").agg(F.count(F.lit(1)).alias("_c"),
                                              F.first("_n").alias("_n"))
    w = (Window.partitionBy(*gkeys).orderBy(F.col("_w").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.withColumn("_cum", F.sum("_c").over(w))
    k1 = F.floor((F.col("_n") - 1) / 2)
    k2 = F.ceil((F.col("_n") - 1) / 2)

    def at(k):
        hit = F.col("_w").isNotNull() & (F.col("_cum") - F.col("_c") <= k) & (k < F.col("_cum"))
        return F.max(F.when(hit, F.col("_w")))

    missed = F.raise_error(F.lit("the bracket missed the median")).cast("double")
    res = ranked.groupBy(*gkeys).agg(((at(k1) + at(k2)) / 2).alias(out)).withColumn(
        out, F.coalesce(F.col(out), missed))
    return res.select(*keys, out) if keys else res.select(out)
