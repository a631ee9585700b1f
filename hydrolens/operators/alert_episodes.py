"""When alerts began and ended: runs of months in which an indicator breaches its rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.operators.executive import ALERT_RULES, combine_partials

# Per indicator: numerator and denominator in sums of the month, name in messages, and what to do about a breach.
INDICATORS = {
    "collection_rate": ("paid", "billed", "Collection rate",
                        "Review unpaid accounts and follow up the largest and oldest debts first."),
    "cost_recovery": ("sewer_revenue", "opex", "Cost recovery", "Compare tariffs with operating costs and cut the costliest items."),
    "nrw_pct": ("w_supplied - coalesce(total_consumption, 0)", "w_supplied", "Non-revenue water",
                "Search for leaks and unmetered connections in the zones with the largest losses."),
    "quality_pass_rate": ("q_passed", "q_conducted", "Water quality pass rate",
                          "Inspect treatment and chlorination, and test again where samples failed."),
    "treatment_rate": ("ww_treated", "ww_collected", "Wastewater treatment rate",
                       "Check the capacity of treatment plants and repair those that are down."),
}


def monthly_indicators(partials: DataFrame) -> DataFrame:
    """Rows (country, month_start, metric, value); months whose denominator is not above 0 have none."""
    sums = combine_partials(partials.where("country IS NOT NULL AND month_start IS NOT NULL"), ["country", "month_start"])
    values = [F.struct(F.lit(metric).alias("metric"), F.expr(f"CASE WHEN {below} > 0 THEN 100 * coalesce({above}, 0) / {below} END").alias("value"))
              for metric, (above, below, _, _) in INDICATORS.items()]
    return sums.select("country", "month_start", F.inline(F.array(*values))).where("value IS NOT NULL")


def alert_episodes(indicators: DataFrame) -> DataFrame:
    """One row for each longest run of consecutive months in which a country breaches a rule.

    ``indicators`` is the output of :func:`monthly_indicators`.  An episode is
    open if the country has no later value of the indicator.
    """
    last = F.max("month_start").over(Window.partitionBy("country", "metric"))
    rules = []
    for number, metric, sign, threshold, severity, category, upper in ALERT_RULES:
        if metric in INDICATORS:
            breached = (F.col("metric") == metric) & ((F.col("value") < threshold) if sign == "<" else (F.col("value") > threshold))
            if upper is not None:
                breached = breached & (F.col("value") <= upper)
            rules.append(F.when(breached, F.struct(
                F.lit(number).alias("rule"), F.lit(severity).alias("severity"), F.lit(category).alias("category"),
                F.lit(threshold).alias("threshold"), F.lit(sign == "<").alias("low_is_bad"), F.lit(INDICATORS[metric][2]).alias("name"),
                F.lit(INDICATORS[metric][3]).alias("action"))))
    breaches = indicators.withColumn("last", last).select(
        "country", "metric", "month_start", "value", "last", F.inline(F.array_compact(F.array(*rules))))
    # Months of a run have the same difference between their number and their place among the breaches.
    number = F.year("month_start") * 12 + F.month("month_start")
    place = F.row_number().over(Window.partitionBy("country", "rule").orderBy("month_start"))
    episode = ["country", "rule", "severity", "category", "metric", "threshold", "low_is_bad", "name", "action", "last"]
    runs = breaches.withColumn("run", number - place).groupBy(*episode, "run").agg(
        F.min("month_start").alias("first_month"), F.max("month_start").alias("last_month"), F.count("*").cast("int").alias("months"),
        F.when(F.col("low_is_bad"), F.min("value")).otherwise(F.max("value")).alias("worst_value"))
    message = F.format_string("%s reached %.1f%%, %s the limit of %.0f%%", "name", "worst_value",
                              F.when(F.col("low_is_bad"), "below").otherwise("above"), "threshold")
    return runs.select("country", "rule", "first_month", "last_month", "months", (F.col("last_month") == F.col("last")).alias("is_open"),
                       "severity", "category", "metric", "threshold", "worst_value", message.alias("message"), "action")
