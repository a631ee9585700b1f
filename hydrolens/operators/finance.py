"""Finance indicators over cleaned billing and city finance tables.

Inputs are the outputs of :mod:`hydrolens.sources.clean`.  Every grouped
indicator is a single ``groupBy().agg()`` so Spark combines map-side before
the shuffle: the shuffle carries one partial row per key and partition, which
keeps a hot zone or country from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions import clip, ratio_null, ratio_zero, sum0
from hydrolens.operators.stats import exact_median

# Customer segments in report order, with the rank used to sort them.
SEGMENT_ORDER = ["Premium", "Good", "Standard", "At Risk", "Problem"]
COLLECTION_TARGET = 85.0


def _rank(order: list[Column], keys: list[str] | None = None) -> Column:
    w = Window.orderBy(*order) if not keys else Window.partitionBy(*keys).orderBy(*order)
    return F.row_number().over(w)


def month_spine(df: DataFrame, col: str = "month_start") -> DataFrame:
    """Every first-of-month from the earliest to the latest ``col`` in ``df``."""
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                         .alias(col)).where(F.col(col).isNotNull())


def billing_kpis(billing: DataFrame, by: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """Revenue, billed, collection rate, outstanding and customers per ``by``.

    Collection rate and revenue per customer are 0 when their denominator is
    not positive.  Null group keys are dropped.
    """
    by = list(by)
    df = billing.where(F.col(by[0]).isNotNull()) if by else billing
    agg = df.groupBy(*by).agg(sum0("paid").alias("revenue"), sum0("billed").alias("billed"),
                              F.count_distinct("customer_id").alias("customers"))
    return agg.select(
        *by, "revenue", "billed",
        ratio_zero("revenue", "billed", 100.0).alias("collection_rate"),
        (F.col("billed") - F.col("revenue")).alias("outstanding"),
        "customers",
        ratio_zero("revenue", "customers").alias("revenue_per_customer"))


def cost_recovery(fin: DataFrame, by: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """Sewer revenue as a percentage of operating cost; 0 unless opex > 0."""
    by = list(by)
    df = fin.where(F.col(by[0]).isNotNull()) if by else fin
    agg = df.groupBy(*by).agg(sum0("sewer_revenue").alias("sewer_revenue"),
                              sum0("opex").alias("opex"))
    return agg.withColumn("cost_recovery", ratio_zero("sewer_revenue", "opex", 100.0))


def monthly_revenue(billing: DataFrame) -> DataFrame:
    """Money collected per month over all countries, empty months as 0."""
    monthly = billing.groupBy("month_start").agg(sum0("paid").alias("revenue"))
    spine = month_spine(monthly)
    return (spine.join(monthly, "month_start", "left")
            .select("month_start", F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def monthly_revenue_by_country(billing: DataFrame) -> DataFrame:
    """Money collected per observed country and month; null countries dropped."""
    return (billing.where(F.col("country").isNotNull())
            .groupBy("country", "month_start").agg(sum0("paid").alias("revenue")))


def country_revenue_summary(billing: DataFrame) -> DataFrame:
    """Per country revenue, billed, customers, collection rate; ranked by revenue."""
    agg = (billing.where(F.col("country").isNotNull()).groupBy("country")
           .agg(sum0("paid").alias("revenue"), sum0("billed").alias("billed"),
                F.count_distinct("customer_id").alias("customers")))
    return agg.select(
        "country", "revenue", "billed", "customers",
        ratio_null("revenue", "billed", 100.0).alias("collection_rate"),
        _rank([F.desc("revenue"), F.asc("country")]).alias("rank"))


def collection_rate_by_country(billing: DataFrame,
                               target: float = COLLECTION_TARGET) -> DataFrame:
    """Per country billed, paid and collection rate against a target, lowest first."""
    agg = (billing.where(F.col("country").isNotNull()).groupBy("country")
           .agg(sum0("billed").alias("billed"), sum0("paid").alias("paid")))
    rate = ratio_null("paid", "billed", 100.0)
    return (agg.withColumn("collection_rate", rate)
            .withColumn("below_target", F.col("collection_rate") < F.lit(target))
            .withColumn("rank", _rank([F.asc_nulls_last("collection_rate"), F.asc("country")])))


def monthly_collection(billing: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per observed month (and ``by``): billed, paid, rate and that month's unpaid."""
    by = list(by)
    df = billing.where(F.col(by[0]).isNotNull()) if by else billing
    agg = df.groupBy(*by, "month_start").agg(sum0("billed").alias("billed"),
                                             sum0("paid").alias("paid"))
    return agg.select(*by, "month_start", "billed", "paid",
                      ratio_null("paid", "billed", 100.0).alias("collection_rate"),
                      (F.col("billed") - F.col("paid")).alias("outstanding"))


def latest_collection(monthly: DataFrame) -> DataFrame:
    """The latest month's rate and unpaid amount, and the mean monthly rate.

    Always one row; with no months the date is null and both values are 0.
    """
    agg = monthly.agg(
        F.max("month_start").alias("month_start"),
        F.max_by(F.struct("collection_rate", "outstanding"), "month_start").alias("_last"),
        F.avg("collection_rate").alias("mean_monthly_rate"),
        F.count(F.lit(1)).alias("_n"))
    empty = F.col("_n") == 0
    return agg.select(
        "month_start",
        F.when(empty, F.lit(0.0)).otherwise(F.col("_last.collection_rate")).alias("collection_rate"),
        F.when(empty, F.lit(0.0)).otherwise(F.col("_last.outstanding")).alias("outstanding"),
        "mean_monthly_rate")


def payment_rate(billed: Column, paid: Column) -> Column:
    """100·paid/billed limited to [0, 100]; with nothing billed 100, 0 or null."""
    return (F.when(billed != 0, clip(paid / billed * F.lit(100.0), 0.0, 100.0))
            .when(paid > 0, F.lit(100.0))
            .when(paid < 0, F.lit(0.0)))


def customer_payment_profile(billing: DataFrame,
                             by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per customer (and ``by``): mean consumption, totals and payment rate."""
    by = list(by)
    agg = (billing.where(F.col("customer_id").isNotNull())
           .groupBy(*by, "customer_id")
           .agg(F.avg("consumption_m3").alias("avg_consumption"),
                sum0("billed").alias("billed"), sum0("paid").alias("paid")))
    return agg.withColumn("payment_rate", payment_rate(F.col("billed"), F.col("paid")))


def segment_of(rate: Column, billed: Column, median_billed: Column) -> Column:
    """Premium, Good, At Risk, Problem or Standard; first match wins."""
    return (F.when((rate >= 90) & (billed > median_billed), "Premium")
            .when((rate >= 85) & (rate < 90), "Good")
            .when((rate >= 70) & (rate < 85), "At Risk")
            .when(rate < 70, "Problem")
            .otherwise("Standard"))


def customer_segments(profile: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Segment every customer against the exact median billed of its scope.

    The median is computed per ``by`` group (all customers when empty) with
    :func:`exact_median` and joined back as one row per group.
    """
    by = list(by)
    med = exact_median(profile, "billed", by, out="median_billed")
    if by:
        joined = profile.join(F.broadcast(med), by, "left")
    else:
        # A single-row frame: broadcasting it is bounded by construction.
        joined = profile.join(F.broadcast(med), how="left")
    return joined.withColumn("segment", segment_of(F.col("payment_rate"), F.col("billed"),
                                                   F.col("median_billed")))


def _segment_rank() -> Column:
    m = F.create_map(*[x for i, s in enumerate(SEGMENT_ORDER, 1) for x in (F.lit(s), F.lit(i))])
    return m[F.col("segment")]


def segment_summary(segments: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per segment (and ``by``): customers, revenue, mean rate, revenue share."""
    by = list(by)
    agg = segments.groupBy(*by, "segment").agg(
        F.count(F.lit(1)).alias("customers"), sum0("paid").alias("revenue"),
        F.avg("payment_rate").alias("avg_payment_rate"))
    total = F.sum("revenue").over(Window.partitionBy(*by)) if by else \
        F.sum("revenue").over(Window.partitionBy(F.lit(0)))
    return (agg.withColumn("_total", total)
            .withColumn("revenue_share_pct", ratio_null("revenue", "_total", 100.0))
            .withColumn("rank", _segment_rank().cast("int"))
            .drop("_total"))


def city_revenue_vs_opex(fin: DataFrame) -> DataFrame:
    """Per (city, country) revenue, opex, billing and the break-even axis bound."""
    agg = (fin.where(F.col("city").isNotNull() & F.col("country").isNotNull())
           .groupBy("city", "country")
           .agg(sum0("sewer_revenue").alias("sewer_revenue"), sum0("opex").alias("opex"),
                sum0("sewer_billed").alias("sewer_billed")))
    # Window over the already aggregated city rows (one per city and country).
    axis = F.max(F.greatest("sewer_revenue", "opex")).over(Window.partitionBy(F.lit(0)))
    return agg.withColumn("axis_max", axis)


def monthly_net_income(fin: DataFrame) -> DataFrame:
    """Per observed month over all cities: opex, sewer revenue, net income."""
    agg = fin.groupBy(F.col("date").alias("month_start")).agg(
        sum0("opex").alias("opex"), sum0("sewer_revenue").alias("sewer_revenue"))
    return agg.withColumn("net_income", F.col("sewer_revenue") - F.col("opex"))


def top_cities_cost_recovery(fin: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (city, country) groups with the highest cost recovery."""
    agg = (fin.where(F.col("city").isNotNull() & F.col("country").isNotNull())
           .groupBy("city", "country")
           .agg(sum0("sewer_revenue").alias("sewer_revenue"), sum0("opex").alias("opex"))
           .withColumn("cost_recovery", ratio_null("sewer_revenue", "opex", 100.0)))
    ranked = agg.withColumn("rank", _rank([F.desc_nulls_last("cost_recovery"),
                                           F.asc("city"), F.asc("country")]))
    return ranked.where(F.col("rank") <= k)


def city_unit_costs(fin: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` cities with the lowest opex per unit billed, with two more ratios."""
    agg = (fin.where(F.col("city").isNotNull()).groupBy("city")
           .agg(sum0("opex").alias("opex"), sum0("sewer_billed").alias("sewer_billed"),
                sum0("sewer_length").alias("sewer_length"),
                sum0("sewer_revenue").alias("sewer_revenue"),
                (sum0("san_staff") + sum0("w_staff")).alias("staff")))
    ratios = agg.select(
        "city",
        ratio_null("opex", "sewer_billed").alias("cost_per_customer"),
        ratio_null("opex", "sewer_length").alias("cost_per_km"),
        ratio_null("sewer_revenue", "staff").alias("revenue_per_staff"))
    ranked = ratios.withColumn("rank", _rank([F.asc_nulls_last("cost_per_customer"),
                                              F.asc("city")]))
    return ranked.where(F.col("rank") <= k)


def unit_cost_averages(unit_costs: DataFrame) -> DataFrame:
    """Plain means of the three unit-cost ratios over the kept cities."""
    return unit_costs.agg(F.avg("cost_per_customer").alias("avg_cost_per_customer"),
                          F.avg("cost_per_km").alias("avg_cost_per_km"),
                          F.avg("revenue_per_staff").alias("avg_revenue_per_staff"))


def customer_sample(profile: DataFrame, n: int = 2000, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, customers)`` profiles, without replacement, repeatable.

    Customers are ordered by a seeded 64-bit hash of their id and the first
    ``n`` kept, so every customer can be drawn and the same seed gives the
    same sample.  Spark plans this as a per-partition top-n, so no task ever
    holds more than ``n`` rows.
    """
    key = F.xxhash64(F.lit(seed), F.col("customer_id"))
    return profile.orderBy(key, F.col("customer_id")).limit(n)
