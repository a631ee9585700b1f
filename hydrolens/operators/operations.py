"""Operations: the monthly production-versus-billing series and its analytics.

``monthly_nrw`` aggregates production and billing separately to one row per
country and month and only then joins them, so the join sees two tiny inputs
(countries × months) whatever the size of the fact tables.  All window
analytics are partitioned by series key (country, or country and zone) and
ordered by ``month_start``, so every series is processed in parallel and no
window ever spans the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions import ratio_null, ratio_zero, sum0
from hydrolens.sources.clean import with_calendar

# Labels of the long production-versus-consumption rows (³ is U+00B3).
PRODUCTION_LABEL = "Production (m³)"
CONSUMPTION_LABEL = "Consumption (Billed m³)"
# Labels of the smoothed consumption series.
SMOOTHED_LABELS = [("Monthly actual", "billed_volume_m3"), ("3-month avg", "consumption_3m_avg"),
                   ("12-month avg", "consumption_12m_avg")]
# English three-letter month names, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def monthly_production(production: DataFrame) -> DataFrame:
    """Per country and month: Σ production and the mean of daily service hours."""
    return (production.where(F.col("country").isNotNull())
            .groupBy("country", "month_start")
            .agg(sum0("production_m3").alias("production_m3"),
                 F.avg("service_hours").alias("avg_service_hours")))


def monthly_billing(billing: DataFrame, level: str = "country") -> DataFrame:
    """Per month at level ``country`` or ``country_zone``: billed volume and money."""
    if level == "country":
        keys = ["country"]
    elif level == "country_zone":
        keys = ["country", "zone"]
    else:
        raise ValueError(f"level must be 'country' or 'country_zone', not {level!r}")
    df = billing
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys, "month_start").agg(
        sum0("consumption_m3").alias("billed_volume_m3"),
        sum0("billed").alias("billed_amount"), sum0("paid").alias("paid_amount"))


def monthly_nrw(production: DataFrame, billing: DataFrame) -> DataFrame:
    """Monthly country series of produced versus billed water with the NRW share.

    Months present on both sides with production > 0; ``nrw_pct`` is not clipped.
    """
    prod = monthly_production(production)
    bill = monthly_billing(billing, "country")
    joined = prod.join(bill, ["country", "month_start"], "inner").where(F.col("production_m3") > 0)
    nrw = (F.col("production_m3") - F.col("billed_volume_m3")) / F.col("production_m3") * 100.0
    return (with_calendar(joined, "month_start")
            .select("country", "year", "month", "month_start", "production_m3",
                    "avg_service_hours", "billed_volume_m3", "billed_amount", "paid_amount",
                    nrw.alias("nrw_pct")))


def _series(key: list[str]) -> Window:
    return Window.partitionBy(*key).orderBy("month_start")


def _trailing_mean(col: str, n: int, key: list[str]) -> Column:
    """Mean over the current row and the n-1 before it; null unless all n are non-null."""
    frame = _series(key).rowsBetween(1 - n, 0)
    return F.when(F.count(F.col(col)).over(frame) == n, F.avg(F.col(col)).over(frame))


def rolling_averages(monthly: DataFrame, key: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """Trailing 3-row means of NRW, production, billed volume; 12-row billed mean."""
    key = list(key)
    return monthly.select(
        *key, "month_start", "nrw_pct", "production_m3", "billed_volume_m3",
        _trailing_mean("nrw_pct", 3, key).alias("nrw_3m_avg"),
        _trailing_mean("production_m3", 3, key).alias("production_3m_avg"),
        _trailing_mean("billed_volume_m3", 3, key).alias("consumption_3m_avg"),
        _trailing_mean("billed_volume_m3", 12, key).alias("consumption_12m_avg"))


def nrw_anomalies(monthly: DataFrame, key: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """Flag months whose NRW share is impossible or far from its trailing median.

    ``roll_median`` is the median of the current and 11 previous rows (all 12
    present and non-null); the statistical flag fires when the deviation from
    it exceeds 3 × the series' median deviation, provided that is > 0.
    """
    key = list(key)
    frame = _series(key).rowsBetween(-11, 0)
    roll = F.when(F.count("nrw_pct").over(frame) == 12,
                  F.percentile(F.col("nrw_pct"), F.lit(0.5)).over(frame))
    dev = F.abs(F.col("nrw_pct") - F.col("roll_median"))
    whole = Window.partitionBy(*key)
    scale = F.percentile(F.col("abs_dev"), F.lit(0.5)).over(whole)
    sanity = F.coalesce((F.col("nrw_pct") < 0) | (F.col("nrw_pct") > 100), F.lit(False))
    stat = F.coalesce((F.col("_d") > 0) & F.col("abs_dev").isNotNull()
                      & (F.col("abs_dev") > F.col("_d") * 3), F.lit(False))
    return (monthly.select(*key, "month_start", "nrw_pct")
            .withColumn("roll_median", roll)
            .withColumn("abs_dev", dev)
            .withColumn("_d", scale)
            .withColumn("sanity_flag", sanity)
            .withColumn("stat_flag", stat)
            .withColumn("anomaly", F.col("sanity_flag") | F.col("stat_flag"))
            .drop("_d"))


YOY_COLUMNS = [("nrw_pct", "nrw_yoy_pct"), ("production_m3", "production_yoy_pct"),
               ("billed_volume_m3", "consumption_yoy_pct")]


def yoy_change(monthly: DataFrame, key: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """Relative change against the same calendar month one year earlier, by date.

    A self-join on ``month_start - 12 months`` (both sides are the small
    monthly series), not a 12-row lag, so missing months never misalign.
    """
    key = list(key)
    cols = [c for c, _ in YOY_COLUMNS]
    prior = monthly.select(*key, F.add_months("month_start", 12).alias("month_start"),
                           *[F.col(c).alias("_p_" + c) for c in cols])
    joined = monthly.select(*key, "month_start", *cols).join(prior, key + ["month_start"], "left")
    return joined.select(*key, "month_start", *[
        F.when(F.col("_p_" + c) != 0,
               (F.col(c) - F.col("_p_" + c)) / F.col("_p_" + c) * F.lit(100.0)).alias(out)
        for c, out in YOY_COLUMNS])


def _latest_row(df: DataFrame, key: list[str]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(F.desc("month_start"))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_operations_kpis(monthly: DataFrame,
                           key: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """Latest month per series with 3-month means, YoY changes and the anomaly flag."""
    key = list(key)
    k = key + ["month_start"]
    roll = rolling_averages(monthly, key).select(*k, "nrw_3m_avg", "production_3m_avg",
                                                  "consumption_3m_avg")
    yoy = yoy_change(monthly, key)
    anom = nrw_anomalies(monthly, key).select(*k, F.col("anomaly").alias("nrw_anomaly"))
    base = _latest_row(monthly.select(*k, "nrw_pct", "production_m3", "billed_volume_m3"), key)
    return (base.join(roll, k, "left").join(yoy, k, "left").join(anom, k, "left")
            .select(*k, "nrw_pct", "production_m3", "billed_volume_m3", "nrw_3m_avg",
                    "production_3m_avg", "consumption_3m_avg", "nrw_yoy_pct",
                    "production_yoy_pct", "consumption_yoy_pct", "nrw_anomaly"))


def supply_continuity(monthly: DataFrame, key: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """Latest month's mean service hours and the mean over the last 12 rows."""
    key = list(key)
    w = Window.partitionBy(*key).orderBy(F.desc("month_start"))
    ranked = monthly.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 12)
    return ranked.groupBy(*key).agg(
        F.max("month_start").alias("month_start"),
        F.max(F.when(F.col("_rn") == 1, F.col("avg_service_hours"))).alias("latest_service_hours"),
        F.avg("avg_service_hours").alias("avg_12m_service_hours"))


def nrw_revenue_at_risk(monthly: DataFrame,
                        key: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """Per month: unbilled volume, implied tariff and the money it would have earned."""
    key = list(key)
    vol = F.col("production_m3") - F.col("billed_volume_m3")
    tariff = ratio_null("billed_amount", "billed_volume_m3", positive_only=True)
    df = monthly.select(*key, "month_start", "production_m3", "billed_volume_m3",
                        "billed_amount", vol.alias("nrw_volume_m3"),
                        tariff.alias("implied_tariff"))
    equiv = F.when(F.col("implied_tariff").isNotNull() & (F.col("nrw_volume_m3") > 0),
                   F.col("implied_tariff") * F.col("nrw_volume_m3")).otherwise(F.lit(0.0))
    return df.withColumn("nrw_revenue_equiv", equiv)


def nrw_risk_last_12(at_risk: DataFrame, key: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """Over each series' latest 12 rows: revenue at risk, billed amount and share."""
    key = list(key)
    w = Window.partitionBy(*key).orderBy(F.desc("month_start"))
    last = at_risk.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 12)
    agg = last.groupBy(*key).agg(F.count(F.lit(1)).cast("int").alias("months"),
                                 F.sum("nrw_revenue_equiv").alias("revenue_at_risk"),
                                 F.sum("billed_amount").alias("billed_amount"))
    return agg.withColumn("risk_pct", ratio_null("revenue_at_risk", "billed_amount", 100.0,
                                                 positive_only=True))


def zone_collection_rate(zone_monthly: DataFrame) -> DataFrame:
    """Per zone and month, the paid fraction of the billed amount (not clipped)."""
    return zone_monthly.select(
        "country", "zone", "month_start", "billed_amount", "paid_amount",
        ratio_null("paid_amount", "billed_amount", positive_only=True).alias("collection_fraction"))


def latest_zone_collections(zone_rates: DataFrame) -> DataFrame:
    """Each country's zone rates in that country's latest month, worst first."""
    latest = F.max("month_start").over(Window.partitionBy("country"))
    rows = zone_rates.withColumn("_latest", latest).where(F.col("month_start") == F.col("_latest"))
    rank = F.row_number().over(Window.partitionBy("country").orderBy(
        F.asc_nulls_last("collection_fraction"), F.asc("zone")))
    return rows.withColumn("rank", rank).select("country", "zone", "month_start",
                                                "collection_fraction", "rank")


def zone_consumption_mix(zone_monthly: DataFrame) -> DataFrame:
    """Each zone's share of its country's billed volume in every month."""
    total = F.sum("billed_volume_m3").over(Window.partitionBy("country", "month_start"))
    return (zone_monthly.select("country", "zone", "month_start", "billed_volume_m3")
            .withColumn("country_volume_m3", total)
            .withColumn("share", ratio_zero("billed_volume_m3", "country_volume_m3")))


def seasonal_profile(monthly: DataFrame, key: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """Mean billed volume per series and calendar month, January to December."""
    key = list(key)
    names = F.create_map(*[x for i, m in enumerate(MONTH_NAMES, 1) for x in (F.lit(i), F.lit(m))])
    return (monthly.groupBy(*key, F.month("month_start").alias("month"))
            .agg(F.avg("billed_volume_m3").alias("avg_billed_volume_m3"))
            .select(*key, "month", names[F.col("month")].alias("month_name"),
                    "avg_billed_volume_m3"))


def production_vs_consumption(monthly: DataFrame, series: list[str] | None = None,
                              key: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """Production and billed volume as labelled long rows, limited to ``series``."""
    key = list(key)
    long = monthly.select(*key, "month_start", F.inline(F.array(
        F.struct(F.lit(PRODUCTION_LABEL).alias("metric_label"),
                 F.col("production_m3").alias("value")),
        F.struct(F.lit(CONSUMPTION_LABEL).alias("metric_label"),
                 F.col("billed_volume_m3").alias("value")))))
    if series is not None:
        long = long.where(F.col("metric_label").isin(list(series)))
    return long


def smoothed_consumption(rolling: DataFrame,
                         key: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """Actual, 3-month and 12-month billed volume as long rows without warm-up gaps."""
    key = list(key)
    long = rolling.select(*key, "month_start", F.inline(F.array(*[
        F.struct(F.lit(label).alias("series_label"), F.col(c).alias("value"))
        for label, c in SMOOTHED_LABELS])))
    return long.where(F.col("value").isNotNull())


def zone_nrw(water: DataFrame, zone_billing: DataFrame) -> DataFrame:
    """Per zone and month that both sides have: supplied against billed volume.

    Each side is summed before they meet, so bills and service rows never multiply.
    """
    supplied = (water.where("country IS NOT NULL AND zone IS NOT NULL AND date IS NOT NULL")
                .groupBy("country", "zone", F.col("date").alias("month_start"))
                .agg(sum0("w_supplied").alias("supplied_m3")).where("supplied_m3 > 0"))
    lost = F.col("supplied_m3") - F.col("billed_volume_m3")
    return supplied.join(zone_billing, ["country", "zone", "month_start"]).select(
        "country", "zone", "month_start", "supplied_m3", "billed_volume_m3",
        lost.alias("nrw_volume_m3"), (lost / F.col("supplied_m3") * 100).alias("nrw_pct"))


def selectors(zone_billing: DataFrame) -> DataFrame:
    """The zones and months on offer per country, in display order, with the defaults."""
    place = Window.partitionBy("country").orderBy("order")
    zones = (zone_billing.select("country", F.col("zone").alias("order")).distinct()
             .select("country", F.lit("zone").alias("selector"), F.col("order").alias("option"),
                     F.row_number().over(place).alias("position"), F.lit(True).alias("is_default")))
    months = (zone_billing.select("country", F.col("month_start").alias("order")).distinct()
              .select("country", F.lit("month").alias("selector"), F.date_format("order", "MMM yyyy").alias("option"),
                      F.row_number().over(place).alias("position"),
                      F.lead("order").over(place).isNull().alias("is_default")))
    return zones.unionByName(months)
