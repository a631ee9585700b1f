"""Water and sanitation service indicators over the zone-month service tables.

Inputs are :func:`~hydrolens.sources.clean.clean_water_service` and
:func:`~hydrolens.sources.clean.clean_sanitation_service` outputs.  Every
indicator sums each column on its own before combining (``Σa + Σb``, never
``Σ(a + b)``), so a null in one column does not hide the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions import clip, finite_or_zero, ratio_null, ratio_zero, sum0
from hydrolens.operators.finance import month_spine


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month_start", F.col("date"))


def _nonnull(df: DataFrame, by: list[str]) -> DataFrame:
    for k in by:
        df = df.where(F.col(k).isNotNull())
    return df


def _rank_desc(col: str, keys: list[str] | None = None):
    return F.row_number().over(Window.orderBy(F.desc_nulls_last(col), F.asc("country")))


def water_kpis(water: DataFrame, by: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """NRW volume and share of supply, and the pooled test pass rate, per ``by``."""
    by = list(by)
    agg = _nonnull(water, by).groupBy(*by).agg(
        sum0("w_supplied").alias("supplied"), sum0("total_consumption").alias("consumed"),
        (sum0("test_passed_chlorine") + sum0("tests_passed_ecoli")).alias("_passed"),
        (sum0("tests_conducted_chlorine") + sum0("test_conducted_ecoli")).alias("_conducted"))
    return agg.select(
        *by, "supplied", "consumed",
        (F.col("supplied") - F.col("consumed")).alias("nrw_volume"),
        ratio_zero(F.col("supplied") - F.col("consumed"), "supplied", 100.0).alias("nrw_pct"),
        ratio_zero("_passed", "_conducted", 100.0).alias("pass_rate"))


def sanitation_kpis(san: DataFrame, by: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """Sewer coverage, treatment, toilets per 1,000 households and gender shares.

    Households, connections and toilets are independent maxima over the
    zone-month rows, not totals; staff is summed over months.
    """
    by = list(by)
    agg = _nonnull(san, by).groupBy(*by).agg(
        F.max("households").alias("_hh"), F.max("sewer_connections").alias("_conn"),
        F.max("public_toilets").alias("_toilets"),
        sum0("ww_treated").alias("_treated"), sum0("ww_collected").alias("_collected"),
        sum0("f_workforce").alias("_f"), sum0("workforce").alias("_w"))
    female = ratio_null("_f", "_w", 100.0, positive_only=True)
    toilets = ratio_zero("_toilets", "_hh", 1000.0)
    return agg.select(
        *by,
        ratio_zero("_conn", "_hh", 100.0).alias("sewer_coverage"),
        ratio_zero("_treated", "_collected", 100.0).alias("treatment_rate"),
        toilets.alias("toilets_per_1000"),
        (toilets * F.lit(100.0)).alias("toilet_card_value"),
        female.alias("female_share"),
        (F.lit(100.0) - female).alias("male_share"))


def supply_nrw_trend(water: DataFrame) -> DataFrame:
    """Per month (gap-filled): supplied, consumed, NRW volume and share."""
    monthly = _with_month(water).groupBy("month_start").agg(
        sum0("w_supplied").alias("supplied"), sum0("total_consumption").alias("consumed"))
    filled = (month_spine(monthly).join(monthly, "month_start", "left")
              .select("month_start", F.coalesce("supplied", F.lit(0.0)).alias("supplied"),
                      F.coalesce("consumed", F.lit(0.0)).alias("consumed")))
    return filled.select(
        "month_start", "supplied", "consumed",
        (F.col("supplied") - F.col("consumed")).alias("nrw_volume"),
        ratio_null(F.col("supplied") - F.col("consumed"), "supplied", 100.0).alias("nrw_pct"))


def nrw_by_country(water: DataFrame) -> DataFrame:
    """Per country NRW share of supply clipped to ±100, countries with supply only."""
    agg = (water.where(F.col("country").isNotNull()).groupBy("country")
           .agg(sum0("w_supplied").alias("supplied"), sum0("total_consumption").alias("consumed"))
           .where(F.col("supplied") > 0))
    pct = clip((F.col("supplied") - F.col("consumed")) / F.col("supplied") * F.lit(100.0),
               -100.0, 100.0)
    return (agg.withColumn("nrw_pct", pct)
            .withColumn("rank", _rank_desc("nrw_pct")))


def chlorine_results(water: DataFrame) -> DataFrame:
    """Passed and failed chlorine tests; no rows unless tests were conducted."""
    agg = water.agg(sum0("tests_conducted_chlorine").alias("conducted"),
                    sum0("test_passed_chlorine").alias("passed"))
    long = agg.where(F.col("conducted") > 0).select(F.inline(F.array(
        F.struct(F.lit("Passed").alias("result"), F.col("passed").alias("tests")),
        F.struct(F.lit("Failed").alias("result"),
                 (F.col("conducted") - F.col("passed")).alias("tests")))))
    return long


def ecoli_pass_rate(water: DataFrame) -> DataFrame:
    """Per country E. coli tests conducted, passed and pass rate, lowest first."""
    agg = (water.where(F.col("country").isNotNull()).groupBy("country")
           .agg(sum0("test_conducted_ecoli").alias("conducted"),
                sum0("tests_passed_ecoli").alias("passed")))
    rate = (F.when(F.col("conducted") != 0, F.col("passed") / F.col("conducted") * F.lit(100.0))
            .when(F.col("passed") == 0, F.lit(0.0)))
    return (agg.withColumn("pass_rate", rate)
            .withColumn("rank", F.row_number().over(
                Window.orderBy(F.asc_nulls_last("pass_rate"), F.asc("country")))))


def sewer_coverage_trend(san: DataFrame) -> DataFrame:
    """Per month (gap-filled): largest households, connections, toilets; coverage."""
    monthly = _with_month(san).groupBy("month_start").agg(
        F.max("households").alias("households"),
        F.max("sewer_connections").alias("sewer_connections"),
        F.max("public_toilets").alias("public_toilets"))
    filled = month_spine(monthly).join(monthly, "month_start", "left")
    cov = F.when((F.col("households") > 0) & F.col("sewer_connections").isNotNull(),
                 F.col("sewer_connections") / F.col("households") * F.lit(100.0))
    return filled.select("month_start", "households", "sewer_connections", "public_toilets",
                         cov.alias("coverage_pct"))


def toilet_access_by_country(san: DataFrame) -> DataFrame:
    """Per country toilets per 1,000 households from the largest reported values."""
    agg = (san.where(F.col("country").isNotNull()).groupBy("country")
           .agg(F.max("public_toilets").alias("public_toilets"),
                F.coalesce(F.max("households"), F.lit(0.0)).alias("households")))
    rate = F.when(F.col("households") != 0,
                  F.col("public_toilets") / F.col("households") * F.lit(1000.0))
    return (agg.withColumn("toilets_per_1000", finite_or_zero(rate))
            .withColumn("rank", _rank_desc("toilets_per_1000")))


def sanitation_efficiency(san: DataFrame) -> DataFrame:
    """Per country staffing per 1,000 households, treatment rate and sludge factor."""
    agg = (san.where(F.col("country").isNotNull()).groupBy("country")
           .agg(F.max("households").alias("households"),
                *[sum0(c).alias(c) for c in ("workforce", "f_workforce", "ww_collected",
                                             "ww_treated", "hh_emptied", "fs_treated")]))

    def safe(num: str, den: str, scale: float = 1.0):
        return finite_or_zero(F.when(F.col(den) != 0, F.col(num) / F.col(den) * F.lit(scale)))

    out = agg.withColumns({
        "staff_per_1000": safe("workforce", "households", 1000.0),
        "treatment_rate": clip(safe("ww_treated", "ww_collected", 100.0), 0.0, 100.0),
        "sludge_factor": safe("fs_treated", "hh_emptied"),
    })
    for col, rank in (("staff_per_1000", "staff_rank"), ("treatment_rate", "treatment_rank"),
                      ("sludge_factor", "sludge_rank")):
        out = out.withColumn(rank, _rank_desc(col))
    return out


def _flow(san: DataFrame, stages: list[tuple[str, str]], value_name: str) -> DataFrame:
    monthly = _with_month(san).groupBy("month_start").agg(
        *[sum0(c).alias(c) for _, c in stages])
    return monthly.select("month_start", F.inline(F.array(*[
        F.struct(F.lit(label).alias("stage"), F.col(c).alias(value_name))
        for label, c in stages])))


def wastewater_flow(san: DataFrame) -> DataFrame:
    """Per observed month: wastewater collected, treated and reused, long."""
    return _flow(san, [("Collected", "ww_collected"), ("Treated", "ww_treated"),
                       ("Reused", "ww_reused")], "volume")


def sludge_flow(san: DataFrame) -> DataFrame:
    """Per observed month: households emptied, sludge treated and reused, long."""
    return _flow(san, [("Emptied", "hh_emptied"), ("Treated", "fs_treated"),
                       ("Reused", "fs_reused")], "amount")


def workforce_gender_split(san: DataFrame) -> DataFrame:
    """Per country female and male shares of the workforce, long; 0/0 is 0 and 100."""
    agg = (san.where(F.col("country").isNotNull()).groupBy("country")
           .agg(sum0("f_workforce").alias("_f"), sum0("workforce").alias("_w")))
    female = finite_or_zero(F.when(F.col("_w") != 0, F.col("_f") / F.col("_w") * F.lit(100.0)))
    return agg.withColumn("_fp", female).select("country", F.inline(F.array(
        F.struct(F.lit("Female").alias("gender"), F.col("_fp").alias("pct")),
        F.struct(F.lit("Male").alias("gender"), (F.lit(100.0) - F.col("_fp")).alias("pct")))))


def latest_periods(trend: DataFrame, n: int, series: str) -> DataFrame:
    """The ``n`` most recent months of one trend table, rank 1 the latest."""
    w = Window.orderBy(F.desc("month_start"))
    return (trend.select("month_start").distinct()
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select(F.lit(series).alias("series"), "month_start", "rank"))


def service_kpis_by_zone_year(water: DataFrame, san: DataFrame) -> DataFrame:
    """Per country, zone and year: NRW share, pass rate, sewer coverage, treatment."""
    keys = ["country", "zone", "year"]

    def prep(df: DataFrame) -> DataFrame:
        return (df.where(F.col("country").isNotNull() & F.col("zone").isNotNull())
                .withColumn("year", F.year("date")))

    w = prep(water).groupBy(*keys).agg(
        F.sum("w_supplied").alias("_sup"), F.sum("total_consumption").alias("_con"),
        F.sum("test_passed_chlorine").alias("_p1"), F.sum("tests_passed_ecoli").alias("_p2"),
        F.sum("tests_conducted_chlorine").alias("_c1"), F.sum("test_conducted_ecoli").alias("_c2"))
    s = prep(san).groupBy(*keys).agg(
        F.max("sewer_connections").alias("_conn"), F.max("households").alias("_hh"),
        F.sum("ww_treated").alias("_tr"), F.sum("ww_collected").alias("_col"))
    # Both sides are small per-zone-year aggregates; union + regroup is one shuffle.
    both = w.unionByName(s, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c)
          for c in ("_sup", "_con", "_p1", "_p2", "_c1", "_c2", "_tr", "_col")],
        F.max("_conn").alias("_conn"), F.max("_hh").alias("_hh"))
    return both.select(
        *keys,
        ratio_zero(F.col("_sup") - F.col("_con"), "_sup", 100.0).alias("nrw_pct"),
        ratio_zero(F.col("_p1") + F.col("_p2"), F.col("_c1") + F.col("_c2"), 100.0)
        .alias("pass_rate"),
        ratio_zero("_conn", "_hh", 100.0).alias("sewer_coverage"),
        ratio_zero("_tr", "_col", 100.0).alias("treatment_rate"))
