"""Population-weighted access indicators over the yearly access surveys.

Inputs are :func:`~hydrolens.sources.clean.clean_access` outputs (wide, one
row per zone and year, with an integer ``year``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolens.functions import zone_label

# Service-ladder levels in ladder order with their source columns.
WATER_LEVELS = [("Safely managed", "safely_managed_pct"), ("Basic", "basic_pct"),
                ("Limited", "limited_pct"), ("Unimproved", "unimproved_pct"),
                ("Surface water", "surface_water_pct")]
SANITATION_LEVELS = [("Safely managed", "safely_managed_pct"), ("Basic", "basic_pct"),
                     ("Limited", "limited_pct"), ("Unimproved", "unimproved_pct"),
                     ("Open defecation", "open_def_pct")]


def weighted_parts(pct: str, weight: str = "popn_total") -> tuple[Column, Column]:
    """Aggregates whose ratio is the population-weighted mean of ``pct``.

    Numerator: Σ pct·w over rows with both non-null.  Denominator: Σ w over
    rows with w non-null, so a null percentage still weighs in.
    """
    num = F.sum(F.when(F.col(pct).isNotNull() & F.col(weight).isNotNull(),
                       F.col(pct) * F.col(weight)))
    den = F.sum(F.col(weight))
    return num, den


def weighted_ratio(num: Column, den: Column) -> Column:
    """Σpct·w / Σw, 0 when the denominator is not > 0."""
    return F.when(den > 0, F.coalesce(num, F.lit(0.0)) / den).otherwise(F.lit(0.0))


def population_weighted_pct(df: DataFrame, pct: str, by: list[str] | tuple[str, ...] = (),
                            out: str | None = None) -> DataFrame:
    """Population-weighted mean of one percentage column per ``by``."""
    num, den = weighted_parts(pct)
    return (df.groupBy(*by).agg(num.alias("_n"), den.alias("_d"))
            .select(*by, weighted_ratio(F.col("_n"), F.col("_d")).alias(out or pct)))


def access_kpis(water: DataFrame, san: DataFrame, year: int | None = 2024,
                by: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """Weighted safe water, safe sanitation, open defecation and no-basic-water shares.

    With ``year`` only that year's rows count and only groups present in
    both tables are returned; without it every year is pooled.
    """
    by = list(by)
    if year is not None:
        water = water.where(F.col("year") == year)
        san = san.where(F.col("year") == year)
    w = water.where(F.col(by[0]).isNotNull()) if by else water
    s = san.where(F.col(by[0]).isNotNull()) if by else san
    sw_n, sw_d = weighted_parts("safely_managed_pct")
    lim_n, _ = weighted_parts("limited_pct")
    unimp_n, _ = weighted_parts("unimproved_pct")
    surf_n, _ = weighted_parts("surface_water_pct")
    wagg = w.groupBy(*by).agg(sw_n.alias("_sw"), lim_n.alias("_lim"), unimp_n.alias("_un"),
                              surf_n.alias("_sf"), sw_d.alias("_wd"))
    ss_n, ss_d = weighted_parts("safely_managed_pct")
    od_n, _ = weighted_parts("open_def_pct")
    sagg = s.groupBy(*by).agg(ss_n.alias("_ss"), od_n.alias("_od"), ss_d.alias("_sd"))
    if not by:
        # Two one-row aggregates: join them on a constant key.
        wagg, sagg, by_join = wagg.withColumn("_k", F.lit(0)), sagg.withColumn("_k", F.lit(0)), ["_k"]
    else:
        by_join = by
    joined = wagg.join(sagg, by_join, "inner")
    wd, sd = F.col("_wd"), F.col("_sd")
    return joined.select(
        *by,
        weighted_ratio(F.col("_sw"), wd).alias("safe_water_pct"),
        weighted_ratio(F.col("_ss"), sd).alias("safe_sanitation_pct"),
        weighted_ratio(F.col("_od"), sd).alias("open_def_pct"),
        (weighted_ratio(F.col("_lim"), wd) + weighted_ratio(F.col("_un"), wd)
         + weighted_ratio(F.col("_sf"), wd)).alias("no_basic_water_pct"))


def access_trend(water: DataFrame, san: DataFrame) -> DataFrame:
    """Weighted safely managed share per country, year and service."""
    both = (water.select(F.lit("Water").alias("service"), "country", "year",
                         "safely_managed_pct", "popn_total")
            .unionByName(san.select(F.lit("Sanitation").alias("service"), "country", "year",
                                    "safely_managed_pct", "popn_total"))
            .where(F.col("country").isNotNull()))
    return population_weighted_pct(both, "safely_managed_pct",
                                   ["country", "year", "service"])


def access_priority_zones(water: DataFrame, san: DataFrame, year: int = 2024) -> DataFrame:
    """Rank one year's water zones by no-basic-water plus open-defecation share.

    Sanitation is left-matched on (country, zone, year); unmatched zones keep
    null sanitation values and rank last.
    """
    w = water.where(F.col("year") == year).select(
        "country", "zone", "year", "popn_total",
        (F.col("limited_pct") + F.col("unimproved_pct") + F.col("surface_water_pct"))
        .alias("no_basic_water_pct"),
        F.col("safely_managed_pct").alias("safe_water_pct"))
    s = san.where(F.col("year") == year).select(
        "country", "zone", "year", "open_def_pct",
        F.col("safely_managed_pct").alias("safe_sanitation_pct"))
    joined = w.join(s, ["country", "zone", "year"], "left")
    score = F.col("no_basic_water_pct") + F.col("open_def_pct")
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("priority_score"),
                                              F.asc_nulls_last("country"),
                                              F.asc_nulls_last("zone")))
    return (joined.withColumn("priority_score", score)
            .withColumn("rank", rank)
            .select("country", "zone", "popn_total", "no_basic_water_pct", "open_def_pct",
                    "safe_water_pct", "safe_sanitation_pct", "priority_score", "rank"))


def water_sanitation_gap(priority: DataFrame) -> DataFrame:
    """Per zone gap in points between safe water and safe sanitation, largest first."""
    gap = F.col("safe_water_pct") - F.col("safe_sanitation_pct")
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("gap_pp"),
                                              F.asc_nulls_last("country"),
                                              F.asc_nulls_last("zone")))
    return (priority.withColumn("gap_pp", gap)
            .withColumn("water_ahead", F.col("gap_pp") >= 0)
            .withColumn("rank", rank)
            .select("country", "zone", "safe_water_pct", "safe_sanitation_pct", "gap_pp",
                    "water_ahead", "rank"))


def service_ladder(water: DataFrame, san: DataFrame, year: int = 2024) -> DataFrame:
    """Each zone's population split into the five ladder levels, long, with shares.

    Shares divide by the sum of the zone's non-null level percentages, per
    service, country and zone, so zones with equal names in different
    countries stay apart.
    """
    def levels(df: DataFrame, service: str, spec: list[tuple[str, str]]) -> DataFrame:
        return df.where(F.col("year") == year).select(
            F.lit(service).alias("service"), "country", "zone",
            F.inline(F.array(*[F.struct(F.lit(label).alias("level"),
                                        F.col(col).cast("double").alias("pct"))
                               for label, col in spec])))

    long = levels(water, "Water", WATER_LEVELS).unionByName(
        levels(san, "Sanitation", SANITATION_LEVELS))
    total = F.sum("pct").over(Window.partitionBy("service", "country", "zone"))
    return (long.withColumn("_t", total)
            .withColumn("share", F.when(F.col("pct").isNotNull() & (F.col("_t") != 0),
                                        F.col("pct") / F.col("_t")))
            .drop("_t"))


def zone_snapshot(water: DataFrame, year: int = 2024,
                  zones: list[str] | None = None) -> DataFrame:
    """Label zones ``country – zone`` and list one year's water access snapshot.

    An empty or missing ``zones`` list keeps every zone of the snapshot.
    """
    snap = water.where(F.col("year") == year).select(
        zone_label("country", "zone").alias("zone_label"), "country", "zone",
        "safely_managed_pct", "popn_total")
    if zones:
        snap = snap.where(F.col("zone_label").isin(list(zones)))
    return snap
