"""Executive scorecard and priority alerts.

The scorecard pools six tables.  Each table is first reduced to additive
partial aggregates per scope key (sums, maxima, weighted sums); the partials
are unioned and regrouped once, so the whole scorecard costs one small
shuffle after the per-table map-side aggregation, instead of a chain of
joins.  Because partials are additive, the same partials roll up to any
coarser scope (all countries, a user's entitled countries) exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORECARD_COLUMNS = ["revenue", "collection_rate", "outstanding", "cost_recovery", "nrw_pct",
                     "quality_pass_rate", "treatment_rate", "sewer_coverage", "safe_water_pct",
                     "safe_sanitation_pct", "open_def_pct", "no_basic_water_pct"]

# Alert rules: number, metric, comparison, threshold, severity, category, upper
# bound (rule 4 is the band 25 < nrw_pct <= 40).
ALERT_RULES = [
    (1, "collection_rate", "<", 85.0, "high", "Financial", None),
    (2, "cost_recovery", "<", 100.0, "medium", "Financial", None),
    (3, "nrw_pct", ">", 40.0, "high", "Operations", None),
    (4, "nrw_pct", ">", 25.0, "medium", "Operations", 40.0),
    (5, "quality_pass_rate", "<", 98.0, "high", "Quality", None),
    (6, "treatment_rate", "<", 80.0, "medium", "Environment", None),
    (7, "no_basic_water_pct", ">", 10.0, "high", "Access", None),
    (8, "open_def_pct", ">", 5.0, "high", "Sanitation", None),
]

_SUM_PARTS = ["paid", "billed", "sewer_revenue", "opex", "w_supplied", "total_consumption",
              "q_passed", "q_conducted", "ww_treated", "ww_collected",
              "wa_sw", "wa_lim", "wa_un", "wa_sf", "wa_pop", "sa_ss", "sa_od", "sa_pop"]
_MAX_PARTS = ["sewer_connections", "households"]


def _wsum(pct: str) -> Column:
    return F.sum(F.when(F.col(pct).isNotNull() & F.col("popn_total").isNotNull(),
                        F.col(pct) * F.col("popn_total")))


def scorecard_partials(billing: DataFrame, fin: DataFrame, water: DataFrame, san: DataFrame,
                       water_access: DataFrame, s_access: DataFrame,
                       keys: list[str]) -> DataFrame:
    """Additive partial aggregates of every scorecard input per ``keys``.

    ``keys`` must exist on every input (e.g. ``country`` or ``country, year``);
    rows with null keys are kept so callers can decide how to scope them.
    """
    parts = [
        billing.groupBy(*keys).agg(F.sum("paid").alias("paid"), F.sum("billed").alias("billed")),
        fin.groupBy(*keys).agg(F.sum("sewer_revenue").alias("sewer_revenue"),
                               F.sum("opex").alias("opex")),
        water.groupBy(*keys).agg(
            F.sum("w_supplied").alias("w_supplied"),
            F.sum("total_consumption").alias("total_consumption"),
            (F.coalesce(F.sum("test_passed_chlorine"), F.lit(0.0))
             + F.coalesce(F.sum("tests_passed_ecoli"), F.lit(0.0))).alias("q_passed"),
            (F.coalesce(F.sum("tests_conducted_chlorine"), F.lit(0.0))
             + F.coalesce(F.sum("test_conducted_ecoli"), F.lit(0.0))).alias("q_conducted")),
        san.groupBy(*keys).agg(F.sum("ww_treated").alias("ww_treated"),
                               F.sum("ww_collected").alias("ww_collected"),
                               F.max("sewer_connections").alias("sewer_connections"),
                               F.max("households").alias("households")),
        water_access.groupBy(*keys).agg(
            _wsum("safely_managed_pct").alias("wa_sw"), _wsum("limited_pct").alias("wa_lim"),
            _wsum("unimproved_pct").alias("wa_un"), _wsum("surface_water_pct").alias("wa_sf"),
            F.sum("popn_total").cast("double").alias("wa_pop")),
        s_access.groupBy(*keys).agg(
            _wsum("safely_managed_pct").alias("sa_ss"), _wsum("open_def_pct").alias("sa_od"),
            F.sum("popn_total").cast("double").alias("sa_pop")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def combine_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Roll partials up to ``keys`` (sums of sums, maxima of maxima)."""
    return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _SUM_PARTS],
                                       *[F.max(c).alias(c) for c in _MAX_PARTS])


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def _ratio(num: Column, den: Column, scale: float = 100.0) -> Column:
    return F.when((den > 0) & num.isNotNull(), num / den * F.lit(scale)).otherwise(F.lit(0.0))


def scorecard_from_partials(combined: DataFrame, keys: list[str]) -> DataFrame:
    """The twelve indicators from rolled-up partials; empty sums are 0."""
    paid, billed = _z("paid"), _z("billed")
    sup, con = _z("w_supplied"), _z("total_consumption")
    wpop, spop = F.col("wa_pop"), F.col("sa_pop")

    def wavg(num: str, pop: Column) -> Column:
        return F.when(pop > 0, _z(num) / pop).otherwise(F.lit(0.0))

    return combined.select(
        *keys,
        paid.alias("revenue"),
        _ratio(paid, billed).alias("collection_rate"),
        (billed - paid).alias("outstanding"),
        _ratio(_z("sewer_revenue"), _z("opex")).alias("cost_recovery"),
        _ratio(sup - con, sup).alias("nrw_pct"),
        _ratio(_z("q_passed"), _z("q_conducted")).alias("quality_pass_rate"),
        _ratio(_z("ww_treated"), _z("ww_collected")).alias("treatment_rate"),
        _ratio(F.col("sewer_connections"), F.col("households")).alias("sewer_coverage"),
        wavg("wa_sw", wpop).alias("safe_water_pct"),
        wavg("sa_ss", spop).alias("safe_sanitation_pct"),
        wavg("sa_od", spop).alias("open_def_pct"),
        (wavg("wa_lim", wpop) + wavg("wa_un", wpop) + wavg("wa_sf", wpop))
        .alias("no_basic_water_pct"))


def executive_scorecard(billing: DataFrame, fin: DataFrame, water: DataFrame, san: DataFrame,
                        water_access: DataFrame, s_access: DataFrame,
                        keys: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """Twelve headline indicators per ``keys``; null key values are dropped."""
    keys = list(keys)
    tables = []
    for df in (billing, fin, water, san, water_access, s_access):
        for k in keys:
            df = df.where(F.col(k).isNotNull())
        tables.append(df)
    partials = scorecard_partials(*tables, keys=keys)
    return scorecard_from_partials(combine_partials(partials, keys), keys)


def priority_alerts(scorecard: DataFrame, keys: list[str] | tuple[str, ...] = ("country",)) -> DataFrame:
    """One row per scope and breached rule, high severity first, then rule order."""
    keys = list(keys)
    checks = []
    for rule, metric, op, thr, sev, cat, upper in ALERT_RULES:
        v = F.col(metric)
        hit = (v < thr) if op == "<" else (v > thr)
        if upper is not None:
            hit = hit & (v <= upper)
        checks.append(F.when(hit, F.struct(
            F.lit(rule).alias("rule"), F.lit(sev).alias("severity"), F.lit(cat).alias("category"),
            F.lit(metric).alias("metric"), v.cast("double").alias("value"),
            F.lit(thr).alias("threshold"))))
    long = scorecard.select(*keys, F.inline(F.filter(F.array(*checks), lambda s: s.isNotNull())))
    sev_rank = F.when(F.col("severity") == "high", 0).otherwise(1)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(sev_rank, F.col("rule")))
    return long.withColumn("rank", rank)


def user_scorecards(grants: DataFrame, partials: DataFrame) -> DataFrame:
    """The scorecard each user may see, from per-country partial aggregates.

    Role ``admin`` pools every country (null countries included); role
    ``country`` or a null role pools the user's title-cased country; any
    other role, or a country user without a country, gets no row.  Admins
    join the single all-countries roll-up and country users their country's
    partials: two equi-joins, no per-user scan of the fact tables.
    """
    from hydrolens.functions import title_case

    g = grants.select("username", "role", title_case("country").alias("grant_country"))
    admins = g.where(F.col("role") == "admin").select("username")
    users = g.where((F.col("role").isNull() | (F.col("role") == "country"))
                    & F.col("grant_country").isNotNull())
    total = combine_partials(partials, []).withColumn("_k", F.lit(0))
    # ``total`` is exactly one row, so broadcasting it is bounded.
    admin_rows = admins.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k").drop("_k")
    per_country = combine_partials(partials.where(F.col("country").isNotNull()), ["country"])
    # Left join: a country user whose country has no rows still sees zeros.
    user_rows = (users.join(per_country, users["grant_country"] == per_country["country"], "left")
                 .drop("grant_country", "country", "role"))
    both = admin_rows.unionByName(user_rows)
    return scorecard_from_partials(both, ["username"])
