"""Executive jobs: scorecards, alerts and per-user scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.operators import alert_episodes as episodes
from hydrolens.operators import any_scope
from hydrolens.operators import executive as ex
from hydrolens.plans import tables as t
from hydrolens.sources import fresh_table_path, read_raw, write_table
from hydrolens.sources.clean_sql import title_case_sql, with_clean


def _inputs(spark: SparkSession, root: str, with_year: bool = False) -> list[DataFrame]:
    tabs = [t.billing(spark, root), t.fin_service(spark, root), t.water_service(spark, root),
            t.s_service(spark, root), t.water_access(spark, root), t.s_access(spark, root)]
    if with_year:
        tabs = [df if "year" in df.columns else df.withColumn("year", F.year("date"))
                for df in tabs]
    return tabs


def executive_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Twelve headline indicators per country over all years."""
    return ex.executive_scorecard(*_inputs(spark, root), keys=["country"])


def priority_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per country and breached rule of the scorecard."""
    return ex.priority_alerts(executive_scorecard(spark, root), ["country"])


def scorecard_by_country_year(spark: SparkSession, root: str) -> DataFrame:
    """The twelve indicators per country and calendar year."""
    return ex.executive_scorecard(*_inputs(spark, root, True), keys=["country", "year"])


def scorecard_for_any_scope(spark: SparkSession, root: str) -> DataFrame:
    """The indicators and exact number of customers of every country, and of all, over every range of years."""
    inputs = _inputs(spark, root, True)
    stored = []
    for name, table in (("scope-sums", ex.combine_partials(ex.scorecard_partials(*inputs, keys=["country", "year"]), ["country", "year"])),
                        ("scope-customers", any_scope.customer_patterns(inputs[0]))):
        path = fresh_table_path(spark, name)
        write_table(table, path)
        stored.append(spark.read.parquet(path))
    return any_scope.scorecards(*stored, any_scope.all_scopes(stored[0]))


def alerts_by_country_year(spark: SparkSession, root: str) -> DataFrame:
    """The eight alert rules applied to every country and year."""
    return ex.priority_alerts(scorecard_by_country_year(spark, root), ["country", "year"])


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """When each alert on finance and service began, how long it lasted and how bad it got, per country."""
    month = "month_start"
    billing, *services = [t.billing(spark, root), t.fin_service(spark, root), t.water_service(spark, root), t.s_service(spark, root)]
    # The access tables are yearly and have no part in the monthly indicators.
    access = [table(spark, root).where("false").withColumn(month, F.lit(None).cast("date")) for table in (t.water_access, t.s_access)]
    partials = ex.scorecard_partials(billing, *[table.withColumn(month, F.trunc("date", "month")) for table in services], *access,
                                     keys=["country", month])
    return episodes.alert_episodes(episodes.monthly_indicators(partials))


def user_scorecards(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard each user may see: all countries for admins, theirs otherwise."""
    partials = ex.scorecard_partials(*_inputs(spark, root), keys=["country"])
    return ex.user_scorecards(read_raw(spark, root, "user_grants"), partials)


def alerts_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Priority alerts for each user, on the pooled indicators of the countries they may see."""
    return ex.priority_alerts(user_scorecards(spark, root), ["username"])


def _partials_sql(keys: str, year: bool) -> str:
    def y(expr: str) -> str:
        return f", {expr} AS year" if year else ""

    return f""",
p AS (
  SELECT country{y('year')}, sum(paid) AS paid, sum(billed) AS billed, NULL::DOUBLE AS sewer_revenue,
         NULL::DOUBLE AS opex, NULL::DOUBLE AS w_supplied, NULL::DOUBLE AS total_consumption,
         NULL::DOUBLE AS q_passed, NULL::DOUBLE AS q_conducted, NULL::DOUBLE AS ww_treated,
         NULL::DOUBLE AS ww_collected, NULL::DOUBLE AS conn, NULL::DOUBLE AS hh,
         NULL::DOUBLE AS wa_sw, NULL::DOUBLE AS wa_lim, NULL::DOUBLE AS wa_un, NULL::DOUBLE AS wa_sf,
         NULL::DOUBLE AS wa_pop, NULL::DOUBLE AS sa_ss, NULL::DOUBLE AS sa_od, NULL::DOUBLE AS sa_pop
  FROM clean_billing GROUP BY {keys}
  UNION ALL BY NAME
  SELECT country{y('year(date)')}, sum(sewer_revenue) AS sewer_revenue, sum(opex) AS opex
  FROM clean_fin_service GROUP BY {keys}
  UNION ALL BY NAME
  SELECT country{y('year(date)')}, sum(w_supplied) AS w_supplied,
         sum(total_consumption) AS total_consumption,
         coalesce(sum(test_passed_chlorine), 0) + coalesce(sum(tests_passed_ecoli), 0) AS q_passed,
         coalesce(sum(tests_conducted_chlorine), 0) + coalesce(sum(test_conducted_ecoli), 0)
           AS q_conducted
  FROM clean_water_service GROUP BY {keys}
  UNION ALL BY NAME
  SELECT country{y('year(date)')}, sum(ww_treated) AS ww_treated, sum(ww_collected) AS ww_collected,
         max(sewer_connections) AS conn, max(households) AS hh
  FROM clean_s_service GROUP BY {keys}
  UNION ALL BY NAME
  SELECT country{y('year')},
    sum(CASE WHEN safely_managed_pct IS NOT NULL AND popn_total IS NOT NULL
             THEN safely_managed_pct * popn_total END) AS wa_sw,
    sum(CASE WHEN limited_pct IS NOT NULL AND popn_total IS NOT NULL
             THEN limited_pct * popn_total END) AS wa_lim,
    sum(CASE WHEN unimproved_pct IS NOT NULL AND popn_total IS NOT NULL
             THEN unimproved_pct * popn_total END) AS wa_un,
    sum(CASE WHEN surface_water_pct IS NOT NULL AND popn_total IS NOT NULL
             THEN surface_water_pct * popn_total END) AS wa_sf,
    CAST(sum(popn_total) AS DOUBLE) AS wa_pop
  FROM clean_water_access GROUP BY {keys}
  UNION ALL BY NAME
  SELECT country{y('year')},
    sum(CASE WHEN safely_managed_pct IS NOT NULL AND popn_total IS NOT NULL
             THEN safely_managed_pct * popn_total END) AS sa_ss,
    sum(CASE WHEN open_def_pct IS NOT NULL AND popn_total IS NOT NULL
             THEN open_def_pct * popn_total END) AS sa_od,
    CAST(sum(popn_total) AS DOUBLE) AS sa_pop
  FROM clean_s_access GROUP BY {keys})"""


def _score_sql(keys: str, source: str) -> str:
    return f"""
SELECT {keys},
  coalesce(sum(paid), 0) AS revenue,
  CASE WHEN coalesce(sum(billed), 0) > 0 THEN 100 * coalesce(sum(paid), 0) / sum(billed) ELSE 0 END
    AS collection_rate,
  coalesce(sum(billed), 0) - coalesce(sum(paid), 0) AS outstanding,
  CASE WHEN coalesce(sum(opex), 0) > 0 THEN 100 * coalesce(sum(sewer_revenue), 0) / sum(opex) ELSE 0 END
    AS cost_recovery,
  CASE WHEN coalesce(sum(w_supplied), 0) > 0
       THEN 100 * (sum(w_supplied) - coalesce(sum(total_consumption), 0)) / sum(w_supplied) ELSE 0 END
    AS nrw_pct,
  CASE WHEN coalesce(sum(q_conducted), 0) > 0 THEN 100 * coalesce(sum(q_passed), 0) / sum(q_conducted)
       ELSE 0 END AS quality_pass_rate,
  CASE WHEN coalesce(sum(ww_collected), 0) > 0 THEN 100 * coalesce(sum(ww_treated), 0) / sum(ww_collected)
       ELSE 0 END AS treatment_rate,
  CASE WHEN max(hh) > 0 AND max(conn) IS NOT NULL THEN 100 * max(conn) / max(hh) ELSE 0 END
    AS sewer_coverage,
  CASE WHEN sum(wa_pop) > 0 THEN coalesce(sum(wa_sw), 0) / sum(wa_pop) ELSE 0 END AS safe_water_pct,
  CASE WHEN sum(sa_pop) > 0 THEN coalesce(sum(sa_ss), 0) / sum(sa_pop) ELSE 0 END AS safe_sanitation_pct,
  CASE WHEN sum(sa_pop) > 0 THEN coalesce(sum(sa_od), 0) / sum(sa_pop) ELSE 0 END AS open_def_pct,
  CASE WHEN sum(wa_pop) > 0 THEN (coalesce(sum(wa_lim), 0) + coalesce(sum(wa_un), 0)
                                  + coalesce(sum(wa_sf), 0)) / sum(wa_pop) ELSE 0 END
    AS no_basic_water_pct
FROM {source} GROUP BY {keys}"""


_RULE_TABLE = """(VALUES (1, 'collection_rate', 'high', 'Financial', 85.0),
  (2, 'cost_recovery', 'medium', 'Financial', 100.0), (3, 'nrw_pct', 'high', 'Operations', 40.0),
  (4, 'nrw_pct', 'medium', 'Operations', 25.0), (5, 'quality_pass_rate', 'high', 'Quality', 98.0),
  (6, 'treatment_rate', 'medium', 'Environment', 80.0),
  (7, 'no_basic_water_pct', 'high', 'Access', 10.0), (8, 'open_def_pct', 'high', 'Sanitation', 5.0))
  r(rule, metric, severity, category, threshold)"""


def _alerts_sql(keys: str) -> str:
    return f""",
lv AS (SELECT {keys}, r.*, CASE r.metric WHEN 'collection_rate' THEN collection_rate
         WHEN 'cost_recovery' THEN cost_recovery WHEN 'nrw_pct' THEN nrw_pct
         WHEN 'quality_pass_rate' THEN quality_pass_rate WHEN 'treatment_rate' THEN treatment_rate
         WHEN 'no_basic_water_pct' THEN no_basic_water_pct ELSE open_def_pct END AS value
       FROM sc, {_RULE_TABLE}),
hit AS (SELECT * FROM lv WHERE CASE rule WHEN 1 THEN value < 85 WHEN 2 THEN value < 100
          WHEN 3 THEN value > 40 WHEN 4 THEN value > 25 AND value <= 40 WHEN 5 THEN value < 98
          WHEN 6 THEN value < 80 WHEN 7 THEN value > 10 ELSE value > 5 END)
SELECT {keys}, rule, severity, category, metric, value, threshold,
       CAST(row_number() OVER (PARTITION BY {keys}
            ORDER BY CASE severity WHEN 'high' THEN 0 ELSE 1 END, rule) AS INTEGER) AS rank
FROM hit"""


_COUNTRY_P = _partials_sql("country", False)
_YEAR_P = _partials_sql("country, year", True)

EXECUTIVE_SCORECARD_SQL = with_clean(
    _COUNTRY_P + ",\nsc AS (" + _score_sql("country", "p WHERE country IS NOT NULL") + ")\n"
    "SELECT * FROM sc")
PRIORITY_ALERTS_SQL = with_clean(
    _COUNTRY_P + ",\nsc AS (" + _score_sql("country", "p WHERE country IS NOT NULL") + ")"
    + _alerts_sql("country"))
SCORECARD_BY_COUNTRY_YEAR_SQL = with_clean(
    _YEAR_P + ",\nsc AS (" + _score_sql("country, year", "p WHERE country IS NOT NULL AND year IS NOT NULL")
    + ")\nSELECT country, CAST(year AS INTEGER) AS year, * EXCLUDE (country, year) FROM sc")
ALERTS_BY_COUNTRY_YEAR_SQL = with_clean(
    _YEAR_P + ",\nsc AS (" + _score_sql("country, year", "p WHERE country IS NOT NULL AND year IS NOT NULL")
    + ")" + _alerts_sql("country, year"))

_SCOPED_SQL = f""",
g AS (SELECT username, role, {title_case_sql('country')} AS gc FROM user_grants),
scoped AS (
  SELECT g.username, p.* EXCLUDE (country) FROM g JOIN p ON g.role = 'admin'
  UNION ALL BY NAME
  SELECT g.username, p.* EXCLUDE (country) FROM g LEFT JOIN p ON p.country = g.gc
  WHERE (g.role IS NULL OR g.role = 'country') AND g.gc IS NOT NULL)"""
USER_SCORECARDS_SQL = with_clean(_COUNTRY_P + _SCOPED_SQL + "\n" + _score_sql("username", "scoped"))
ALERTS_BY_USER_SQL = with_clean(
    _COUNTRY_P + _SCOPED_SQL + ",\nsc AS (" + _score_sql("username", "scoped") + ")" + _alerts_sql("username"))
