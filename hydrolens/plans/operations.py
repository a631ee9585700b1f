"""Operations jobs: the monthly NRW series, its windows and zone billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.operators import changing_trend
from hydrolens.operators import operations as ops
from hydrolens.plans import tables as t
from hydrolens.sources import fresh_table_path, read_table, write_table
from hydrolens.sources.clean_sql import with_clean

MONTHLY_NRW_COLUMNS = ["country", "year", "month", "month_start", "production_m3",
                       "avg_service_hours", "billed_volume_m3", "billed_amount", "paid_amount",
                       "nrw_pct"]


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_nrw(t.production(spark, root), t.billing(spark, root))


def _zone_monthly(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_billing(t.billing(spark, root), "country_zone")


def monthly_nrw(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Build the monthly country NRW series and write it partitioned by country.

    Each side is aggregated to one row per country and month before the join.
    The table goes to ``out_path`` (default: a new folder below the session's
    checkpoint folder) and the written table is returned, which also cuts the
    lineage for everything built on it.
    """
    df = _monthly(spark, root)
    path = out_path or fresh_table_path(spark, "monthly_nrw")
    # Folders are named by a copy, as an empty name in a folder would be read back as null.
    folder = F.when(F.col("country") == "", "none").otherwise(F.col("country"))
    write_table(df.withColumn("country_folder", folder), path, partition_by=["country_folder"])
    return read_table(spark, path, MONTHLY_NRW_COLUMNS, schema=df.schema)


_MONTHLY_CTE = """,
mp AS (SELECT country, month_start, coalesce(sum(production_m3), 0) AS production_m3,
              avg(service_hours) AS avg_service_hours
       FROM clean_production WHERE country IS NOT NULL GROUP BY 1, 2),
mb AS (SELECT country, month_start, coalesce(sum(consumption_m3), 0) AS billed_volume_m3,
              coalesce(sum(billed), 0) AS billed_amount, coalesce(sum(paid), 0) AS paid_amount
       FROM clean_billing WHERE country IS NOT NULL GROUP BY 1, 2),
mn AS (SELECT country, CAST(year(month_start) AS INTEGER) AS year,
              CAST(month(month_start) AS INTEGER) AS month, month_start, production_m3,
              avg_service_hours, billed_volume_m3, billed_amount, paid_amount,
              100 * (production_m3 - billed_volume_m3) / production_m3 AS nrw_pct
       FROM mp JOIN mb USING (country, month_start) WHERE production_m3 > 0)"""

MONTHLY_NRW_SQL = with_clean(_MONTHLY_CTE + "\nSELECT * FROM mn")


def monthly_production(spark: SparkSession, root: str) -> DataFrame:
    """Per country and month: water produced and mean service hours."""
    return ops.monthly_production(t.production(spark, root))


MONTHLY_PRODUCTION_SQL = with_clean(_MONTHLY_CTE + "\nSELECT * FROM mp")


def monthly_billing_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and month: billed volume, billed amount and paid amount."""
    return _zone_monthly(spark, root)


_ZONE_CTE = """,
zm AS (SELECT country, zone, month_start, coalesce(sum(consumption_m3), 0) AS billed_volume_m3,
              coalesce(sum(billed), 0) AS billed_amount, coalesce(sum(paid), 0) AS paid_amount
       FROM clean_billing WHERE country IS NOT NULL AND zone IS NOT NULL GROUP BY 1, 2, 3),
zr AS (SELECT country, zone, month_start, billed_amount, paid_amount,
              CASE WHEN billed_amount > 0 THEN paid_amount / billed_amount END AS collection_fraction
       FROM zm)"""

MONTHLY_BILLING_BY_ZONE_SQL = with_clean(_ZONE_CTE + "\nSELECT * FROM zm")


def zone_collection_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and month, the paid fraction of the billed amount."""
    return ops.zone_collection_rate(_zone_monthly(spark, root))


ZONE_COLLECTION_RATE_SQL = with_clean(_ZONE_CTE + "\nSELECT * FROM zr")


def latest_zone_collections(spark: SparkSession, root: str) -> DataFrame:
    """Each country's zone collection rates in its latest month, worst first."""
    return ops.latest_zone_collections(ops.zone_collection_rate(_zone_monthly(spark, root)))


LATEST_ZONE_COLLECTIONS_SQL = with_clean(_ZONE_CTE + """,
l AS (SELECT *, max(month_start) OVER (PARTITION BY country) AS lm FROM zr)
SELECT country, zone, month_start, collection_fraction,
       CAST(row_number() OVER (PARTITION BY country ORDER BY collection_fraction ASC NULLS LAST, zone)
            AS INTEGER) AS rank
FROM l WHERE month_start = lm""")


def zone_consumption_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's share of its country's billed volume per month."""
    return ops.zone_consumption_mix(_zone_monthly(spark, root))


ZONE_CONSUMPTION_MIX_SQL = with_clean(_ZONE_CTE + """,
c AS (SELECT country, zone, month_start, billed_volume_m3,
             sum(billed_volume_m3) OVER (PARTITION BY country, month_start) AS country_volume_m3
      FROM zm)
SELECT *, CASE WHEN country_volume_m3 > 0 THEN billed_volume_m3 / country_volume_m3 ELSE 0 END
  AS share FROM c""")


def nrw_revenue_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per country and month: unbilled volume, implied tariff, money at risk."""
    return ops.nrw_revenue_at_risk(_monthly(spark, root))


_RISK_CTE = """,
rk AS (SELECT country, month_start, production_m3, billed_volume_m3, billed_amount,
              production_m3 - billed_volume_m3 AS nrw_volume_m3,
              CASE WHEN billed_volume_m3 > 0 THEN billed_amount / billed_volume_m3 END AS implied_tariff
       FROM mn),
risk AS (SELECT *, CASE WHEN implied_tariff IS NOT NULL AND nrw_volume_m3 > 0
                        THEN implied_tariff * nrw_volume_m3 ELSE 0 END AS nrw_revenue_equiv FROM rk)"""

NRW_REVENUE_AT_RISK_SQL = with_clean(_MONTHLY_CTE + _RISK_CTE + "\nSELECT * FROM risk")


def nrw_risk_last_12(spark: SparkSession, root: str) -> DataFrame:
    """Per country over its latest 12 months: money at risk and share of billing."""
    return ops.nrw_risk_last_12(ops.nrw_revenue_at_risk(_monthly(spark, root)))


NRW_RISK_LAST_12_SQL = with_clean(_MONTHLY_CTE + _RISK_CTE + """,
l AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY month_start DESC) AS rn FROM risk),
a AS (SELECT country, CAST(count(*) AS INTEGER) AS months, sum(nrw_revenue_equiv) AS revenue_at_risk,
             sum(billed_amount) AS billed_amount FROM l WHERE rn <= 12 GROUP BY country)
SELECT *, CASE WHEN billed_amount > 0 THEN 100 * revenue_at_risk / billed_amount END AS risk_pct
FROM a""")


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean billed volume per country and calendar month."""
    return ops.seasonal_profile(_monthly(spark, root))


SEASONAL_PROFILE_SQL = with_clean(_MONTHLY_CTE + """
SELECT country, month, strftime(make_date(2000, month, 1), '%b') AS month_name,
       avg(billed_volume_m3) AS avg_billed_volume_m3
FROM mn GROUP BY country, month""")


def rolling_averages(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 3- and 12-row means of the monthly series."""
    return ops.rolling_averages(_monthly(spark, root))


def _trail(col: str, n: int) -> str:
    w = f"OVER (PARTITION BY country ORDER BY month_start ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({col}) {w} = {n} THEN avg({col}) {w} END"


_ROLL_CTE = f""",
ra AS (SELECT country, month_start, nrw_pct, production_m3, billed_volume_m3,
              {_trail('nrw_pct', 3)} AS nrw_3m_avg, {_trail('production_m3', 3)} AS production_3m_avg,
              {_trail('billed_volume_m3', 3)} AS consumption_3m_avg,
              {_trail('billed_volume_m3', 12)} AS consumption_12m_avg
       FROM mn)"""

ROLLING_AVERAGES_SQL = with_clean(_MONTHLY_CTE + _ROLL_CTE + "\nSELECT * FROM ra")


def smoothed_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Actual, 3-month and 12-month billed volume as long rows."""
    return ops.smoothed_consumption(ops.rolling_averages(_monthly(spark, root)))


SMOOTHED_CONSUMPTION_SQL = with_clean(_MONTHLY_CTE + _ROLL_CTE + """
SELECT * FROM (
  SELECT country, month_start, 'Monthly actual' AS series_label, billed_volume_m3 AS value FROM ra
  UNION ALL SELECT country, month_start, '3-month avg', consumption_3m_avg FROM ra
  UNION ALL SELECT country, month_start, '12-month avg', consumption_12m_avg FROM ra)
WHERE value IS NOT NULL""")


def production_vs_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Monthly production and billed consumption as labelled long rows."""
    return ops.production_vs_consumption(_monthly(spark, root))


PRODUCTION_VS_CONSUMPTION_SQL = with_clean(_MONTHLY_CTE + """
SELECT country, month_start, 'Production (m³)' AS metric_label, production_m3 AS value FROM mn
UNION ALL
SELECT country, month_start, 'Consumption (Billed m³)', billed_volume_m3 FROM mn""")


def nrw_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Flag months whose NRW share is impossible or far from its trailing median."""
    return ops.nrw_anomalies(_monthly(spark, root))


_ANOM_CTE = """,
an1 AS (SELECT country, month_start, nrw_pct,
               CASE WHEN count(nrw_pct) OVER w12 = 12 THEN median(nrw_pct) OVER w12 END AS roll_median
        FROM mn WINDOW w12 AS (PARTITION BY country ORDER BY month_start
                               ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)),
an2 AS (SELECT *, abs(nrw_pct - roll_median) AS abs_dev FROM an1),
an3 AS (SELECT *, median(abs_dev) OVER (PARTITION BY country) AS d FROM an2),
anom AS (SELECT country, month_start, nrw_pct, roll_median, abs_dev,
                coalesce(nrw_pct < 0 OR nrw_pct > 100, false) AS sanity_flag,
                coalesce(d > 0 AND abs_dev IS NOT NULL AND abs_dev > 3 * d, false) AS stat_flag
         FROM an3)"""

NRW_ANOMALIES_SQL = with_clean(_MONTHLY_CTE + _ANOM_CTE + """
SELECT *, sanity_flag OR stat_flag AS anomaly FROM anom""")


def yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year relative change of NRW, production and billed volume."""
    return ops.yoy_change(_monthly(spark, root))


_YOY_CTE = """,
yoy AS (SELECT c.country, c.month_start,
               CASE WHEN p.nrw_pct <> 0 THEN 100 * (c.nrw_pct - p.nrw_pct) / p.nrw_pct END AS nrw_yoy_pct,
               CASE WHEN p.production_m3 <> 0
                    THEN 100 * (c.production_m3 - p.production_m3) / p.production_m3 END AS production_yoy_pct,
               CASE WHEN p.billed_volume_m3 <> 0
                    THEN 100 * (c.billed_volume_m3 - p.billed_volume_m3) / p.billed_volume_m3 END
                 AS consumption_yoy_pct
        FROM mn c LEFT JOIN mn p
          ON c.country = p.country AND p.month_start = CAST(c.month_start - INTERVAL 12 MONTH AS DATE))"""

YOY_CHANGE_SQL = with_clean(_MONTHLY_CTE + _YOY_CTE + "\nSELECT * FROM yoy")


def latest_operations_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Latest-month operations card per country."""
    return ops.latest_operations_kpis(_monthly(spark, root))


LATEST_OPERATIONS_KPIS_SQL = with_clean(_MONTHLY_CTE + _ROLL_CTE + _ANOM_CTE + _YOY_CTE + """,
last AS (SELECT country, max(month_start) AS month_start FROM mn GROUP BY country)
SELECT m.country, m.month_start, m.nrw_pct, m.production_m3, m.billed_volume_m3,
       r.nrw_3m_avg, r.production_3m_avg, r.consumption_3m_avg,
       y.nrw_yoy_pct, y.production_yoy_pct, y.consumption_yoy_pct,
       a.sanity_flag OR a.stat_flag AS nrw_anomaly
FROM last JOIN mn m USING (country, month_start)
JOIN ra r USING (country, month_start) JOIN yoy y USING (country, month_start)
JOIN anom a USING (country, month_start)""")


def supply_continuity(spark: SparkSession, root: str) -> DataFrame:
    """Per country latest and 12-month mean service hours."""
    return ops.supply_continuity(_monthly(spark, root))


SUPPLY_CONTINUITY_SQL = with_clean(_MONTHLY_CTE + """,
l AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY month_start DESC) AS rn FROM mn)
SELECT country, max(month_start) AS month_start,
       max(CASE WHEN rn = 1 THEN avg_service_hours END) AS latest_service_hours,
       avg(avg_service_hours) AS avg_12m_service_hours
FROM l WHERE rn <= 12 GROUP BY country""")


def consumption_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Billed volume per country fitted and forecast 12 months ahead, 80% band."""
    from hydrolens.operators import forecast as fc

    return fc.consumption_forecast(_monthly(spark, root), ["country"], periods=12)


def changing_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Billed volume per country forecast 12 months ahead, with a trend that can change direction."""
    return changing_trend.changing_trend_forecast(_monthly(spark, root))


def forecast_fit_errors(spark: SparkSession, root: str) -> DataFrame:
    """In-sample fit of the consumption model per country and history month."""
    from hydrolens.operators import forecast as fc

    return fc.forecast_fit_errors(_monthly(spark, root), ["country"])


def actual_and_forecast(spark: SparkSession, root: str) -> DataFrame:
    """History and 12-month forecast of billed volume per country, tagged."""
    from hydrolens.operators import forecast as fc

    monthly = _monthly(spark, root)
    return fc.actual_and_forecast(monthly, fc.consumption_forecast(monthly, ["country"], 12))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the consumption model per country, over its last 12 months."""
    from hydrolens.operators import forecast as fc

    return fc.backtest(_monthly(spark, root))


def zone_nrw_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Water supplied to each zone against water billed there, per month."""
    return ops.zone_nrw(t.water_service(spark, root), _zone_monthly(spark, root))


def operations_selectors(spark: SparkSession, root: str) -> DataFrame:
    """The zones and months that the operations page offers per country."""
    return ops.selectors(_zone_monthly(spark, root))


ZONE_NRW_BY_MONTH_SQL = with_clean(""",
s AS (SELECT country, zone, date AS month_start, coalesce(sum(w_supplied), 0) AS supplied_m3
      FROM clean_water_service WHERE country IS NOT NULL AND zone IS NOT NULL GROUP BY ALL),
b AS (SELECT country, zone, month_start, coalesce(sum(consumption_m3), 0) AS billed_volume_m3
      FROM clean_billing WHERE country IS NOT NULL AND zone IS NOT NULL GROUP BY ALL)
SELECT *, supplied_m3 - billed_volume_m3 AS nrw_volume_m3,
       100 * (supplied_m3 - billed_volume_m3) / supplied_m3 AS nrw_pct
FROM s JOIN b USING (country, zone, month_start) WHERE supplied_m3 > 0""")
