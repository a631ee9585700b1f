"""Service delivery jobs over the zone-month water and sanitation exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrolens.operators import service as svc
from hydrolens.plans import tables as t
from hydrolens.sources.clean_sql import with_clean


def water_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per country NRW volume and share of supply, and the pooled pass rate."""
    return svc.water_kpis(t.water_service(spark, root))


WATER_KPIS_SQL = with_clean(""",
a AS (SELECT country, coalesce(sum(w_supplied), 0) AS supplied,
             coalesce(sum(total_consumption), 0) AS consumed,
             coalesce(sum(test_passed_chlorine), 0) + coalesce(sum(tests_passed_ecoli), 0) AS p,
             coalesce(sum(tests_conducted_chlorine), 0) + coalesce(sum(test_conducted_ecoli), 0) AS c
      FROM clean_water_service WHERE country IS NOT NULL GROUP BY country)
SELECT country, supplied, consumed, supplied - consumed AS nrw_volume,
       CASE WHEN supplied > 0 THEN 100 * (supplied - consumed) / supplied ELSE 0 END AS nrw_pct,
       CASE WHEN c > 0 THEN 100 * p / c ELSE 0 END AS pass_rate
FROM a""")


def sanitation_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per country sewer coverage, treatment, toilets and workforce shares."""
    return svc.sanitation_kpis(t.s_service(spark, root))


SANITATION_KPIS_SQL = with_clean(""",
a AS (SELECT country, max(households) AS hh, max(sewer_connections) AS conn,
             max(public_toilets) AS toil, coalesce(sum(ww_treated), 0) AS tr,
             coalesce(sum(ww_collected), 0) AS col, coalesce(sum(f_workforce), 0) AS f,
             coalesce(sum(workforce), 0) AS w
      FROM clean_s_service WHERE country IS NOT NULL GROUP BY country)
SELECT country,
       CASE WHEN hh > 0 AND conn IS NOT NULL THEN 100 * conn / hh ELSE 0 END AS sewer_coverage,
       CASE WHEN col > 0 THEN 100 * tr / col ELSE 0 END AS treatment_rate,
       CASE WHEN hh > 0 AND toil IS NOT NULL THEN 1000 * toil / hh ELSE 0 END AS toilets_per_1000,
       100 * CASE WHEN hh > 0 AND toil IS NOT NULL THEN 1000 * toil / hh ELSE 0 END
         AS toilet_card_value,
       CASE WHEN w > 0 THEN 100 * f / w END AS female_share,
       100 - CASE WHEN w > 0 THEN 100 * f / w END AS male_share
FROM a""")


def supply_nrw_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per month (gap-filled) water supplied, consumed and NRW."""
    return svc.supply_nrw_trend(t.water_service(spark, root))


SUPPLY_NRW_TREND_SQL = with_clean(""",
m AS (SELECT date AS month_start, coalesce(sum(w_supplied), 0) AS supplied,
             coalesce(sum(total_consumption), 0) AS consumed FROM clean_water_service GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start),
                 INTERVAL 1 MONTH)) AS DATE) AS month_start FROM m),
f AS (SELECT s.month_start, coalesce(supplied, 0) AS supplied, coalesce(consumed, 0) AS consumed
      FROM spine s LEFT JOIN m USING (month_start))
SELECT month_start, supplied, consumed, supplied - consumed AS nrw_volume,
       CASE WHEN supplied <> 0 THEN 100 * (supplied - consumed) / supplied END AS nrw_pct
FROM f""")


def nrw_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country NRW share of supply clipped to ±100, highest first."""
    return svc.nrw_by_country(t.water_service(spark, root))


NRW_BY_COUNTRY_SQL = with_clean(""",
a AS (SELECT country, coalesce(sum(w_supplied), 0) AS supplied,
             coalesce(sum(total_consumption), 0) AS consumed
      FROM clean_water_service WHERE country IS NOT NULL GROUP BY country),
b AS (SELECT *, least(greatest(100 * (supplied - consumed) / supplied, -100), 100) AS nrw_pct
      FROM a WHERE supplied > 0)
SELECT *, CAST(row_number() OVER (ORDER BY nrw_pct DESC, country) AS INTEGER) AS rank FROM b""")


def chlorine_results(spark: SparkSession, root: str) -> DataFrame:
    """Chlorine tests passed and failed over all zones and months."""
    return svc.chlorine_results(t.water_service(spark, root))


CHLORINE_RESULTS_SQL = with_clean(""",
a AS (SELECT coalesce(sum(tests_conducted_chlorine), 0) AS c,
             coalesce(sum(test_passed_chlorine), 0) AS p FROM clean_water_service)
SELECT 'Passed' AS result, p AS tests FROM a WHERE c > 0
UNION ALL SELECT 'Failed', c - p FROM a WHERE c > 0""")


def ecoli_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per country E. coli tests conducted, passed and pass rate, lowest first."""
    return svc.ecoli_pass_rate(t.water_service(spark, root))


ECOLI_PASS_RATE_SQL = with_clean(""",
a AS (SELECT country, coalesce(sum(test_conducted_ecoli), 0) AS conducted,
             coalesce(sum(tests_passed_ecoli), 0) AS passed
      FROM clean_water_service WHERE country IS NOT NULL GROUP BY country),
b AS (SELECT *, CASE WHEN conducted <> 0 THEN 100 * passed / conducted
                     WHEN passed = 0 THEN 0.0 END AS pass_rate FROM a)
SELECT *, CAST(row_number() OVER (ORDER BY pass_rate ASC NULLS LAST, country) AS INTEGER) AS rank
FROM b""")


def sewer_coverage_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per month (gap-filled) largest households, connections, toilets; coverage."""
    return svc.sewer_coverage_trend(t.s_service(spark, root))


SEWER_COVERAGE_TREND_SQL = with_clean(""",
m AS (SELECT date AS month_start, max(households) AS households,
             max(sewer_connections) AS sewer_connections, max(public_toilets) AS public_toilets
      FROM clean_s_service GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start),
                 INTERVAL 1 MONTH)) AS DATE) AS month_start FROM m)
SELECT s.month_start, households, sewer_connections, public_toilets,
       CASE WHEN households > 0 AND sewer_connections IS NOT NULL
            THEN 100 * sewer_connections / households END AS coverage_pct
FROM spine s LEFT JOIN m USING (month_start)""")


def toilet_access_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country public toilets per 1,000 households, highest first."""
    return svc.toilet_access_by_country(t.s_service(spark, root))


TOILET_ACCESS_BY_COUNTRY_SQL = with_clean(""",
a AS (SELECT country, max(public_toilets) AS public_toilets,
             coalesce(max(households), 0) AS households
      FROM clean_s_service WHERE country IS NOT NULL GROUP BY country),
b AS (SELECT *, CASE WHEN households <> 0 AND public_toilets IS NOT NULL
                     THEN 1000 * public_toilets / households ELSE 0 END AS toilets_per_1000 FROM a)
SELECT *, CAST(row_number() OVER (ORDER BY toilets_per_1000 DESC, country) AS INTEGER) AS rank
FROM b""")


def sanitation_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Per country staffing, treatment rate and sludge factor, each ranked."""
    return svc.sanitation_efficiency(t.s_service(spark, root))


SANITATION_EFFICIENCY_SQL = with_clean(""",
a AS (SELECT country, max(households) AS households,
             coalesce(sum(workforce), 0) AS workforce, coalesce(sum(f_workforce), 0) AS f_workforce,
             coalesce(sum(ww_collected), 0) AS ww_collected, coalesce(sum(ww_treated), 0) AS ww_treated,
             coalesce(sum(hh_emptied), 0) AS hh_emptied, coalesce(sum(fs_treated), 0) AS fs_treated
      FROM clean_s_service WHERE country IS NOT NULL GROUP BY country),
b AS (SELECT *,
        CASE WHEN households IS NOT NULL AND households <> 0
             THEN 1000 * workforce / households ELSE 0 END AS staff_per_1000,
        least(greatest(CASE WHEN ww_collected <> 0 THEN 100 * ww_treated / ww_collected ELSE 0 END,
                       0), 100) AS treatment_rate,
        CASE WHEN hh_emptied <> 0 THEN fs_treated / hh_emptied ELSE 0 END AS sludge_factor
      FROM a)
SELECT *,
  CAST(row_number() OVER (ORDER BY staff_per_1000 DESC, country) AS INTEGER) AS staff_rank,
  CAST(row_number() OVER (ORDER BY treatment_rate DESC, country) AS INTEGER) AS treatment_rank,
  CAST(row_number() OVER (ORDER BY sludge_factor DESC, country) AS INTEGER) AS sludge_rank
FROM b""")


def wastewater_flow(spark: SparkSession, root: str) -> DataFrame:
    """Per observed month wastewater collected, treated and reused, long."""
    return svc.wastewater_flow(t.s_service(spark, root))


WASTEWATER_FLOW_SQL = with_clean(""",
m AS (SELECT date AS month_start, coalesce(sum(ww_collected), 0) AS c,
             coalesce(sum(ww_treated), 0) AS t, coalesce(sum(ww_reused), 0) AS r
      FROM clean_s_service GROUP BY 1)
SELECT month_start, 'Collected' AS stage, c AS volume FROM m
UNION ALL SELECT month_start, 'Treated', t FROM m
UNION ALL SELECT month_start, 'Reused', r FROM m""")


def sludge_flow(spark: SparkSession, root: str) -> DataFrame:
    """Per observed month households emptied, sludge treated and reused, long."""
    return svc.sludge_flow(t.s_service(spark, root))


SLUDGE_FLOW_SQL = with_clean(""",
m AS (SELECT date AS month_start, coalesce(sum(hh_emptied), 0) AS e,
             coalesce(sum(fs_treated), 0) AS t, coalesce(sum(fs_reused), 0) AS r
      FROM clean_s_service GROUP BY 1)
SELECT month_start, 'Emptied' AS stage, e AS amount FROM m
UNION ALL SELECT month_start, 'Treated', t FROM m
UNION ALL SELECT month_start, 'Reused', r FROM m""")


def workforce_gender_split(spark: SparkSession, root: str) -> DataFrame:
    """Per country female and male shares of the sanitation workforce, long."""
    return svc.workforce_gender_split(t.s_service(spark, root))


WORKFORCE_GENDER_SPLIT_SQL = with_clean(""",
a AS (SELECT country, coalesce(sum(f_workforce), 0) AS f, coalesce(sum(workforce), 0) AS w
      FROM clean_s_service WHERE country IS NOT NULL GROUP BY country),
b AS (SELECT country, CASE WHEN w <> 0 THEN 100 * f / w ELSE 0 END AS fp FROM a)
SELECT country, 'Female' AS gender, fp AS pct FROM b
UNION ALL SELECT country, 'Male', 100 - fp FROM b""")


def latest_service_periods(spark: SparkSession, root: str) -> DataFrame:
    """The latest months of the four service trend tables."""
    water, san = t.water_service(spark, root), t.s_service(spark, root)
    return (svc.latest_periods(svc.supply_nrw_trend(water), 12, "supply_nrw_trend")
            .unionByName(svc.latest_periods(svc.sewer_coverage_trend(san), 10,
                                            "sewer_coverage_trend"))
            .unionByName(svc.latest_periods(svc.wastewater_flow(san), 10, "wastewater_flow"))
            .unionByName(svc.latest_periods(svc.sludge_flow(san), 10, "sludge_flow")))


LATEST_SERVICE_PERIODS_SQL = with_clean(""",
wm AS (SELECT DISTINCT date AS m FROM clean_water_service),
sm AS (SELECT DISTINCT date AS m FROM clean_s_service),
wfill AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM wm),
sfill AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM sm),
u AS (SELECT 'supply_nrw_trend' AS series, m, 12 AS n FROM wfill
      UNION ALL SELECT 'sewer_coverage_trend', m, 10 FROM sfill
      UNION ALL SELECT 'wastewater_flow', m, 10 FROM sm
      UNION ALL SELECT 'sludge_flow', m, 10 FROM sm),
r AS (SELECT series, m AS month_start, n,
             CAST(row_number() OVER (PARTITION BY series ORDER BY m DESC) AS INTEGER) AS rank FROM u)
SELECT series, month_start, rank FROM r WHERE rank <= n""")


def service_kpis_by_zone_year(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and year: NRW share, pass rate, sewer coverage, treatment rate."""
    return svc.service_kpis_by_zone_year(t.water_service(spark, root), t.s_service(spark, root))


SERVICE_KPIS_BY_ZONE_YEAR_SQL = with_clean(""",
w AS (SELECT country, zone, year(date) AS year, coalesce(sum(w_supplied), 0) AS sup,
             coalesce(sum(total_consumption), 0) AS con,
             coalesce(sum(test_passed_chlorine), 0) + coalesce(sum(tests_passed_ecoli), 0) AS p,
             coalesce(sum(tests_conducted_chlorine), 0) + coalesce(sum(test_conducted_ecoli), 0) AS c
      FROM clean_water_service WHERE country IS NOT NULL AND zone IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT country, zone, year(date) AS year, max(sewer_connections) AS conn,
             max(households) AS hh, coalesce(sum(ww_treated), 0) AS tr,
             coalesce(sum(ww_collected), 0) AS col
      FROM clean_s_service WHERE country IS NOT NULL AND zone IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT country, zone, year FROM w UNION SELECT country, zone, year FROM s)
SELECT k.country, k.zone, k.year,
       CASE WHEN coalesce(sup, 0) > 0 THEN 100 * (sup - con) / sup ELSE 0 END AS nrw_pct,
       CASE WHEN coalesce(c, 0) > 0 THEN 100 * p / c ELSE 0 END AS pass_rate,
       CASE WHEN hh > 0 AND conn IS NOT NULL THEN 100 * conn / hh ELSE 0 END AS sewer_coverage,
       CASE WHEN coalesce(col, 0) > 0 THEN 100 * tr / col ELSE 0 END AS treatment_rate
FROM k LEFT JOIN w USING (country, zone, year) LEFT JOIN s USING (country, zone, year)""")
