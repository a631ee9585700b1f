"""The cleaning rules of :mod:`hydrolens.sources.clean` written as DuckDB SQL.

These are reference definitions used by the test-suite: each report's SQL in
:mod:`hydrolens.plans` starts from these common table expressions over the
raw tables (registered as views under their table names) and must give the
same rows as the Spark job.
"""

from __future__ import annotations

from hydrolens.sources.schemas import (
    FIN_SERVICE_MEASURES,
    NATIONAL_BUDGET_MEASURES,
    SANITATION_SERVICE_MEASURES,
    WATER_SERVICE_MEASURES,
)


def title_case_sql(x: str) -> str:
    """Upper-case the first letter of each run of letters, lower-case the rest."""
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'),"
            f" lambda w: upper(w[1]) || lower(w[2:])), '')")


def ymd_sql(x: str, sep: str = "-") -> str:
    """Year, month, day text with one- or two-digit parts to DATE, else NULL."""
    shape = f"^[0-9]{{4}}{sep}[0-9]{{1,2}}{sep}[0-9]{{1,2}}$"
    return (f"(CASE WHEN regexp_matches({x}, '{shape}') "
            f"THEN CAST(try_strptime({x}, '%Y{sep}%m{sep}%d') AS DATE) END)")


def mon_yy_sql(x: str) -> str:
    """``Mon/yy`` to the first day of the month; yy < 69 is 20yy."""
    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
    m = f"list_position({months}, lower(substr({x}, 1, 3)))"
    yy = f"CAST(substr({x}, 5, 2) AS INTEGER)"
    return (f"(CASE WHEN regexp_matches({x}, '^[A-Za-z]{{3}}/[0-9]{{2}}$') AND {m} IS NOT NULL "
            f"THEN make_date(CASE WHEN {yy} < 69 THEN 2000 + {yy} ELSE 1900 + {yy} END, {m}, 1) END)")


def decimal_sql(x: str) -> str:
    """Plain decimal text (after trimming white space) to DOUBLE, else NULL."""
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$') "
            f"THEN CAST({t} AS DOUBLE) END)")


def year_sql(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}$') THEN CAST({x} AS INTEGER) END)"


CLEAN_BILLING_CTE = f"""clean_billing AS (
  SELECT *, year(date) AS year, month(date) AS month,
         CAST(date_trunc('month', date) AS DATE) AS month_start
  FROM (SELECT {title_case_sql('country')} AS country, zone, customer_id,
               {ymd_sql('date', '-')} AS date, consumption_m3, billed, paid, source, loaded_at
        FROM billing) b
  WHERE date IS NOT NULL)"""

CLEAN_PRODUCTION_CTE = f"""clean_production AS (
  SELECT *, year(date) AS year, month(date) AS month,
         CAST(date_trunc('month', date) AS DATE) AS month_start
  FROM (SELECT {title_case_sql('country')} AS country, source,
               {ymd_sql('date_YYMMDD', '/')} AS date, production_m3, service_hours, loaded_at
        FROM production) p
  WHERE date IS NOT NULL)"""


def _service_cte(name: str, table: str, measures: list[str]) -> str:
    cols = ", ".join(f"{decimal_sql(m)} AS {m}" for m in measures)
    return f"""{name} AS (
  SELECT * FROM (SELECT {title_case_sql('country')} AS country, zone,
                        {mon_yy_sql('date_MMYY')} AS date, {cols}
                 FROM {table} WHERE date_MMYY IS DISTINCT FROM 'date_MMYY') s
  WHERE date IS NOT NULL)"""


CLEAN_WATER_SERVICE_CTE = _service_cte("clean_water_service", "water_service",
                                       WATER_SERVICE_MEASURES)
CLEAN_S_SERVICE_CTE = _service_cte("clean_s_service", "s_service", SANITATION_SERVICE_MEASURES)

CLEAN_FIN_SERVICE_CTE = f"""clean_fin_service AS (
  SELECT * FROM (SELECT {title_case_sql('country')} AS country, city,
                        {mon_yy_sql('date_MMYY')} AS date, {', '.join(FIN_SERVICE_MEASURES)}
                 FROM fin_service) f
  WHERE date IS NOT NULL)"""


def _access_cte(name: str, table: str) -> str:
    return f"""{name} AS (
  SELECT * EXCLUDE (date_YY, country), {title_case_sql('country')} AS country,
         {year_sql('date_YY')} AS year
  FROM {table})"""


CLEAN_WATER_ACCESS_CTE = _access_cte("clean_water_access", "water_access")
CLEAN_S_ACCESS_CTE = _access_cte("clean_s_access", "s_access")

CLEAN_NATIONAL_BUDGET_CTE = f"""clean_national_budget AS (
  SELECT {title_case_sql('country')} AS country, city, {year_sql('date_YY')} AS year,
         {', '.join(NATIONAL_BUDGET_MEASURES)}
  FROM national_budget)"""

ALL_CLEAN_CTES = ",\n".join([
    CLEAN_BILLING_CTE, CLEAN_PRODUCTION_CTE, CLEAN_WATER_SERVICE_CTE, CLEAN_S_SERVICE_CTE,
    CLEAN_FIN_SERVICE_CTE, CLEAN_WATER_ACCESS_CTE, CLEAN_S_ACCESS_CTE, CLEAN_NATIONAL_BUDGET_CTE,
])


def with_clean(body: str) -> str:
    """``WITH`` every cleaned table, then ``body`` (which may add more CTEs after a comma)."""
    return f"WITH {ALL_CLEAN_CTES}\n{body}"
