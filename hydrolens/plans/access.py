"""Access jobs over the yearly water and sanitation access surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrolens.operators import access as acc
from hydrolens.plans import tables as t
from hydrolens.sources.clean_sql import with_clean

SNAPSHOT_YEAR = 2024


def _wsum(pct: str) -> str:
    return f"sum(CASE WHEN {pct} IS NOT NULL AND popn_total IS NOT NULL THEN {pct} * popn_total END)"


def _wavg(pct: str) -> str:
    return (f"CASE WHEN sum(popn_total) > 0 THEN coalesce({_wsum(pct)}, 0) / sum(popn_total) "
            f"ELSE 0 END")


def access_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per country weighted access shares for the snapshot year."""
    return acc.access_kpis(t.water_access(spark, root), t.s_access(spark, root),
                           year=SNAPSHOT_YEAR)


ACCESS_KPIS_SQL = with_clean(f""",
w AS (SELECT country, {_wavg('safely_managed_pct')} AS safe_water_pct,
             {_wavg('limited_pct')} + {_wavg('unimproved_pct')} + {_wavg('surface_water_pct')}
               AS no_basic_water_pct
      FROM clean_water_access WHERE year = {SNAPSHOT_YEAR} AND country IS NOT NULL GROUP BY country),
s AS (SELECT country, {_wavg('safely_managed_pct')} AS safe_sanitation_pct,
             {_wavg('open_def_pct')} AS open_def_pct
      FROM clean_s_access WHERE year = {SNAPSHOT_YEAR} AND country IS NOT NULL GROUP BY country)
SELECT country, safe_water_pct, safe_sanitation_pct, open_def_pct, no_basic_water_pct
FROM w JOIN s USING (country)""")


def access_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weighted safely managed share per country, year and service."""
    return acc.access_trend(t.water_access(spark, root), t.s_access(spark, root))


ACCESS_TREND_SQL = with_clean(f""",
u AS (SELECT 'Water' AS service, country, year, safely_managed_pct, popn_total FROM clean_water_access
      UNION ALL
      SELECT 'Sanitation', country, year, safely_managed_pct, popn_total FROM clean_s_access)
SELECT country, year, service, {_wavg('safely_managed_pct')} AS safely_managed_pct
FROM u WHERE country IS NOT NULL GROUP BY country, year, service""")


def access_priority_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zones ranked for investment by no basic water plus open defecation."""
    return acc.access_priority_zones(t.water_access(spark, root), t.s_access(spark, root),
                                     SNAPSHOT_YEAR)


_PRIORITY_CTE = f""",
pz AS (SELECT w.country, w.zone, w.popn_total,
              w.limited_pct + w.unimproved_pct + w.surface_water_pct AS no_basic_water_pct,
              s.open_def_pct, w.safely_managed_pct AS safe_water_pct,
              s.safely_managed_pct AS safe_sanitation_pct
       FROM (SELECT * FROM clean_water_access WHERE year = {SNAPSHOT_YEAR}) w
       LEFT JOIN (SELECT * FROM clean_s_access WHERE year = {SNAPSHOT_YEAR}) s
         ON w.country = s.country AND w.zone = s.zone)"""

ACCESS_PRIORITY_ZONES_SQL = with_clean(_PRIORITY_CTE + """
SELECT *, no_basic_water_pct + open_def_pct AS priority_score,
       CAST(row_number() OVER (ORDER BY no_basic_water_pct + open_def_pct DESC NULLS LAST,
                                        country ASC NULLS LAST, zone ASC NULLS LAST) AS INTEGER) AS rank
FROM pz""")


def water_sanitation_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per zone gap between safe water and safe sanitation, largest first."""
    pz = acc.access_priority_zones(t.water_access(spark, root), t.s_access(spark, root),
                                   SNAPSHOT_YEAR)
    return acc.water_sanitation_gap(pz)


WATER_SANITATION_GAP_SQL = with_clean(_PRIORITY_CTE + """
SELECT country, zone, safe_water_pct, safe_sanitation_pct,
       safe_water_pct - safe_sanitation_pct AS gap_pp,
       safe_water_pct - safe_sanitation_pct >= 0 AS water_ahead,
       CAST(row_number() OVER (ORDER BY safe_water_pct - safe_sanitation_pct DESC NULLS LAST,
                                        country ASC NULLS LAST, zone ASC NULLS LAST) AS INTEGER) AS rank
FROM pz""")


def service_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's population across the five ladder levels with shares."""
    return acc.service_ladder(t.water_access(spark, root), t.s_access(spark, root), SNAPSHOT_YEAR)


def _ladder_rows(table: str, service: str, fifth_label: str, fifth: str) -> str:
    levels = [("Safely managed", "safely_managed_pct"), ("Basic", "basic_pct"),
              ("Limited", "limited_pct"), ("Unimproved", "unimproved_pct"), (fifth_label, fifth)]
    return "\nUNION ALL\n".join(
        f"SELECT '{service}' AS service, country, zone, '{label}' AS level, "
        f"CAST({col} AS DOUBLE) AS pct FROM {table} WHERE year = {SNAPSHOT_YEAR}"
        for label, col in levels)


SERVICE_LADDER_SQL = with_clean(f""",
l AS ({_ladder_rows('clean_water_access', 'Water', 'Surface water', 'surface_water_pct')}
      UNION ALL
      {_ladder_rows('clean_s_access', 'Sanitation', 'Open defecation', 'open_def_pct')})
SELECT service, country, zone, level, pct,
       CASE WHEN pct IS NOT NULL AND sum(pct) OVER (PARTITION BY service, country, zone) <> 0
            THEN pct / sum(pct) OVER (PARTITION BY service, country, zone) END AS share
FROM l""")


def zone_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Zone labels and the snapshot year's water access for the zone selector."""
    return acc.zone_snapshot(t.water_access(spark, root), SNAPSHOT_YEAR)


ZONE_SNAPSHOT_SQL = with_clean(f"""
SELECT country || ' – ' || zone AS zone_label, country, zone, safely_managed_pct, popn_total
FROM clean_water_access WHERE year = {SNAPSHOT_YEAR}""")
