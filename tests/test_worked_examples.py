"""Window, year-on-year and ranking operators on small made-up series with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from hydrolens.operators import access, operations as ops

MONTHLY = "country string, month_start date, nrw_pct double, production_m3 double, billed_volume_m3 double"


def month(number):
    """The first day of a month, counted from January 2023 as 0."""
    return dt.date(2023 + number // 12, number % 12 + 1, 1)


def by_month(rows, *names):
    return {r.month_start: tuple(r[n] for n in names) for r in rows.collect()}


def test_rolling_means_need_all_their_rows(spark):
    # March is missing, so the three rows up to April begin in January; a null leaves a mean out.
    rows = [("A", month(0), 10.0, 100.0, 90.0), ("A", month(1), 20.0, 200.0, 160.0), ("A", month(3), 30.0, 600.0, None),
            ("A", month(4), 40.0, 100.0, 50.0), ("B", month(3), 1.0, 1.0, 1.0)]
    found = ops.rolling_averages(spark.createDataFrame(rows, MONTHLY)).where("country = 'A'")
    assert by_month(found, "nrw_3m_avg", "production_3m_avg", "consumption_3m_avg", "consumption_12m_avg") == {
        month(0): (None,) * 4, month(1): (None,) * 4, month(3): (20.0, 300.0, None, None), month(4): (30.0, 300.0, None, None)}


def test_anomalies_are_far_from_the_median_or_impossible(spark):
    # After twelve months of 20 the deviations are 0, 6, 0, 1 and 100: their median is 1, so more than 3 is far.
    shares = [20.0] * 12 + [26.0, 20.0, 21.0, 120.0]
    found = ops.nrw_anomalies(spark.createDataFrame([("A", month(m), s, 1.0, 1.0) for m, s in enumerate(shares)], MONTHLY))
    flags = by_month(found, "roll_median", "abs_dev", "sanity_flag", "stat_flag", "anomaly")
    assert flags[month(10)] == (None, None, False, False, False)
    assert [flags[month(m)] for m in range(11, 16)] == [
        (20.0, 0.0, False, False, False), (20.0, 6.0, False, True, True), (20.0, 0.0, False, False, False),
        (20.0, 1.0, False, False, False), (20.0, 100.0, True, True, True)]


def test_changes_and_latest_card_compare_the_same_month_of_the_year_before(spark):
    rows = [("A", month(0), 50.0, 100.0, 0.0), ("A", month(2), 10.0, 10.0, 10.0), ("A", month(11), 30.0, 130.0, 60.0),
            ("A", month(12), 25.0, 150.0, 70.0), ("B", month(1), 5.0, 5.0, 5.0)]
    monthly = spark.createDataFrame(rows, MONTHLY)
    changes = by_month(ops.yoy_change(monthly).where("country = 'A'"), "nrw_yoy_pct", "production_yoy_pct", "consumption_yoy_pct")
    # A year before is compared by date, not by rows, and a change from 0 has no value.
    assert changes == {month(0): (None,) * 3, month(2): (None,) * 3, month(11): (None,) * 3, month(12): (-50.0, 50.0, None)}
    card = {r.country: r for r in ops.latest_operations_kpis(monthly).collect()}
    assert tuple(card["A"])[1:] == (month(12), 25.0, 150.0, 70.0, pytest.approx(65 / 3), pytest.approx(290 / 3), pytest.approx(140 / 3),
                                    -50.0, 50.0, None, False)
    assert card["B"].month_start == month(1) and card["B"].nrw_3m_avg is None


def test_last_twelve_rows_of_hours_and_losses(spark):
    hours = spark.createDataFrame([("A", month(m), 24.0 if m == 0 else None if m == 5 else 12.0) for m in range(12)]
                                  + [("A", month(13), 1.0)], "country string, month_start date, avg_service_hours double")
    row, = ops.supply_continuity(hours).collect()
    # The first month is the 13th from the end; ten months of 12 hours and the last with 1 are left.
    assert tuple(row) == ("A", month(13), 1.0, pytest.approx(121 / 11))
    series = [("A", month(m), 200.0, 100.0, 1000.0 if m == 0 else 50.0) for m in range(13)] + [("B", month(0), 5.0, 9.0, None)]
    risk = ops.nrw_revenue_at_risk(spark.createDataFrame(
        series, "country string, month_start date, production_m3 double, billed_volume_m3 double, billed_amount double"))
    found = {r.country: tuple(r)[1:] for r in ops.nrw_risk_last_12(risk).collect()}
    assert found == {"A": (12, 600.0, 600.0, 100.0), "B": (1, 0.0, None, None)}


def test_zone_shares_and_latest_collections(spark):
    rows = [("A", "x", month(0), 30.0, 100.0, 50.0), ("A", "y", month(0), 10.0, 100.0, 50.0), ("A", "z", month(0), None, 0.0, 5.0),
            ("A", "x", month(1), 0.0, 10.0, 9.0), ("A", "w", month(1), 0.0, 10.0, 9.0), ("A", "v", month(1), 0.0, None, 1.0),
            ("B", "x", month(0), 7.0, 4.0, 1.0)]
    zones = spark.createDataFrame(
        rows, "country string, zone string, month_start date, billed_volume_m3 double, billed_amount double, paid_amount double")
    shares = {(r.country, r.zone, r.month_start): r.share for r in ops.zone_consumption_mix(zones).collect()}
    assert (shares["A", "x", month(0)], shares["A", "y", month(0)], shares["B", "x", month(0)], shares["A", "x", month(1)]) == (0.75, 0.25, 1, 0)
    latest = ops.latest_zone_collections(ops.zone_collection_rate(zones)).collect()
    # Equal rates are ordered by zone; a zone without bills comes last.
    assert sorted((r.country, r["rank"], r.zone, r.collection_fraction) for r in latest) == [
        ("A", 1, "w", 0.9), ("A", 2, "x", 0.9), ("A", 3, "v", None), ("B", 1, "x", 0.25)]


def test_priority_zones_and_gap(spark):
    water = spark.createDataFrame([("A", "x", 2024, 10, 5.0, 3.0, 2.0, 60.0), ("A", "y", 2024, 10, 5.0, 3.0, 2.0, 40.0),
                                   ("A", "alone", 2024, 10, 50.0, 1.0, 1.0, 9.0), ("A", "x", 2023, 10, 90.0, 1.0, 1.0, 1.0)],
                                  "country string, zone string, year int, popn_total long, limited_pct double, unimproved_pct double, "
                                  "surface_water_pct double, safely_managed_pct double")
    sanitation = spark.createDataFrame([("A", "x", 2024, 4.0, 50.0), ("A", "y", 2024, 4.0, 45.0)],
                                       "country string, zone string, year int, open_def_pct double, safely_managed_pct double")
    priority = access.access_priority_zones(water, sanitation)
    assert [(r.zone, r.priority_score, r["rank"]) for r in priority.orderBy("rank").collect()] == [("x", 14, 1), ("y", 14, 2), ("alone", None, 3)]
    gaps = access.water_sanitation_gap(priority).orderBy("rank").collect()
    assert [(r.zone, r.gap_pp, r.water_ahead) for r in gaps] == [("x", 10, True), ("y", -5, False), ("alone", None, None)]
