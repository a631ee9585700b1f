"""Backtest, selectors, zone losses and found records on small rows."""

from __future__ import annotations

import datetime as dt

import pytest

from hydrolens.operators import forecast, operations


def month(at: int) -> dt.date:
    return dt.date(2020 + at // 12, at % 12 + 1, 1)


def test_backtest_of_an_exact_pattern_has_no_error(spark):
    rows = [(c, month(at), 100.0 + k * at + (at % 12) ** 2) for k, c in enumerate("ab") for at in range(50)]
    found = forecast.backtest(spark.createDataFrame(rows, "country string, month_start date, billed_volume_m3 double"))
    for row in found.collect():
        assert (row.train_months, row.test_months) == (38, 12)
        assert row.mean_abs_error == pytest.approx(0, abs=1e-6) and row.predicted_m3 == pytest.approx(row.actual_m3)


def test_selectors_and_zone_losses(spark):
    bills = spark.createDataFrame([("K", "b", month(7), 60.0), ("K", "a", month(6), 10.0), ("K", "a", month(7), 5.0)],
                                  "country string, zone string, month_start date, billed_volume_m3 double")
    assert sorted(map(tuple, operations.selectors(bills).collect())) == [
        ("K", "month", "Aug 2020", 2, True), ("K", "month", "Jul 2020", 1, False),
        ("K", "zone", "a", 1, True), ("K", "zone", "b", 2, True)]
    water = spark.createDataFrame([("K", "b", month(7), 50.0), ("K", "b", month(7), 30.0), ("K", "a", month(7), None)],
                                  "country string, zone string, date date, w_supplied double")
    assert [r[3:] for r in operations.zone_nrw(water, bills).collect()] == [(80.0, 60.0, 20.0, 25.0)]
