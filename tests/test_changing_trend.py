"""Forecasts with a changing trend on made-up series whose course is known."""

from __future__ import annotations

import datetime as dt

import numpy as np

from hydrolens.operators.changing_trend import changing_trend_forecast, fit_series
from hydrolens.operators.forecast import consumption_forecast


def course(rng, n):
    """``n`` months and the next 12 of a season and a trend whose slope changes once."""
    t = np.arange(n + 12)
    change = rng.integers(12, min(int(0.8 * n), n - 12) + 1)
    season = rng.normal(0, 60, 12)
    slopes = rng.uniform(-4, 4, 2)
    return 1000 + slopes[0] * t + (slopes[1] - slopes[0]) * np.maximum(t - change, 0) + season[t % 12]


def test_one_change_is_recovered():
    rng = np.random.default_rng(1)
    for n in (48, 60, 97, 240):
        for _ in range(8):
            y, months = course(rng, n), 24_000 + 5 + np.arange(n + 12)
            found = fit_series(months[:n], y[:n], months)
            assert np.abs(found[:, 1] - y).max() <= 0.02 * np.abs(y.mean())
            assert (found[:, 2] <= found[:, 1]).all() and (found[:, 1] <= found[:, 3]).all()


def test_bands_hold_about_four_fifths_of_the_next_year():
    rng = np.random.default_rng(2)
    for n, noise in ((48, 10), (60, 40), (120, 20)):
        held = []
        for _ in range(120):
            y, months = course(rng, n) + rng.normal(0, noise, n + 12), 24_000 + np.arange(n + 12)
            found = fit_series(months[:n], y[:n], months[n:])
            held.append(((found[:, 2] <= y[n:]) & (y[n:] <= found[:, 3])).mean())
        assert 0.72 <= np.mean(held) <= 0.88, (n, noise, np.mean(held))


def test_series_of_any_length_have_a_forecast(spark):
    rows = [(country, dt.date(2020 + m // 12, m % 12 + 1, 1), 100.0 + m) for country, n in (("A", 1), ("B", 2), ("C", 5), ("D", 60))
            for m in range(n)]
    found = changing_trend_forecast(spark.createDataFrame(rows, "country string, month_start date, billed_volume_m3 double"), 6)
    by_country = {}
    for r in found.collect():
        assert None not in tuple(r) and r.yhat_lower <= r.yhat <= r.yhat_upper
        by_country.setdefault(r.country, {})[r.ds] = r
    assert {c: len(rows) for c, rows in by_country.items()} == {"A": 7, "B": 8, "C": 11, "D": 66}
    assert abs(by_country["D"][dt.date(2025, 6, 1)].yhat - 165) < 0.01


def test_a_season_is_only_fitted_where_an_error_is_left(spark):
    rows = [("A", dt.date(2023 + m // 12, m % 12 + 1, 1), 100.0 + 7 * (m % 5)) for m in range(13)]
    found = consumption_forecast(spark.createDataFrame(rows, "country string, month_start date, billed_volume_m3 double")).collect()
    assert len(found) == 25 and all(r.yhat_upper - r.yhat_lower > 1 for r in found)
