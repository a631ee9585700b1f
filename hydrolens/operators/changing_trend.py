"""Forecasts whose trend can change direction during the history.

Each series is a yearly season plus a trend of straight pieces.  Every month of
the first four fifths is a possible change; changes are added one by one, the
one that explains most first, for as long as the fit gains more than a change
costs.  Series are fitted in parallel, each from its few monthly totals.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# No change is looked for in the last fifth of the history, nor in its first and last months.
CHANGING_SHARE = 0.8
MARGIN = 3
MOST_CHANGES = 8
SEASON_FROM = 24
Z_80 = 1.2816


def t_quantile(freedom: int) -> float:
    """The 90th percentile of Student's t, from that of the normal distribution."""
    z, f = Z_80, max(freedom, 1)
    return z + (z ** 3 + z) / (4 * f) + (5 * z ** 5 + 16 * z ** 3 + 3 * z) / (96 * f ** 2)


def _terms(t: np.ndarray, changes: list[float], seasonal: bool) -> np.ndarray:
    """Level, slope, change of slope at each change, and months of the year around a mean of zero."""
    columns = [np.ones(len(t)), t, *(np.maximum(t - c, 0) for c in changes)]
    if seasonal:
        month = np.round(t * 12).astype(int) % 12
        columns += [(month == m).astype(float) - (month == 11) for m in range(11)]
    return np.column_stack(columns)


def fit_series(months: np.ndarray, values: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Rows (trend, yhat, lower, upper) for the months ``ahead``; months are counted from year 0."""
    start = months.min() // 12 * 12
    t, n = (months - start) / 12, len(months)
    seasonal = n >= SEASON_FROM and len(set(months % 12)) == 12
    scale = np.abs(values).max() or 1.0
    y = values / scale

    def residual(changes: list[float]) -> float:
        terms = _terms(t, changes, seasonal)
        return float(((y - terms @ np.linalg.lstsq(terms, y, rcond=None)[0]) ** 2).sum())

    ordered = np.sort(t)
    candidates = list(ordered[MARGIN:max(MARGIN, min(int(CHANGING_SHARE * n), n - MARGIN))])
    changes: list[float] = []
    least = residual(changes) if n > 2 else 0.0
    # A change has a place and a slope, so it costs two numbers.
    while len(changes) < MOST_CHANGES and candidates and least > 1e-18 * n and n > _terms(t, changes, seasonal).shape[1] + 3:
        found, best = min((residual([*changes, c]), c) for c in candidates)
        if n * np.log(max(found, 1e-300) / least) + 3 * np.log(n) > 0:
            break
        changes.append(best)
        candidates.remove(best)
        least = found
    terms = _terms(t, changes, seasonal)[:, :max(1, n)] if n > 1 else np.ones((1, 1))
    width = terms.shape[1]
    inverse = np.linalg.pinv(terms.T @ terms)
    weights = inverse @ terms.T @ y
    freedom = n - width - len(changes)
    error = np.sqrt(((y - terms @ weights) ** 2).sum() / max(freedom, 1)) if freedom > 0 else y.std()
    at = _terms((ahead - start) / 12, changes, seasonal)[:, :width]
    straight = 2 + len(changes)
    trend, fitted = at[:, :straight] @ weights[:straight], at @ weights
    reach = t_quantile(freedom) * error * np.sqrt(1 + np.einsum("ij,jk,ik->i", at, inverse, at).clip(0))
    return scale * np.column_stack([trend, fitted, fitted - reach, fitted + reach])


def changing_trend_forecast(monthly: DataFrame, periods: int = 12, value: str = "billed_volume_m3") -> DataFrame:
    """Each history month and the next ``periods`` months of every country: trend, yhat and its 80% band.

    ``monthly`` has country and month_start.  Series of under two years, or
    without some month of the year, have no season.
    """
    if not 6 <= periods <= 36:
        raise ValueError("periods must be between 6 and 36 months")

    def forecast(series: pd.DataFrame) -> pd.DataFrame:
        months = series["month"].to_numpy()
        ahead = np.append(np.sort(months), months.max() + np.arange(1, periods + 1))
        found = fit_series(months, series["y"].to_numpy(), ahead)
        return pd.DataFrame({"country": series["country"].iloc[0], "month": ahead, "trend": found[:, 0], "yhat": found[:, 1],
                             "yhat_lower": found[:, 2], "yhat_upper": found[:, 3]})

    number = (F.year("month_start") * 12 + F.month("month_start") - 1).cast("long")
    series = monthly.where(F.col(value).isNotNull()).select("country", number.alias("month"), F.col(value).cast("double").alias("y"))
    out = series.groupBy("country").applyInPandas(
        forecast, "country string, month long, trend double, yhat double, yhat_lower double, yhat_upper double")
    ds = F.make_date((F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return out.select("country", ds.alias("ds"), "trend", "yhat", "yhat_lower", "yhat_upper")
