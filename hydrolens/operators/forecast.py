"""Per-series consumption forecast: additive linear trend plus month-of-year effect.

The model ``y = a[calendar month] + b·t`` is fitted by exact least squares
for every series at once, from grouped aggregates only: demeaning ``t`` and
``y`` within each (series, calendar month) gives the common slope ``b``, and
each month's intercept is its mean minus ``b`` times its mean time.  Series
shorter than two years, or missing a calendar month, fall back to a plain
linear trend.  The 80% band is ``yhat ± 1.2816·σ`` with ``σ`` the residual
standard deviation.  Every step is a ``groupBy`` or an equi-join on the
series key, so series are fitted in parallel and never leave Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# z-score of the 90th percentile of the standard normal: an 80% central band.
Z_80 = 1.2816
# A season has an effect for each month of the year.  It takes two of each, else there is no error left to judge it by.
MONTHS = 12


def _t(ds):
    return (F.year(ds) * 12 + F.month(ds) - 1).cast("double")


def fit_trend_season(history: DataFrame, key: list[str], ds: str = "ds",
                     y: str = "y") -> tuple[DataFrame, DataFrame]:
    """Fit every series; returns (per-series stats, per-series-and-month intercepts).

    Stats hold ``_n``, ``_last`` (latest ds), ``_b`` (slope per month),
    ``_seasonal`` and ``_sigma``; intercepts hold ``_m`` (1..12) and ``_a``.
    """
    h = (history.where(F.col(y).isNotNull())
         .select(*key, F.col(ds).alias("_ds"), F.col(y).cast("double").alias("_y"))
         .withColumn("_t", _t(F.col("_ds"))).withColumn("_m", F.month("_ds")))
    series = h.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"), F.countDistinct("_m").alias("_months"),
        F.avg("_t").alias("_tbar"), F.avg("_y").alias("_ybar"), F.max("_ds").alias("_last"))
    series = series.withColumn(
        "_seasonal", (F.col("_n") >= 2 * MONTHS) & (F.col("_months") == MONTHS))
    monthly = h.groupBy(*key, "_m").agg(F.avg("_t").alias("_tm"), F.avg("_y").alias("_ym"))
    j = h.join(series, key).join(monthly, key + ["_m"])
    dt = F.col("_t") - F.when(F.col("_seasonal"), F.col("_tm")).otherwise(F.col("_tbar"))
    dy = F.col("_y") - F.when(F.col("_seasonal"), F.col("_ym")).otherwise(F.col("_ybar"))
    slope = (j.groupBy(*key).agg(F.sum(dt * dy).alias("_sxy"), F.sum(dt * dt).alias("_sxx"))
             .select(*key, F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx"))
                     .otherwise(F.lit(0.0)).alias("_b")))
    series = series.join(slope, key)
    months = series.select(*key, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("_m"))
    inter = (months.join(series, key).join(monthly, key + ["_m"], "left")
             .select(*key, "_m", F.when(F.col("_seasonal"), F.col("_ym") - F.col("_b") * F.col("_tm"))
                     .otherwise(F.col("_ybar") - F.col("_b") * F.col("_tbar")).alias("_a")))
    fitted = (h.join(inter, key + ["_m"]).join(series.select(*key, "_b"), key)
              .withColumn("_r", F.col("_y") - (F.col("_a") + F.col("_b") * F.col("_t"))))
    p = F.when(F.col("_seasonal"), F.lit(13)).otherwise(F.lit(2))
    sse = fitted.groupBy(*key).agg(F.sum(F.col("_r") * F.col("_r")).alias("_sse"))
    series = (series.join(sse, key)
              .withColumn("_sigma", F.sqrt(F.col("_sse") / F.greatest(F.col("_n") - p, F.lit(1))))
              .select(*key, "_n", "_last", "_b", "_seasonal", "_sigma"))
    return series, inter


def predict(series: DataFrame, inter: DataFrame, points: DataFrame, key: list[str],
            ds: str = "ds") -> DataFrame:
    """``yhat`` and its 80% band for the given (key, ds) points."""
    p = (points.withColumn("_t", _t(F.col(ds))).withColumn("_m", F.month(ds))
         .join(inter, key + ["_m"]).join(series.select(*key, "_b", "_sigma"), key))
    yhat = F.col("_a") + F.col("_b") * F.col("_t")
    return p.select(*key, ds, yhat.alias("yhat"),
                    (yhat - F.lit(Z_80) * F.col("_sigma")).alias("yhat_lower"),
                    (yhat + F.lit(Z_80) * F.col("_sigma")).alias("yhat_upper"))


def consumption_forecast(monthly: DataFrame, key: list[str] | tuple[str, ...] = ("country",),
                         periods: int = 12, value: str = "billed_volume_m3") -> DataFrame:
    """Fitted values for every history month plus ``periods`` future month starts."""
    if not 6 <= periods <= 36:
        raise ValueError("periods must be between 6 and 36 months")
    key = list(key)
    hist = monthly.select(*key, F.col("month_start").alias("ds"), F.col(value).alias("y"))
    series, inter = fit_trend_season(hist, key)
    future = series.select(*key, F.explode(F.sequence(
        F.add_months("_last", 1), F.add_months("_last", periods),
        F.expr("interval 1 month"))).alias("ds"))
    points = hist.select(*key, "ds").unionByName(future)
    return predict(series, inter, points, key)


def forecast_fit_errors(monthly: DataFrame, key: list[str] | tuple[str, ...] = ("country",),
                        value: str = "billed_volume_m3") -> DataFrame:
    """In-sample fit per history month: actual, predicted, error, absolute error."""
    key = list(key)
    hist = monthly.select(*key, F.col("month_start").alias("ds"), F.col(value).alias("actual"))
    series, inter = fit_trend_season(hist.withColumnRenamed("actual", "y"), key)
    pred = predict(series, inter, hist.select(*key, "ds"), key)
    return (hist.join(pred, key + ["ds"], "left")
            .select(*key, "ds", "actual", F.col("yhat").alias("predicted"),
                    (F.col("yhat") - F.col("actual")).alias("error"),
                    F.abs(F.col("yhat") - F.col("actual")).alias("abs_error")))


def actual_and_forecast(monthly: DataFrame, forecast: DataFrame,
                        key: list[str] | tuple[str, ...] = ("country",),
                        value: str = "billed_volume_m3") -> DataFrame:
    """History tagged Actual, then forecast rows after each series' last month tagged Forecast."""
    key = list(key)
    actual = monthly.select(*key, F.col("month_start").alias("ds"), F.col(value).alias("y"),
                            F.lit("Actual").alias("type"))
    last = monthly.groupBy(*key).agg(F.max("month_start").alias("_last"))
    fc = (forecast.join(last, key).where(F.col("ds") > F.col("_last"))
          .select(*key, "ds", F.col("yhat").alias("y"), F.lit("Forecast").alias("type")))
    return actual.unionByName(fc)


def backtest(monthly: DataFrame, value: str = "billed_volume_m3", held_out: int = 12) -> DataFrame:
    """Per country, the model fitted without the last calendar months against what they brought."""
    last = F.max("month_start").over(Window.partitionBy("country"))
    months = monthly.select("country", F.col("month_start").alias("ds"), F.col(value).alias("y"),
                            (F.col("month_start") > F.add_months(last, -held_out)).alias("test"))
    train, test = months.where("NOT test"), months.where("test")
    series, monthly_effects = fit_trend_season(train, ["country"])
    predicted = predict(series, monthly_effects, test.select("country", "ds"), ["country"])
    error = F.col("yhat") - F.col("y")
    found = test.join(predicted, ["country", "ds"]).groupBy("country").agg(
        F.count("*").cast("int").alias("test_months"), F.sum("y").alias("actual_m3"),
        F.sum("yhat").alias("predicted_m3"), F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"), F.sum(F.abs(error)).alias("_wrong"))
    return (train.groupBy("country").agg(F.count("*").cast("int").alias("train_months")).join(found, "country")
            .withColumn("abs_error_pct", F.when(F.col("actual_m3") > 0, 100 * F.col("_wrong") / F.col("actual_m3")))
            .drop("_wrong"))
