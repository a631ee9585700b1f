"""Operators on small hand-built tables: boundaries, nulls, laws and brute force."""

from __future__ import annotations

import datetime as dt
import operator
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hydrolens.operators import executive, finance, forecast, metrics, search, stats
from hydrolens.operators import catalog, sketches
from hydrolens.streaming import corrections

def test_exact_median_matches_numpy_per_group(spark):
    rng = random.Random(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 7), ("d", 40)):
        for _ in range(n):
            rows.append((g, float(rng.randint(0, 9))))  # many repeated values
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in stats.exact_median(df, "v", ["g"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    want = pdf.groupby("g")["v"].median().to_dict()
    assert got == pytest.approx(want)
    whole = stats.exact_median(df, "v").collect()[0]["median"]
    assert whole == pytest.approx(float(np.median(pdf["v"])))


def test_exact_median_of_many_values(spark):
    vals = [float(x) for x in range(1001)] + [500.5] * 3
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = stats.exact_median(df, "v").collect()[0]["median"]
    assert got == pytest.approx(float(np.median(vals)))
    wide = spark.range(250_001).selectExpr("cast((id * 7919) % 250001 as double) AS v")
    assert stats.exact_median(wide, "v").collect()[0]["median"] == 125_000.0


def test_median_never_broadcasts_values(spark):
    df = spark.createDataFrame([(float(v),) for v in range(9)], "billed double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = stats.exact_median(df, "billed")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "CartesianProduct" not in plan and "BuildLeft" not in plan


def test_number_search_skips_text_that_is_no_number(spark):
    df = spark.createDataFrame([("5",), ("n/a",), (None,), ("12.5",)], "v string")
    assert [r.v for r in search.numeric_filter(df, "v", ">=", 6).collect()] == ["12.5"]


def test_payment_rate_edges(spark):
    df = spark.createDataFrame([(0.0, 5.0), (0.0, -5.0), (0.0, 0.0), (100.0, 150.0), (100.0, -1.0),
                                (100.0, 90.0)], "billed double, paid double")
    got = [r[0] for r in df.select(finance.payment_rate(F.col("billed"), F.col("paid"))).collect()]
    assert got == [100.0, 0.0, None, 100.0, 0.0, 90.0]


def test_segments_boundaries_and_partition(spark):
    prof = spark.createDataFrame([
        ("p", 100.0, 95.0, 95.0), ("s_low_billed", 1.0, 1.0, 100.0), ("g", 10.0, 8.5, 85.0),
        ("r", 10.0, 7.0, 70.0), ("x", 10.0, 6.99, 69.9), ("n", 0.0, 0.0, None),
        ("edge90", 10.0, 9.0, 90.0)], "customer_id string, billed double, paid double, payment_rate double")
    seg = {r["customer_id"]: r["segment"] for r in finance.customer_segments(prof).collect()}
    # median billed of (100, 1, 10, 10, 10, 0, 10) is 10
    assert seg == {"p": "Premium", "s_low_billed": "Standard", "g": "Good", "r": "At Risk",
                   "x": "Problem", "n": "Standard", "edge90": "Standard"}
    summary = finance.segment_summary(finance.customer_segments(prof)).collect()
    assert sum(r["customers"] for r in summary) == 7


def test_alert_thresholds_are_strict(spark):
    sc = spark.createDataFrame([("At", 85.0, 100.0, 40.0, 98.0, 80.0, 10.0, 5.0),
                                ("Over", 84.9, 99.9, 40.1, 97.9, 79.9, 10.1, 5.1),
                                ("Band", 90.0, 120.0, 25.1, 99.0, 90.0, 1.0, 1.0)],
                               "country string, collection_rate double, cost_recovery double, "
                               "nrw_pct double, quality_pass_rate double, treatment_rate double, "
                               "no_basic_water_pct double, open_def_pct double")
    got = {(r["country"], r["rule"]): r["rank"] for r in executive.priority_alerts(sc).collect()}
    assert [k for k in got if k[0] == "At"] == [("At", 4)]
    over = sorted(r for (c, r) in got if c == "Over")
    assert over == [1, 2, 3, 5, 6, 7, 8]
    # high first (1, 3, 5, 7, 8), then medium (2, 6)
    assert got[("Over", 8)] == 5 and got[("Over", 2)] == 6 and got[("Over", 6)] == 7
    assert [k for k in got if k[0] == "Band"] == [("Band", 4)]


def test_forecast_recovers_trend_plus_season(spark):
    season = [5.0, -3.0, 2.0, 0.0, 1.0, -1.0, 4.0, -4.0, 3.0, -2.0, 0.5, -0.5]
    rows = []
    for country, slope in (("A", 2.0), ("B", -1.0)):
        for i in range(40):
            d = dt.date(2020 + (i // 12), i % 12 + 1, 1)
            rows.append((country, d, 100.0 + slope * i + season[i % 12]))
    monthly = spark.createDataFrame(rows, "country string, month_start date, billed_volume_m3 double")
    fc = forecast.consumption_forecast(monthly, ["country"], periods=12).collect()
    by = {(r["country"], r["ds"]): r for r in fc}
    assert len(fc) == 2 * (40 + 12)
    for country, slope in (("A", 2.0), ("B", -1.0)):
        for i in range(52):
            d = dt.date(2020 + (i // 12), i % 12 + 1, 1)
            want = 100.0 + slope * i + season[i % 12]
            r = by[(country, d)]
            assert r["yhat"] == pytest.approx(want, rel=1e-6)
            assert r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"]
    af = forecast.actual_and_forecast(monthly, forecast.consumption_forecast(monthly, ["country"]))
    counts = {r["country"]: r["count"] for r in af.where("type = 'Forecast'").groupBy("country").count().collect()}
    assert counts == {"A": 12, "B": 12}


def test_customer_sample_exact_size_repeatable(spark):
    prof = spark.createDataFrame([(f"C{i}", float(i)) for i in range(50)], "customer_id string, billed double")
    a = [r["customer_id"] for r in finance.customer_sample(prof, n=10, seed=3).collect()]
    b = [r["customer_id"] for r in finance.customer_sample(prof.repartition(5), n=10, seed=3).collect()]
    assert len(a) == 10 == len(set(a)) and sorted(a) == sorted(b)
    assert finance.customer_sample(prof, n=100, seed=3).count() == 50


def test_sketches_within_bounds(spark):
    rows = []
    for i in range(3000):
        rows.append(("Kenya", f"C{i % 1200}", float(i % 97), dt.date(2024, 1, 1)))
    rows.append((None, "X", 1.0, dt.date(2024, 1, 1)))
    df = spark.createDataFrame(rows, "country string, customer_id string, consumption_m3 double, "
                                     "month_start date")
    r = sketches.approx_distinct_customers(df).collect()
    assert len(r) == 1 and abs(r[0]["customers"] - 1200) <= 0.05 * 1200 and r[0]["rows"] == 3000
    q = sketches.approx_consumption_quantiles(df).collect()[0]
    vals = sorted(float(i % 97) for i in range(3000))
    for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
        rank = vals.index(q[col])
        last = len(vals) - 1 - vals[::-1].index(q[col])
        assert rank - 0.01 * 3000 <= p * 3000 <= last + 0.01 * 3000


def test_keyword_search_literal_and_empty(spark):
    df = spark.createDataFrame([("a.c", None), ("abc", dt.date(2023, 8, 1)), (None, None)],
                               "t string, d date")
    out = {(r["term"], r["dataset"]): r["matches"]
           for r in search.keyword_search({"x": df}, ["a.c", "", "2023-08", "ABC"]).collect()}
    assert out == {("a.c", "x"): 1, ("2023-08", "x"): 1, ("ABC", "x"): 1}


def _brute_force_metrics(reqs: pd.DataFrame, tables: dict[str, pd.DataFrame]) -> dict:
    reqs = reqs.sort_values("request_id").groupby(["question_id", "name"]).tail(1)
    out = {}
    for _, r in reqs.iterrows():
        key = (r["question_id"], r["name"])
        if r["dataset"] not in tables:
            out[key] = (None, "unknown dataset")
            continue
        t = tables[r["dataset"]]
        if r["column"] not in t.columns:
            out[key] = (None, "unknown column")
            continue
        m = pd.Series(True, index=t.index)
        y = t["year"]
        if r["scope_type"] == "year" and pd.notna(r["year"]):
            m &= y == r["year"]
        if r["scope_type"] == "range":
            if pd.notna(r["start_year"]):
                m &= y >= r["start_year"]
            if pd.notna(r["end_year"]):
                m &= y <= r["end_year"]
        for f in r["filters"]:
            c, op, v = f["column"], f["op"], f["value"]
            if c not in t.columns or op not in (">", ">=", "<", "<=", "==", "!="):
                continue
            x = t[c]
            v = float(v) if pd.api.types.is_numeric_dtype(x) else v
            cmp = {">": x > v, ">=": x >= v, "<": x < v, "<=": x <= v, "==": x == v,
                   "!=": x.isna() | (x != v)}[op]
            m &= cmp.fillna(False).astype(bool)
        vals = pd.to_numeric(t.loc[m, r["column"]], errors="coerce").dropna()
        if len(vals) == 0:
            out[key] = (None, "no data")
        elif r["agg"] not in ("sum", "mean", "max", "min"):
            out[key] = (None, "unknown aggregate")
        else:
            out[key] = (float(getattr(vals, r["agg"])()), None)
    return out


def test_metric_requests_match_brute_force(spark):
    t = pd.DataFrame({"country": ["Kenya", "Kenya", "Ghana", None], "year": [2020, 2021, 2021, 2021],
                      "v": [1.0, 2.0, 4.0, None], "zone": ["a", "b", None, "c"]})
    req_rows = [
        (1, 1, "s", "t", "v", "sum", [], "all", None, None, None),
        (2, 1, "k", "t", "v", "mean", [{"column": "country", "op": "==", "value": "Kenya"}], "year", 2021, None, None),
        (3, 2, "z", "t", "v", "max", [{"column": "zone", "op": "!=", "value": "a"}], "range", None, 2021, 2021),
        (4, 2, "u", "nope", "v", "sum", [], None, None, None, None),
        (5, 3, "c", "t", "missing", "sum", [], None, None, None, None),
        (6, 3, "m", "t", "v", "median", [], None, None, None, None),
        (7, 3, "e", "t", "v", "sum", [{"column": "v", "op": ">", "value": "10"}], None, None, None, None),
        (8, 3, "m", "t", "v", "min", [{"column": "bogus", "op": "==", "value": "1"},
                                      {"column": "v", "op": "~", "value": "1"}], "quarter", None, None, None),
    ]
    reqs = pd.DataFrame(req_rows, dtype=object,
                        columns=["request_id", "question_id", "name", "dataset", "column", "agg",
                                 "filters", "scope_type", "year", "start_year", "end_year"])
    from hydrolens.sources.schemas import METRIC_REQUESTS

    sreq = spark.createDataFrame(req_rows, METRIC_REQUESTS)
    stab = spark.createDataFrame([("Kenya", 2020, 1.0, "a"), ("Kenya", 2021, 2.0, "b"),
                                  ("Ghana", 2021, 4.0, None), (None, 2021, None, "c")],
                                 "country string, year int, v double, zone string")
    got = {(r["question_id"], r["name"]): (r["value"], r["error"])
           for r in metrics.evaluate_metric_requests(sreq, {"t": stab}).collect()}
    assert got == _brute_force_metrics(reqs, {"t": t})
    pairs = {r["question_id"]: r["verdict"] for r in metrics.compare_metric_pairs(
        metrics.evaluate_metric_requests(sreq, {"t": stab})).collect()}
    assert pairs[1] == "left" and pairs[2] is None and pairs[3] is None


def test_thousands_of_metric_requests_share_one_scan(spark):
    from hydrolens.sources.schemas import METRIC_REQUESTS

    asked = [(i, i, "m", "t", "v", "sum", [{"column": "v", "op": "<=", "value": str(i)}], "all", None, None, None)
             for i in range(2000)]
    table = spark.createDataFrame([(float(v),) for v in range(1000)] + [(None,), (float("nan"),)], "v double")
    answers = metrics.evaluate_metric_requests(spark.createDataFrame(asked, METRIC_REQUESTS), {"t": table})
    few = metrics.evaluate_metric_requests(spark.createDataFrame(asked[:2], METRIC_REQUESTS), {"t": table})
    assert {r["question_id"]: r["value"] for r in answers.collect()} == {
        i: float(sum(range(min(i, 999) + 1))) for i in range(2000)}
    plans = [df._jdf.queryExecution().optimizedPlan().toString().count("\n") for df in (answers, few)]
    assert plans[0] == plans[1]


def test_steps_of_a_request_are_right_and_few():
    named = {float(v) for v in range(0, 20_000, 2)}
    scale = metrics.Scale(named, numeric=True)
    cells = [None, float("nan"), -1.0, 0.0, 7.0, 8.0, 9.0, 12_000.0, 19_998.0, 1e9]
    steps = scale.steps(pa.array(cells, pa.float64())).to_pylist()
    compare = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le, "==": operator.eq,
               "!=": operator.ne}
    for tests in ([(">", 8.0)], [("<=", 12_000.0)], [("==", 8.0)], [("!=", 8.0)], [("!=", 8.0), ("!=", 0.0)],
                  [(">=", 8.0), ("<", 19_998.0), ("!=", 12_000.0)], [(">", 8.0), ("<", 8.0)], [("==", None)],
                  [("!=", None)], [("!=", None), ("!=", 8.0)]):
        passing = scale.passing(tests)
        found = [sum(step >> 2 * level == at for level, at in passing) for step in steps]
        assert found == [int(all(op == "!=" if cell is None else value is not None and compare[op](cell, value)
                                 for op, value in tests)) for cell in cells]
        assert len(passing) <= 100  # of 20,000 steps


def test_metric_requests_with_mixed_filters_match_brute_force(spark, monkeypatch):
    from hydrolens.sources.schemas import METRIC_REQUESTS

    monkeypatch.setattr(metrics, "BLOCK", 64)
    rng = random.Random(7)
    rows = [(rng.choice(["Kenya", "Ghana", "Mali", None]), rng.choice([2019, 2020, 2021, None]),
             rng.choice([None, rng.randrange(40) / 2]), rng.choice([None, float(rng.randrange(30))])) for _ in range(600)]
    names = ["country", "year", "v", "w"]

    def one_filter():
        column = rng.choice(["country", "v", "w"])
        value = rng.choice(["Ghana", "Kenya", "Lesotho"]) if column == "country" else str(rng.randrange(25))
        return {"column": column, "op": rng.choice(["==", "!=", "<", "<=", ">", ">=", "~"]), "value": value}

    asked = [(i, i, "m", "t", rng.choice(["v", "w"]), rng.choice(["sum", "mean", "max", "min"]),
              [one_filter() for _ in range(rng.randrange(4))], rng.choice(["all", "year", "range", None]),
              rng.choice([2019, 2021, None]), rng.choice([2019, 2020, None]), rng.choice([2020, 2021, None]))
             for i in range(400)]
    table = spark.createDataFrame(rows, "country string, year int, v double, w double")
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, "40")
    try:
        answers = metrics.evaluate_metric_requests(spark.createDataFrame(asked, METRIC_REQUESTS), {"t": table}).collect()
    finally:
        spark.conf.set(batch_rows, before)
    got = {(r["question_id"], r["name"]): (r["value"], r["error"]) for r in answers}
    expected = _brute_force_metrics(
        pd.DataFrame(asked, dtype=object, columns=["request_id", "question_id", "name", "dataset", "column", "agg", "filters",
                                                   "scope_type", "year", "start_year", "end_year"]),
        {"t": pd.DataFrame(rows, columns=names)})
    assert got.keys() == expected.keys()
    for key, (value, error) in expected.items():
        assert got[key][1] == error and got[key][0] == (None if value is None else pytest.approx(value))


def test_current_bills_order_independent(spark):
    ts = dt.datetime
    rows = [("C1", dt.date(2024, 1, 31), "kenya", "z", 1.0, 10.0, 5.0, "a", ts(2024, 2, 1)),
            ("C1", dt.date(2024, 1, 31), "kenya", "z", 2.0, 20.0, 5.0, "b", ts(2024, 3, 1)),
            ("C1", dt.date(2024, 1, 31), "KENYA", "z", 3.0, None, 5.0, "c", ts(2024, 3, 1)),
            ("c1 ", dt.date(2024, 1, 31), "kenya", "z", 4.0, 1.0, 1.0, "d", ts(2024, 1, 1)),
            ("C1", dt.date(2024, 1, 31), "kenya", "z", 1.0, 10.0, 5.0, "a", ts(2024, 2, 1))]
    schema = ("customer_id string, date date, country string, zone string, consumption_m3 double, "
              "billed double, paid double, source string, loaded_at timestamp_ntz")
    df = spark.createDataFrame(rows, schema)
    a = sorted(tuple(r) for r in corrections.current_bills(df).collect())
    b = sorted(tuple(r) for r in corrections.current_bills(
        df.unionByName(spark.createDataFrame(rows[::-1], schema))).collect())
    assert a == b and len(a) == 2
    best = [r for r in a if r[0] == "C1"][0]
    assert best[5] == 20.0 and best[2] == "Kenya"


def test_column_examples_formatting(spark):
    df = spark.createDataFrame([(756.0, 3, "b", dt.datetime(2020, 1, 1, 1, 2, 3)),
                                (0.25, 1, "a", dt.datetime(2020, 1, 1, 1, 2, 3, 500)),
                                (1e7, 1, None, None), (None, 2, "B", None)],
                               "d double, i bigint, s string, t timestamp_ntz")
    got = {}
    for r in catalog.column_examples({"x": df.repartition(3)}, n=2).collect():
        got.setdefault(r["column"], []).append((r["position"], r["value"]))
    assert sorted(got["d"]) == [(1, "0.25"), (2, "756.0")]
    assert sorted(got["i"]) == [(1, "1"), (2, "2")]
    assert sorted(got["s"]) == [(1, "B"), (2, "a")]
    assert sorted(got["t"]) == [(1, "2020-01-01 01:02:03"), (2, "2020-01-01 01:02:03.000500")]
