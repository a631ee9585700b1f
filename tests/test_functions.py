"""Column helpers on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hydrolens.functions import (
    clip,
    finite_or_zero,
    parse_decimal_text,
    parse_mon_yy,
    parse_year,
    parse_ymd,
    ratio_null,
    ratio_zero,
    title_case,
    zone_label,
)


def _one(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_title_case_runs_of_letters(spark):
    got = _one(spark, ["côte d'ivoire", "CÔTE D'IVOIRE", "guinea-BISSAU", "kenya", None, "",
                       "  lake   side ", "1d x"], title_case)
    assert got == ["Côte D'Ivoire", "Côte D'Ivoire", "Guinea-Bissau", "Kenya", None, "",
                   "  Lake   Side ", "1D X"]


def test_parse_ymd_accepts_one_digit_parts_only_in_shape(spark):
    got = _one(spark, ["2023-1-5", "2023-01-05", "2023-02-30", "2023-001-05", "x", None, "2023/1/5"],
               lambda c: parse_ymd(c, "-"))
    assert got == [dt.date(2023, 1, 5), dt.date(2023, 1, 5), None, None, None, None, None]
    assert _one(spark, ["2020/2/1", "2020/02/01", "2020-02-01"],
                lambda c: parse_ymd(c, "/")) == [dt.date(2020, 2, 1), dt.date(2020, 2, 1), None]


def test_parse_mon_yy(spark):
    got = _one(spark, ["Jan/20", "dec/24", "SEP/21", "Sept/22", "Foo/20", "13/21", "", None,
                       "Jan/69", "Jan/68"], parse_mon_yy)
    assert got == [dt.date(2020, 1, 1), dt.date(2024, 12, 1), dt.date(2021, 9, 1), None, None,
                   None, None, None, dt.date(1969, 1, 1), dt.date(2068, 1, 1)]


def test_parse_year(spark):
    assert _one(spark, ["2024", "24", "x", None], parse_year) == [2024, None, None, None]


def test_parse_decimal_text_rejects_junk(spark):
    got = _one(spark, ["756.00", " 12 ", "-3.5", "1e3", "NaN", "inf", "1d", "n/a", "-", "NA", "",
                       None, "households"], parse_decimal_text)
    assert got == [756.0, 12.0, -3.5, 1000.0] + [None] * 9


def test_ratio_policies(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 2.0), (None, 2.0), (1.0, -2.0)], "n double, d double")
    z = [r[0] for r in df.select(ratio_zero("n", "d", 100.0)).collect()]
    n = [r[0] for r in df.select(ratio_null("n", "d", 100.0)).collect()]
    assert z == [0.0, 50.0, 0.0, 0.0]
    assert n == [None, 50.0, None, -50.0]


def test_clip_keeps_null_and_finite_or_zero(spark):
    df = spark.createDataFrame([(None,), (150.0,), (-5.0,), (float("nan"),), (float("inf"),)],
                               "x double")
    assert [r[0] for r in df.select(clip("x", 0.0, 100.0)).collect()][:3] == [None, 100.0, 0.0]
    assert [r[0] for r in df.select(finite_or_zero("x")).collect()] == [0.0, 150.0, -5.0, 0.0, 0.0]


def test_zone_label_null_propagates(spark):
    df = spark.createDataFrame([("Kenya", "North"), (None, "North"), ("Kenya", None)], "c string, z string")
    assert [r[0] for r in df.select(zone_label("c", "z")).collect()] == ["Kenya – North", None, None]
