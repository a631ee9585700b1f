"""Streaming jobs over files that arrive in several drops, with a restart in between."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hydrolens.plans import streams
from hydrolens.sources.schemas import BILLING, PRODUCTION
from hydrolens.streaming import current_bills, totals


def _bill(country, date, billed, paid, m3, loaded):
    return (country, "Zone A", "KE-1", date, m3, billed, paid, "cash", loaded)


def test_billing_totals_resume_without_double_counting(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, sink, ckpt = (os.path.join(work, d) for d in ("in", "sink", "ckpt"))
    ts = dt.datetime
    drop1 = [_bill("kenya", "2023-01-15", 10.0, 5.0, 1.0, ts(2023, 2, 1)),
             _bill("KENYA", "2023-1-20", 20.0, None, 2.0, ts(2023, 2, 2)),
             _bill(None, "2023-01-15", 99.0, 99.0, 9.0, ts(2023, 2, 2)),
             _bill("kenya", "bad", 99.0, 99.0, 9.0, ts(2023, 2, 2))]
    drop2 = [_bill("kenya", "2023-01-31", 30.0, 30.0, 3.0, ts(2024, 1, 10)),   # 12 months late
             _bill("ghana", "2024-01-05", 7.0, 7.0, 0.5, ts(2024, 1, 11)),
             _bill("kenya", "2023-01-15", 10.0, 5.0, 1.0, ts(2023, 2, 1))]     # exact repeat
    spark.createDataFrame(drop1, BILLING).write.parquet(os.path.join(src, "drop1"))
    q = totals.billing_monthly_stream(spark, os.path.join(src, "*"), sink, ckpt)
    q.awaitTermination()
    first = {(r["country"], r["month_start"]): r["rows"]
             for r in totals.current_from_changes(spark, sink, ["country", "month_start"],
                                                  totals.BILLING_MONTHLY_COLUMNS).collect()}
    assert first == {("Kenya", dt.date(2023, 1, 1)): 2}
    # The job stops; a new drop arrives; the same job resumes from its checkpoint.
    spark.createDataFrame(drop2, BILLING).write.parquet(os.path.join(src, "drop2"))
    q = totals.billing_monthly_stream(spark, os.path.join(src, "*"), sink, ckpt)
    q.awaitTermination()
    cur = {(r["country"], r["month_start"]): (r["billed"], r["paid"], r["consumption_m3"], r["rows"])
           for r in totals.current_from_changes(spark, sink, ["country", "month_start"],
                                                totals.BILLING_MONTHLY_COLUMNS).collect()}
    assert cur == {("Kenya", dt.date(2023, 1, 1)): (70.0, 40.0, 7.0, 4),
                   ("Ghana", dt.date(2024, 1, 1)): (7.0, 7.0, 0.5, 1)}


def test_late_bills_and_bills_far_ahead_all_count(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, sink, ckpt = (os.path.join(work, d) for d in ("in", "sink", "ckpt"))
    ts = dt.datetime(2024, 6, 1)
    drops = [["2024-05-01", "2032-01-01"], ["2024-05-02", "2023-01-03"], ["2022-12-31", "2024-05-03"]]
    for at, dates in enumerate(drops):
        rows = [_bill("kenya", date, 1.0, 1.0, 1.0, ts) for date in dates]
        spark.createDataFrame(rows, BILLING).write.parquet(os.path.join(src, f"drop{at}"))
        totals.billing_monthly_stream(spark, os.path.join(src, "*"), sink, ckpt).awaitTermination()
    found = totals.current_from_changes(spark, sink, ["country", "month_start"], totals.BILLING_MONTHLY_COLUMNS)
    assert {(str(r["month_start"]), r["rows"]) for r in found.collect()} == {
        ("2024-05-01", 3), ("2032-01-01", 1), ("2023-01-01", 1), ("2022-12-01", 1)}


def test_monthly_nrw_stream_equals_batch_definition(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    psrc, bsrc, sink, ckpt = (os.path.join(work, d) for d in ("p", "b", "sink", "ckpt"))
    ts = dt.datetime
    prod = [("kenya", "Plant 1", "2023/1/1", 100.0, 20.0, ts(2023, 1, 2)),
            ("Kenya", "Plant 1", "2023/01/02", 100.0, None, ts(2023, 1, 3)),
            ("ghana", "Bore 2", "2023/01/02", 0.0, 0.0, ts(2023, 1, 3))]
    bills = [_bill("kenya", "2023-01-15", 10.0, 5.0, 150.0, ts(2023, 2, 1)),
             _bill("ghana", "2023-01-15", 10.0, 5.0, 1.0, ts(2023, 2, 1))]
    spark.createDataFrame(prod, PRODUCTION).write.parquet(os.path.join(psrc, "d1"))
    spark.createDataFrame(bills, BILLING).write.parquet(os.path.join(bsrc, "d1"))
    q = totals.monthly_nrw_stream(spark, os.path.join(psrc, "*"), os.path.join(bsrc, "*"), sink, ckpt)
    q.awaitTermination()
    rows = totals.monthly_nrw_current(spark, sink).collect()
    assert len(rows) == 1  # Ghana produced 0, so it has no NRW row
    r = rows[0]
    assert (r["country"], r["production_m3"], r["avg_service_hours"], r["billed_volume_m3"]) == \
        ("Kenya", 200.0, 20.0, 150.0)
    assert r["nrw_pct"] == 25.0


def test_current_bill_merge_resumes_and_keeps_newest(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, log, ckpt = (os.path.join(work, d) for d in ("in", "log", "ckpt"))
    ts = dt.datetime
    newer = _bill("kenya", "2023-01-15", 20.0, 20.0, 2.0, ts(2023, 3, 1))
    older = _bill("kenya", "2023-1-15", 10.0, 10.0, 1.0, ts(2023, 2, 1))
    spark.createDataFrame([newer], BILLING).write.parquet(os.path.join(src, "d1"))
    current_bills.merge_stream(spark, os.path.join(src, "*"), log, ckpt).awaitTermination()
    # A late-arriving older version must not replace the newer one.
    spark.createDataFrame([older, newer], BILLING).write.parquet(os.path.join(src, "d2"))
    current_bills.merge_stream(spark, os.path.join(src, "*"), log, ckpt).awaitTermination()
    cur = current_bills.read_bills(spark, log).collect()
    assert len(cur) == 1 and cur[0]["billed"] == 20.0 and cur[0]["country"] == "Kenya"
    batches = current_bills.merge_log(spark, log).select("batch").distinct().count()
    assert batches == 2
    assert current_bills.read_bills(spark, log).where(F.col("loaded_at") < ts(2023, 3, 1)).count() == 0


@pytest.mark.parametrize("files", [1, 2])
@pytest.mark.parametrize("job, expected", [
    (streams.stream_billing_monthly, [{"billed": 20.0, "rows": 2}]),
    (streams.upsert_billing_corrections, [{"billed": 10.0}, {"billed": 10.0}]),
    (streams.stream_monthly_nrw, [{"production_m3": 200.0, "billed_volume_m3": 100.0}]),
    (streams.stream_production_daily, [{"production_m3": 200.0, "rows": 2}]),
])
def test_streams_read_a_table_kept_as_a_file_or_as_a_folder(spark, job, expected, files):
    root = tempfile.mkdtemp(prefix="stream-test-")
    ts = dt.datetime(2023, 2, 1)
    tables = {"billing": ([_bill("kenya", f"2023-01-{day}", 10.0, 5.0, 50.0, ts) for day in (15, 16)], BILLING),
              "production": ([("kenya", "Plant 1", "2023/01/02", 100.0, 20.0, ts)] * 2, PRODUCTION)}
    for name, (rows, schema) in tables.items():
        path = os.path.join(root, f"{name}.parquet")
        written = path if files > 1 else os.path.join(root, "written", name)
        spark.createDataFrame(rows, schema).repartition(files).write.parquet(written)
        if files == 1:
            part, = (f for f in os.listdir(written) if f.startswith("part-"))
            os.link(os.path.join(written, part), path)
    found = job(spark, root).collect()
    assert [{column: row[column] for column in expected[0]} for row in found] == expected
