"""Readers: CSV exports aligned by header name, missing exports, declared schemas."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from hydrolens.sources import clean_billing, read_csv_export, read_raw


def test_csv_exports_align_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    a, b = os.path.join(folder, "billing_a.csv"), os.path.join(folder, "billing_b.csv")
    # Made-up bills; the second file has its columns in another order and lacks `source`.
    with open(a, "w") as f:
        f.write("country,zone,customer_id,date,consumption_m3,billed,paid,source,loaded_at\n")
        f.write("kenya,North,KE-1,2023-1-5,1.5,100.00,NaN,cash,2023-02-01 10:00:00\n")
        f.write("country,zone,customer_id,date,consumption_m3,billed,paid,source,loaded_at\n")
    with open(b, "w") as f:
        f.write("paid,billed,customer_id,country,zone,date,consumption_m3,loaded_at\n")
        f.write("50,200,KE-2,GHANA,South,2023-02-07,2,2023-03-01 00:00:00.5\n")
    raw = read_csv_export(spark, [a, b], "billing")
    rows = sorted(clean_billing(raw).collect(), key=lambda r: r["customer_id"])
    assert [r["customer_id"] for r in rows] == ["KE-1", "KE-2"]  # header repeat has no date
    assert rows[0]["paid"] is None and rows[0]["billed"] == 100.0 and rows[0]["source"] == "cash"
    assert rows[1]["paid"] == 50.0 and rows[1]["billed"] == 200.0 and rows[1]["country"] == "Ghana"
    assert rows[1]["source"] is None
    assert rows[1]["loaded_at"] == dt.datetime(2023, 3, 1, 0, 0, 0, 500000)


def test_missing_export_raises(spark):
    with pytest.raises(FileNotFoundError):
        read_raw(spark, tempfile.mkdtemp(prefix="empty-"), "billing")
    with pytest.raises(FileNotFoundError):
        read_csv_export(spark, [], "billing")
