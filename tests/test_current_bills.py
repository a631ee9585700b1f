"""The stored table of current bills, on made-up bills."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

from hydrolens.plans import streams
from hydrolens.sources.schemas import BILLING
from hydrolens.streaming.current_bills import merge_batch, read_bills


def files(folder):
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names
            if name.startswith("part-")}


def test_a_batch_rewrites_its_own_months_only(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="bills-test-"), "bills")

    def bills(*rows):
        return spark.createDataFrame([("kenya", "Z", c, d, 1.0, billed, None, "s", dt.datetime(y, 5, 1)) for c, d, billed, y in rows], BILLING)

    first = bills(("a", "2020-01-05", 1.0, 2020), ("a", "2020-1-5", 2.0, 2020), ("b", "2020-02-01", 3.0, 2020), ("c", "bad", 9.0, 2020))
    merge_batch(first, table, 2020)
    before = files(table)
    merge_batch(first, table, 2020)
    assert files(table) == before
    # A newer version, one older than what is stored, and a new month.
    merge_batch(bills(("a", "2020-01-05", 0.5, 2021), ("a", "2020-01-05", 7.0, 2019), ("d", "2021-03-03", 4.0, 2021)), table, 2021)
    assert before.items() <= files(table).items()
    found = {(r.customer_id, str(r.date)): (r.country, r.billed, r.month_batch, r.month_writes) for r in read_bills(spark, table).collect()}
    assert found == {("a", "2020-01-05"): ("Kenya", 0.5, 2021, 2), ("b", "2020-02-01"): ("Kenya", 3.0, 2020, 1),
                     ("d", "2021-03-03"): ("Kenya", 4.0, 2021, 1)}


def test_each_year_of_arrivals_reads_its_own_bills(spark, monkeypatch, capsys):
    root = tempfile.mkdtemp(prefix="bills-test-")
    rows = [("kenya", "Z", "a", "2020-01-05", 1.0, 1.0, None, "s", dt.datetime(year, 5, 1)) for year in (2020, 2021, 2021)]
    spark.createDataFrame(rows, BILLING).coalesce(1).write.parquet(f"{root}/billing.parquet")
    read = {}

    def merge(bills, table, year):
        bills.explain()
        read[year] = bills.count(), f"(year#N = {year})" in re.sub(r"year#\d+", "year#N", capsys.readouterr().out.split("PartitionFilters: ")[1].split("]")[0])

    monkeypatch.setattr(streams.current_bills, "merge_batch", merge)
    monkeypatch.setattr(streams.current_bills, "read_bills", lambda spark, table: None)
    streams.current_bills_table(spark, root)
    assert read == {2020: (1, True), 2021: (2, True)}


def test_years_of_arrivals_are_listed_without_a_scan(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="bills-test-")
    rows = [("kenya", "Z", "a", "2020-01-05", 1.0, 1.0, None, "s", at) for at in (dt.datetime(2021, 5, 1), dt.datetime(2020, 5, 1), None)]
    spark.createDataFrame(rows, BILLING).write.parquet(f"{root}/billing.parquet")
    years = []
    monkeypatch.setattr(streams.current_bills, "merge_batch", lambda bills, table, year: years.append(year))
    monkeypatch.setattr(streams.current_bills, "read_bills", lambda spark, table: None)
    spark.sparkContext.setJobGroup("years", "")
    streams.current_bills_table(spark, root)
    spark.sparkContext.setJobGroup("others", "")
    assert years == [2020, 2021]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("years")) == 1  # the one that writes the folders


def test_the_first_batch_is_read_once(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="bills-test-"), "bills")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def bills(*rows):
        made = [("kenya", "Z", customer, date, 1.0, billed, None, None, None) for customer, date, billed in rows]
        return spark.createDataFrame(made, BILLING).mapInArrow(counted, BILLING)

    # A batch without a readable date stores nothing; after it comes the first that does.
    merge_batch(bills(("a", "bad", 1.0), ("a", None, 1.0)), table, 1)
    assert read_bills(spark, table).count() == 0
    read.value = 0
    merge_batch(bills(("a", "2020-01-05", 1.0), ("a", "2020-01-05", 2.0), (None, "2020-02-05", None), ("b", "", 1.0)), table, 2)
    assert read.value == 4
    merge_batch(bills(("a", "2020-01-05", 3.0), (None, "2020-03-05", 4.0)), table, 3)
    found = {(r.customer_id, str(r.date), r.billed, r.month_batch, r.month_writes) for r in read_bills(spark, table).collect()}
    assert found == {("a", "2020-01-05", 3.0, 3, 2), (None, "2020-02-05", None, 2, 1), (None, "2020-03-05", 4.0, 3, 1)}
