"""Export files as a stream, arrears and the audit of raw tables.  All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from hydrolens.operators.arrears import customer_arrears
from hydrolens.operators.audit import table_problems
from hydrolens.operators.catalog import column_examples
from hydrolens.sources import read_csv_export
from hydrolens.streaming.exports import FILES_SCHEMA, land_files, take_in

BILLS = ("country,zone,customer_id,date,consumption_m3,billed,paid,source\n"
         "kenya,North,KE-1,2024-7-1, 1.5 ,10,-,\"by phone, \"\"late\"\"\nsecond line\"\n"
         "country,zone,customer_id,date,consumption_m3,billed,paid,source\n"
         "GHANA,NA,GH-1,2024/07/31,1e400,NaN,5,n/a\n"
         "kenya,North,KE-2,31.07.2024,1,1,1,cash\n")
REORDERED = "paid,billed,extra,country,customer_id,date\r\n7,8,x,kenya,KE-3,2024-08-02\r\n7,8,x,kenya,KE-3,\r\n"
LOGS = "service_hours,date,country,production_m3,source\n24,2024/07/01,kenya,100.5,Well\n"


def arrivals(spark, files):
    rows = [(i, name, dt.datetime(2024, month, 1), text) for i, name, month, text in files]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_export_files_are_taken_in_once_and_by_name(spark):
    base = tempfile.mkdtemp(prefix="exports-test-")
    landing, state = os.path.join(base, "landing"), os.path.join(base, "tables")
    land_files(arrivals(spark, [(1, "billing_a.csv", 7, BILLS), (2, "tariffs_a.csv", 7, BILLS)]), landing)
    with pytest.raises(FileNotFoundError):
        take_in(spark, landing, state)
    first = [(1, "billing_a.csv", 7, BILLS), (3, "production_a.csv", 7, LOGS)]
    land_files(arrivals(spark, first), landing)
    tables = take_in(spark, landing, state)
    assert (tables["billing"].count(), tables["production"].count(), tables["quarantine"].count()) == (2, 1, 1)
    # The second call finds the same files again, one sent again under another name, and one in another order.
    land_files(arrivals(spark, [*first, (4, "billing_b.csv", 8, BILLS), (5, "billing_c.csv", 8, REORDERED),
                                (6, "billing_d.csv", 8, "")]), landing)
    tables = take_in(spark, landing, state, files_per_batch=1)
    bills = {(r.file_name, r.customer_id): r for r in tables["billing"].collect()}
    assert set(bills) == {("billing_a.csv", "KE-1"), ("billing_a.csv", "GH-1"), ("billing_b.csv", "KE-1"),
                          ("billing_b.csv", "GH-1"), ("billing_c.csv", "KE-3")} and tables["billing"].count() == 5
    phone, junk, swapped = bills["billing_a.csv", "KE-1"], bills["billing_a.csv", "GH-1"], bills["billing_c.csv", "KE-3"]
    assert phone.source == 'by phone, "late"\nsecond line' and (phone.consumption_m3, phone.billed, phone.paid) == (1.5, 10, None)
    assert (junk.country, junk.zone, junk.date, junk.source) == ("Ghana", None, dt.date(2024, 7, 31), "n/a")
    assert (junk.consumption_m3, junk.billed, junk.paid) == (None, None, 5)
    assert (swapped.billed, swapped.paid, swapped.month_start) == (8, 7, dt.date(2024, 8, 1))
    log, = tables["production"].collect()
    assert (log.country, log.source, log.production_m3, log.service_hours, log.zone) == ("Kenya", "Well", 100.5, 24, None)
    aside = sorted((r.file_name, r.raw_date, r.reason) for r in tables["quarantine"].collect() if r.raw_date)
    assert aside == [("billing_a.csv", "31.07.2024", "unparseable date"), ("billing_b.csv", "31.07.2024", "unparseable date")]
    assert [r.reason for r in tables["quarantine"].where("raw_date IS NULL").collect()] == ["missing date"]


def test_a_glob_reads_each_file_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="glob-test-")
    for name, text in (("a", "customer_id,billed,paid\nA,100,1\n"), ("b", "customer_id,paid,billed\nB,1,100\n")):
        with open(os.path.join(folder, f"billing_{name}.csv"), "w") as file:
            file.write(text)
    rows = read_csv_export(spark, [os.path.join(folder, "billing_*.csv")], "billing").collect()
    assert sorted((r.customer_id, r.billed, r.paid) for r in rows) == [("A", 100, 1), ("B", 100, 1)]


def test_arrears_equal_payments_matched_bill_by_bill(spark):
    rng, as_of = random.Random(4), dt.date(2024, 12, 31)
    amounts = [None, 0.0, 10.1, 99.99, 1234.56, -5.55, 0.01, float("nan")]
    rows = [(f"c{rng.randrange(25)}", as_of - dt.timedelta(rng.choice([-1, 0, 30, 31, 60, 61, 90, 91, 400])),
             rng.choice(amounts), rng.choice(amounts)) for _ in range(300)]
    expected = {}
    by_customer = defaultdict(list)
    for customer, date, billed, paid in rows:
        if date <= as_of:
            by_customer[customer].append((date, *(Decimal(str(x)) if x is not None and x == x else Decimal(0) for x in (billed, paid))))
    for customer, bills in by_customer.items():
        credit = sum(max(paid, 0) + max(-billed, 0) for _, billed, paid in bills)
        due = [Decimal(0)] * 4
        for date, billed, paid in sorted(bills):
            charge = max(billed, 0) + max(-paid, 0)
            settled = min(charge, credit)
            credit -= settled
            days = (as_of - date).days
            due[0 if days <= 30 else 1 if days <= 60 else 2 if days <= 90 else 3] += charge - settled
        expected[customer] = tuple(map(float, (sum(due), *due, credit)))
    found = customer_arrears(spark.createDataFrame(rows, "customer_id string, date date, billed double, paid double"), as_of)
    assert {r.customer_id: tuple(r)[1:] for r in found.collect()} == expected


def test_audit_counts_each_problem_once(spark):
    rows = [("date_MMYY", "w_supplied", None), ("date_MMYY", "w_supplied", None), ("Jan/24", "1", 1.0), ("Jan/24", "1", 1.0),
            ("Jan/24", "1", 1.0), (" ", "n/a", float("nan")), ("13/24", "\t", None), (None, "1", None), (None, None, 1.0)]
    found = table_problems("water_service", spark.createDataFrame(rows, "date_MMYY string, w_supplied string, level double"))
    assert {(r.column, r.problem): (r.rows, round(r.share_pct, 3)) for r in found.collect()} == {
        ("date_MMYY", "repeated header"): (2, 22.222), ("date_MMYY", "missing"): (3, 33.333), ("date_MMYY", "unreadable"): (1, 11.111),
        ("w_supplied", "missing"): (2, 22.222), ("w_supplied", "unreadable"): (1, 11.111), ("level", "missing"): (2, 22.222),
        ("level", "unreadable"): (1, 11.111), ("*", "repeated row"): (2, 22.222)}


def test_examples_keep_all_digits(spark):
    rows = spark.createDataFrame([(9007199254740993, 1e-13), (None, 1e30), (5, 0.25), (5, 756.0)], "n long, x double")
    found = {(r.column, r.position): r.value for r in column_examples({"t": rows}).collect()}
    assert found == {("n", 1): "5", ("n", 2): "9007199254740993", ("x", 1): "0.0000000000001", ("x", 2): "0.25",
                     ("x", 3): "756.0", ("x", 4): "1" + "0" * 30 + ".0"}
