"""Scorecards of any scope from stored tables against a full scan of the raw tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from hydrolens.operators.any_scope import all_scopes, customer_patterns, scorecards
from hydrolens.operators.executive import scorecard_partials
from hydrolens.plans import executive, tables


def test_widest_range_of_a_country_is_its_scorecard(spark, sf0001):
    found = {r.country: r for r in executive.scorecard_for_any_scope(spark, sf0001).where("first_year = 2020 AND last_year = 2024").collect()}
    whole = executive.executive_scorecard(spark, sf0001).collect()
    assert set(found) == {r.country for r in whole} | {"*"}
    for row in whole:
        for name, value in row.asDict().items():
            assert found[row.country][name] == (value if name == "country" else pytest.approx(value))


def test_customers_are_counted_once_in_every_scope(spark, sf0001):
    billing = tables.billing(spark, sf0001)
    extra = billing.limit(0).unionByName(spark.createDataFrame(
        [("Kenya", 2020, "both"), ("Ghana", 2022, "both"), (None, 2021, "nowhere"), ("Ghana", 2021, None)],
        "country string, year int, customer_id string"), allowMissingColumns=True)
    bills = billing.unionByName(extra)
    seen = defaultdict(set)
    for r in bills.select("country", "year", "customer_id").distinct().collect():
        for country in {r.country, "*"} - {None}:
            seen[country, r.year].add(r.customer_id)
    others = [f(spark, sf0001) for f in (tables.fin_service, tables.water_service, tables.s_service, tables.water_access, tables.s_access)]
    dated = [t if "year" in t.columns else t.selectExpr("*", "year(date) AS year") for t in others]
    partials = scorecard_partials(bills, *dated, keys=["country", "year"])
    found = scorecards(partials, customer_patterns(bills), all_scopes(partials)).collect()
    countries = {r.country for r in found}
    assert len(found) == len(countries) * 15 == len({tuple(r)[:3] for r in found})
    for r in found:
        ids = set().union(*(seen[r.country, year] for year in range(r.first_year, r.last_year + 1))) - {None}
        assert r.customers == len(ids), r
        assert r.revenue_per_customer == pytest.approx(r.revenue / len(ids) if ids else 0)
