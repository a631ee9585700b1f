"""The headline scorecard for any countries and years, from two small stored tables.

One holds the sums and maxima behind the indicators for each country and year.
The other counts customers by the countries and years in which they have bills,
so the distinct customers of any scope are a sum over the patterns that touch it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolens.operators.executive import SCORECARD_COLUMNS, combine_partials, scorecard_from_partials

# The scope of all countries together, rows without a country included.
ALL = "*"


def customer_patterns(billing: DataFrame) -> DataFrame:
    """How many customers have bills in exactly the countries and years of ``places``: pattern, places, customers."""
    return (billing.where("customer_id IS NOT NULL").groupBy("customer_id")
            .agg(F.sort_array(F.collect_set(F.struct("country", "year"))).alias("places"))
            .groupBy("places").agg(F.count("*").alias("customers"))
            .select(F.sha2(F.to_json("places"), 256).alias("pattern"), "places", "customers"))


def all_scopes(partials: DataFrame) -> DataFrame:
    """Each country, and all together, with each range of the years that occur: scope, first_year, last_year."""
    years = [row["year"] for row in partials.select("year").where("year IS NOT NULL").distinct().orderBy("year").collect()]
    ranges = [F.struct(F.lit(first).alias("first_year"), F.lit(last).alias("last_year")) for first in years for last in years if first <= last]
    scopes = (partials.where("year IS NOT NULL").select(F.explode(F.array("country", F.lit(ALL))).alias("scope"))
              .where("scope IS NOT NULL").distinct())
    return scopes.select("scope", F.inline(F.array(*ranges))) if ranges else scopes.selectExpr("scope", "0 AS first_year", "0 AS last_year")


def _within(rows: DataFrame, scopes: DataFrame) -> DataFrame:
    """``rows`` with country and year once for each scope that they belong to."""
    keys = F.array(F.col("country"), F.lit(ALL))
    placed = rows.select("*", F.explode(keys).alias("scope")).where("scope IS NOT NULL").drop("country")
    years = scopes.select("scope", "first_year", "last_year", F.explode(F.sequence("first_year", "last_year")).alias("year"))
    return placed.join(F.broadcast(years), ["scope", "year"])


def scorecards(partials: DataFrame, patterns: DataFrame, scopes: DataFrame) -> DataFrame:
    """The indicators, distinct customers and revenue a customer of each of ``scopes``; 0 where a scope has no data."""
    keys = ["scope", "first_year", "last_year"]
    scores = scorecard_from_partials(combine_partials(_within(partials, scopes), keys), keys)
    customers = (_within(patterns.select("pattern", "customers", F.inline("places")), scopes)
                 .select(*keys, "pattern", "customers").distinct().groupBy(*keys).agg(F.sum("customers").alias("customers")))
    found = scopes.join(scores, keys, "left").join(customers, keys, "left").fillna(0, [*SCORECARD_COLUMNS, "customers"])
    per_customer = F.when(F.col("customers") > 0, F.col("revenue") / F.col("customers")).otherwise(F.lit(0.0))
    return found.select(F.col("scope").alias("country"), "first_year", "last_year", *SCORECARD_COLUMNS, "customers",
                        per_customer.alias("revenue_per_customer"))
