"""Finance report jobs: billing and city finance indicators for every country.

Each job takes a Spark session and the folder holding the raw exports and
returns a DataFrame.  ``*_SQL`` constants state the same result in DuckDB SQL
over the raw tables; the test-suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrolens.operators import arrears
from hydrolens.operators import finance as fin
from hydrolens.plans import tables as t
from hydrolens.sources.clean_sql import with_clean


def billing_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, billed, collection rate, outstanding, customers per country."""
    return fin.billing_kpis(t.billing(spark, root), ["country"])


BILLING_KPIS_SQL = with_clean("""
SELECT country, revenue, billed,
       CASE WHEN billed > 0 THEN 100 * revenue / billed ELSE 0 END AS collection_rate,
       billed - revenue AS outstanding, customers,
       CASE WHEN customers > 0 THEN revenue / customers ELSE 0 END AS revenue_per_customer
FROM (SELECT country, coalesce(sum(paid), 0) AS revenue, coalesce(sum(billed), 0) AS billed,
             count(DISTINCT customer_id) AS customers
      FROM clean_billing WHERE country IS NOT NULL GROUP BY country)""")


def cost_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Sewer revenue as a percentage of operating cost per country."""
    return fin.cost_recovery(t.fin_service(spark, root), ["country"])


COST_RECOVERY_SQL = with_clean("""
SELECT country, sewer_revenue, opex,
       CASE WHEN opex > 0 THEN 100 * sewer_revenue / opex ELSE 0 END AS cost_recovery
FROM (SELECT country, coalesce(sum(sewer_revenue), 0) AS sewer_revenue,
             coalesce(sum(opex), 0) AS opex
      FROM clean_fin_service WHERE country IS NOT NULL GROUP BY country)""")


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Money collected per month over all countries, empty months as 0."""
    return fin.monthly_revenue(t.billing(spark, root))


MONTHLY_REVENUE_SQL = with_clean(""",
m AS (SELECT month_start, coalesce(sum(paid), 0) AS revenue FROM clean_billing GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start),
                 INTERVAL 1 MONTH)) AS DATE) AS month_start FROM m)
SELECT s.month_start, coalesce(m.revenue, 0) AS revenue
FROM spine s LEFT JOIN m USING (month_start)""")


def monthly_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Money collected per observed country and month."""
    return fin.monthly_revenue_by_country(t.billing(spark, root))


MONTHLY_REVENUE_BY_COUNTRY_SQL = with_clean("""
SELECT country, month_start, coalesce(sum(paid), 0) AS revenue
FROM clean_billing WHERE country IS NOT NULL GROUP BY 1, 2""")


def country_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per country revenue, billed, customers and collection rate, ranked."""
    return fin.country_revenue_summary(t.billing(spark, root))


COUNTRY_REVENUE_SUMMARY_SQL = with_clean("""
SELECT country, revenue, billed, customers,
       CASE WHEN billed <> 0 THEN 100 * revenue / billed END AS collection_rate,
       CAST(row_number() OVER (ORDER BY revenue DESC, country) AS INTEGER) AS rank
FROM (SELECT country, coalesce(sum(paid), 0) AS revenue, coalesce(sum(billed), 0) AS billed,
             count(DISTINCT customer_id) AS customers
      FROM clean_billing WHERE country IS NOT NULL GROUP BY country)""")


def collection_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country billed, paid and collection rate against the 85% target."""
    return fin.collection_rate_by_country(t.billing(spark, root))


COLLECTION_RATE_BY_COUNTRY_SQL = with_clean(""",
a AS (SELECT country, coalesce(sum(billed), 0) AS billed, coalesce(sum(paid), 0) AS paid
      FROM clean_billing WHERE country IS NOT NULL GROUP BY country),
r AS (SELECT *, CASE WHEN billed <> 0 THEN 100 * paid / billed END AS collection_rate FROM a)
SELECT country, billed, paid, collection_rate, collection_rate < 85 AS below_target,
       CAST(row_number() OVER (ORDER BY collection_rate ASC NULLS LAST, country) AS INTEGER) AS rank
FROM r""")


def monthly_collection(spark: SparkSession, root: str) -> DataFrame:
    """Per observed month over all countries: billed, paid, rate, unpaid."""
    return fin.monthly_collection(t.billing(spark, root))


MONTHLY_COLLECTION_SQL = with_clean("""
SELECT month_start, billed, paid,
       CASE WHEN billed <> 0 THEN 100 * paid / billed END AS collection_rate,
       billed - paid AS outstanding
FROM (SELECT month_start, coalesce(sum(billed), 0) AS billed, coalesce(sum(paid), 0) AS paid
      FROM clean_billing GROUP BY 1)""")


def monthly_collection_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country and observed month: billed, paid, rate, unpaid."""
    return fin.monthly_collection(t.billing(spark, root), ["country"])


MONTHLY_COLLECTION_BY_COUNTRY_SQL = with_clean("""
SELECT country, month_start, billed, paid,
       CASE WHEN billed <> 0 THEN 100 * paid / billed END AS collection_rate,
       billed - paid AS outstanding
FROM (SELECT country, month_start, coalesce(sum(billed), 0) AS billed,
             coalesce(sum(paid), 0) AS paid
      FROM clean_billing WHERE country IS NOT NULL GROUP BY 1, 2)""")


def latest_collection(spark: SparkSession, root: str) -> DataFrame:
    """The latest month's collection rate and unpaid amount, and the mean rate."""
    return fin.latest_collection(fin.monthly_collection(t.billing(spark, root)))


LATEST_COLLECTION_SQL = with_clean(""",
m AS (SELECT month_start, coalesce(sum(billed), 0) AS billed, coalesce(sum(paid), 0) AS paid
      FROM clean_billing GROUP BY 1),
r AS (SELECT *, CASE WHEN billed <> 0 THEN 100 * paid / billed END AS rate FROM m)
SELECT max(month_start) AS month_start,
       CASE WHEN count(*) = 0 THEN 0 ELSE arg_max(rate, month_start) END AS collection_rate,
       CASE WHEN count(*) = 0 THEN 0 ELSE arg_max(billed - paid, month_start) END AS outstanding,
       avg(rate) AS mean_monthly_rate
FROM r""")


def customer_payment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per customer mean consumption, totals and clipped payment rate."""
    return fin.customer_payment_profile(t.billing(spark, root))


_PROFILE_CTE = """,
prof AS (SELECT customer_id, avg(consumption_m3) AS avg_consumption,
                coalesce(sum(billed), 0) AS billed, coalesce(sum(paid), 0) AS paid
         FROM clean_billing WHERE customer_id IS NOT NULL GROUP BY customer_id),
profile AS (SELECT *, CASE WHEN billed <> 0 THEN least(greatest(100 * paid / billed, 0), 100)
                           WHEN paid > 0 THEN 100.0 WHEN paid < 0 THEN 0.0 END AS payment_rate
            FROM prof)"""

CUSTOMER_PAYMENT_PROFILE_SQL = with_clean(_PROFILE_CTE + """
SELECT customer_id, avg_consumption, billed, paid, payment_rate FROM profile""")


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's segment from payment rate and billed against the median."""
    seg = fin.customer_segments(fin.customer_payment_profile(t.billing(spark, root)))
    return seg.select("customer_id", "billed", "paid", "payment_rate", "median_billed", "segment")


_SEGMENT_CASE = """CASE WHEN payment_rate >= 90 AND billed > median_billed THEN 'Premium'
     WHEN payment_rate >= 85 AND payment_rate < 90 THEN 'Good'
     WHEN payment_rate >= 70 AND payment_rate < 85 THEN 'At Risk'
     WHEN payment_rate < 70 THEN 'Problem' ELSE 'Standard' END"""

CUSTOMER_SEGMENTS_SQL = with_clean(_PROFILE_CTE + f""",
med AS (SELECT median(billed) AS median_billed FROM profile)
SELECT customer_id, billed, paid, payment_rate, median_billed, {_SEGMENT_CASE} AS segment
FROM profile, med""")


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per segment customers, revenue, mean rate and share of revenue."""
    seg = fin.customer_segments(fin.customer_payment_profile(t.billing(spark, root)))
    return fin.segment_summary(seg).select("segment", "customers", "revenue",
                                           "avg_payment_rate", "revenue_share_pct", "rank")


_SEGMENT_RANK = ("CAST(CASE segment WHEN 'Premium' THEN 1 WHEN 'Good' THEN 2 WHEN 'Standard' "
                 "THEN 3 WHEN 'At Risk' THEN 4 ELSE 5 END AS INTEGER)")

SEGMENT_SUMMARY_SQL = with_clean(_PROFILE_CTE + f""",
med AS (SELECT median(billed) AS median_billed FROM profile),
seg AS (SELECT *, {_SEGMENT_CASE} AS segment FROM profile, med),
agg AS (SELECT segment, count(*) AS customers, coalesce(sum(paid), 0) AS revenue,
               avg(payment_rate) AS avg_payment_rate FROM seg GROUP BY segment)
SELECT segment, customers, revenue, avg_payment_rate,
       CASE WHEN sum(revenue) OVER () <> 0 THEN 100 * revenue / sum(revenue) OVER () END
         AS revenue_share_pct,
       {_SEGMENT_RANK} AS rank
FROM agg""")


def segment_summary_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Customer segments computed within each country, summarised per segment."""
    b = t.billing(spark, root).where(F.col("country").isNotNull())
    prof = fin.customer_payment_profile(b, ["country"])
    seg = fin.customer_segments(prof, ["country"])
    return fin.segment_summary(seg, ["country"]).select(
        "country", "segment", "customers", "revenue", "avg_payment_rate", "revenue_share_pct",
        "rank")


SEGMENT_SUMMARY_BY_COUNTRY_SQL = with_clean(f""",
prof AS (SELECT country, customer_id, coalesce(sum(billed), 0) AS billed,
                coalesce(sum(paid), 0) AS paid
         FROM clean_billing WHERE country IS NOT NULL AND customer_id IS NOT NULL
         GROUP BY country, customer_id),
profile AS (SELECT *, CASE WHEN billed <> 0 THEN least(greatest(100 * paid / billed, 0), 100)
                           WHEN paid > 0 THEN 100.0 WHEN paid < 0 THEN 0.0 END AS payment_rate
            FROM prof),
med AS (SELECT country, median(billed) AS median_billed FROM profile GROUP BY country),
seg AS (SELECT p.*, {_SEGMENT_CASE} AS segment FROM profile p JOIN med USING (country)),
agg AS (SELECT country, segment, count(*) AS customers, coalesce(sum(paid), 0) AS revenue,
               avg(payment_rate) AS avg_payment_rate FROM seg GROUP BY country, segment)
SELECT country, segment, customers, revenue, avg_payment_rate,
       CASE WHEN sum(revenue) OVER (PARTITION BY country) <> 0
            THEN 100 * revenue / sum(revenue) OVER (PARTITION BY country) END AS revenue_share_pct,
       {_SEGMENT_RANK} AS rank
FROM agg""")


def customer_sample(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable sample of 2,000 customer payment profiles (seed 0)."""
    prof = fin.customer_payment_profile(t.billing(spark, root))
    return fin.customer_sample(prof, n=2000, seed=0).select(
        "customer_id", "avg_consumption", "billed", "paid", "payment_rate")


def city_revenue_vs_opex(spark: SparkSession, root: str) -> DataFrame:
    """Per city revenue, opex and billing, with the break-even axis bound."""
    return fin.city_revenue_vs_opex(t.fin_service(spark, root))


CITY_REVENUE_VS_OPEX_SQL = with_clean(""",
a AS (SELECT city, country, coalesce(sum(sewer_revenue), 0) AS sewer_revenue,
             coalesce(sum(opex), 0) AS opex, coalesce(sum(sewer_billed), 0) AS sewer_billed
      FROM clean_fin_service WHERE city IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2)
SELECT *, max(greatest(sewer_revenue, opex)) OVER () AS axis_max FROM a""")


def monthly_net_income(spark: SparkSession, root: str) -> DataFrame:
    """Per observed month over all cities: opex, sewer revenue, net income."""
    return fin.monthly_net_income(t.fin_service(spark, root))


MONTHLY_NET_INCOME_SQL = with_clean("""
SELECT date AS month_start, coalesce(sum(opex), 0) AS opex,
       coalesce(sum(sewer_revenue), 0) AS sewer_revenue,
       coalesce(sum(sewer_revenue), 0) - coalesce(sum(opex), 0) AS net_income
FROM clean_fin_service GROUP BY date""")


def top_cities_cost_recovery(spark: SparkSession, root: str) -> DataFrame:
    """The 20 cities with the highest cost recovery."""
    return fin.top_cities_cost_recovery(t.fin_service(spark, root), k=20)


TOP_CITIES_COST_RECOVERY_SQL = with_clean(""",
a AS (SELECT city, country, coalesce(sum(sewer_revenue), 0) AS sewer_revenue,
             coalesce(sum(opex), 0) AS opex
      FROM clean_fin_service WHERE city IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CASE WHEN opex <> 0 THEN 100 * sewer_revenue / opex END AS cost_recovery FROM a),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY cost_recovery DESC NULLS LAST, city, country)
                     AS INTEGER) AS rank FROM r)
SELECT * FROM k WHERE rank <= 20""")


def city_unit_costs(spark: SparkSession, root: str) -> DataFrame:
    """The 15 cities with the lowest cost per unit billed."""
    return fin.city_unit_costs(t.fin_service(spark, root), k=15)


_UNIT_COSTS_CTE = """,
a AS (SELECT city, coalesce(sum(opex), 0) AS opex, coalesce(sum(sewer_billed), 0) AS sb,
             coalesce(sum(sewer_length), 0) AS sl, coalesce(sum(sewer_revenue), 0) AS sr,
             coalesce(sum(san_staff), 0) + coalesce(sum(w_staff), 0) AS staff
      FROM clean_fin_service WHERE city IS NOT NULL GROUP BY city),
r AS (SELECT city, CASE WHEN sb <> 0 THEN opex / sb END AS cost_per_customer,
             CASE WHEN sl <> 0 THEN opex / sl END AS cost_per_km,
             CASE WHEN staff <> 0 THEN sr / staff END AS revenue_per_staff FROM a),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY cost_per_customer ASC NULLS LAST, city)
                     AS INTEGER) AS rank FROM r),
kept AS (SELECT * FROM k WHERE rank <= 15)"""

CITY_UNIT_COSTS_SQL = with_clean(_UNIT_COSTS_CTE + "\nSELECT * FROM kept")


def unit_cost_averages(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted means of the three unit-cost ratios over the 15 kept cities."""
    return fin.unit_cost_averages(fin.city_unit_costs(t.fin_service(spark, root), k=15))


UNIT_COST_AVERAGES_SQL = with_clean(_UNIT_COSTS_CTE + """
SELECT avg(cost_per_customer) AS avg_cost_per_customer, avg(cost_per_km) AS avg_cost_per_km,
       avg(revenue_per_staff) AS avg_revenue_per_staff FROM kept""")


def customer_arrears(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """What each customer owes at the end of 2024, by age of the unpaid bills."""
    return arrears.customer_arrears(t.billing(spark, root), as_of)


CUSTOMER_ARREARS_SQL = with_clean(""",
b AS (SELECT customer_id, date_diff('day', CAST(date AS DATE), DATE '2024-12-31') AS age,
             CAST(greatest(coalesce(billed, 0), 0) + greatest(-coalesce(paid, 0), 0) AS DECIMAL(30, 6)) AS charge,
             CAST(greatest(coalesce(paid, 0), 0) + greatest(-coalesce(billed, 0), 0) AS DECIMAL(30, 6)) AS credit
      FROM clean_billing WHERE date <= DATE '2024-12-31'),
s AS (SELECT customer_id, sum(credit) AS c, sum(CASE WHEN age > 90 THEN charge ELSE 0 END) AS a,
             sum(CASE WHEN age > 60 THEN charge ELSE 0 END) AS a2, sum(CASE WHEN age > 30 THEN charge ELSE 0 END) AS a3,
             sum(charge) AS a4 FROM b GROUP BY 1),
d AS (SELECT customer_id, greatest(a - c, 0) AS d1, greatest(a2 - c, 0) AS d2, greatest(a3 - c, 0) AS d3,
             greatest(a4 - c, 0) AS d4, greatest(c - a4, 0) AS credit_left FROM s)
SELECT customer_id, round(CAST(d4 AS DOUBLE), 2) AS outstanding, round(CAST(d4 - d3 AS DOUBLE), 2) AS due_0_30,
       round(CAST(d3 - d2 AS DOUBLE), 2) AS due_31_60, round(CAST(d2 - d1 AS DOUBLE), 2) AS due_61_90,
       round(CAST(d1 AS DOUBLE), 2) AS due_over_90, round(CAST(credit_left AS DOUBLE), 2) AS credit_left FROM d""")
