"""What customers owe, by age of their unpaid bills.

A customer's credit settles charges from the oldest on.  To age what is left it
is enough to know the charges of each age group, so every customer is one row of
sums, however many bills there are, and bills need no order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Age groups from the oldest on: column and least age in days.
AGES = [("due_over_90", 91), ("due_61_90", 61), ("due_31_60", 31), ("due_0_30", None)]
_MONEY = "decimal(38,6)"


def _positive(amount: Column) -> Column:
    """The amount as exact money if positive, else 0; nulls, NaN and infinite values are 0."""
    return F.when(amount > 0, F.coalesce(amount.try_cast(_MONEY), F.lit(0).cast(_MONEY))).otherwise(F.lit(0).cast(_MONEY))


def customer_arrears(billing: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer: outstanding and its age groups, and credit beyond all charges, in cents.

    ``billing`` has customer_id, date, billed and paid.  Negative payments are
    charges and negative bills credit.  Bills after ``as_of`` do not count.
    """
    charge = _positive(F.col("billed")) + _positive(-F.col("paid"))
    credit = _positive(F.col("paid")) + _positive(-F.col("billed"))
    age = F.datediff(F.lit(as_of), F.col("date"))
    group = F.lit(AGES[-1][0])
    for name, least in reversed(AGES[:-1]):
        group = F.when(age >= least, name).otherwise(group)
    rows = billing.where(F.col("date") <= F.lit(as_of)).select(
        "customer_id", group.alias("age"), charge.alias("charge"), credit.alias("credit"))
    sums = rows.groupBy("customer_id").agg(
        F.sum("credit").cast(_MONEY).alias("credit"),
        *[F.coalesce(F.sum(F.when(F.col("age") == name, F.col("charge"))), F.lit(0)).cast(_MONEY).alias(name) for name, _ in AGES])
    older, due = F.lit(0).cast(_MONEY), {}
    for name, _ in AGES:
        up_to = (older + F.col(name)).cast(_MONEY)
        # Charges up to this group that credit does not cover, less those of older groups.
        due[name] = F.greatest(up_to - F.col("credit"), F.lit(0)) - F.greatest(older - F.col("credit"), F.lit(0))
        older = up_to
    left = sums.select("customer_id", *[F.round(value, 2).alias(name) for name, value in due.items()],
                       F.round(F.greatest(F.col("credit") - older, F.lit(0)), 2).alias("credit_left"))
    names = [name for name, _ in reversed(AGES)]
    return left.select("customer_id", sum((F.col(n) for n in names[1:]), F.col(names[0])).cast("double").alias("outstanding"),
                       *[F.col(n).cast("double").alias(n) for n in [*names, "credit_left"]])
