"""Numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def parse_decimal_text(c: Column | str) -> Column:
    """Text cell to DOUBLE when it is a plain decimal number, else NULL.

    White space around the number is ignored.  ``NaN``, ``inf``, ``1d``,
    ``n/a``, ``-`` and empty cells are NULL; a plain cast would turn ``NaN``
    into a NaN that sorts above every number and ``1d`` into 1.0.  So are
    numbers beyond the range of a double, which would be infinite.
    """
    col = F.col(c) if isinstance(c, str) else c
    t = F.regexp_replace(col, r"^\s+|\s+$", "")
    number = t.cast("double")
    return F.when(t.rlike(PLAIN_DECIMAL) & (F.abs(number) < float("inf")), number)
