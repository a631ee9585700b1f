"""Date parsing for the four date formats of the exports.

Every parser checks the text shape with a regular expression first, then lets
Spark build the date, so malformed input becomes NULL instead of an error and
odd forms such as ``2023-001-05`` are not silently accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, lower case, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]



def _month_map() -> Column:
    return F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS, start=1)
                          for x in (F.lit(m), F.lit(i))])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ymd(c: Column | str, sep: str = "-") -> Column:
    """Parse ``yyyy<sep>M<sep>d`` with one- or two-digit month and day.

    Returns a DATE, or NULL when the text is null, malformed or not a real
    calendar day (``2023-02-30``).
    """
    col = _col(c)
    s = "\\" + sep if sep in "/.-" else sep
    shape = rf"^[0-9]{{4}}{s}[0-9]{{1,2}}{s}[0-9]{{1,2}}$"
    fmt = f"yyyy{sep}M{sep}d"
    return F.when(col.rlike(shape), F.try_to_date(col, fmt))


def parse_mon_yy(c: Column | str) -> Column:
    """Parse ``Mon/yy`` (any case) into the first day of that month.

    ``yy`` below 69 means 20yy, otherwise 19yy, as two-digit years are read by
    the source tools.  Anything else (``Sept/22``, ``13/21``, blank) is NULL.
    """
    col = _col(c)
    ok = col.rlike(r"^[A-Za-z]{3}/[0-9]{2}$")
    mon = F.try_element_at(_month_map(), F.lower(F.substring(col, 1, 3)))
    yy = F.substring(col, 5, 2).cast("int")
    year = F.when(yy < 69, yy + 2000).otherwise(yy + 1900)
    return F.when(ok & mon.isNotNull(), F.make_date(year, mon, F.lit(1)))


def parse_year(c: Column | str) -> Column:
    """Four-digit year text to INT; NULL otherwise."""
    col = _col(c)
    return F.when(col.rlike(r"^[0-9]{4}$"), col.cast("int"))


def month_start(c: Column | str) -> Column:
    """First day of the month of a DATE column."""
    return F.trunc(_col(c), "month")
