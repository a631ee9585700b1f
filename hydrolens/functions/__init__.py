"""Column expressions shared by every job.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from hydrolens.functions.dates import (
    month_start,
    parse_mon_yy,
    parse_year,
    parse_ymd,
)
from hydrolens.functions.numbers import parse_decimal_text
from hydrolens.functions.ratios import (
    clip,
    finite_or_zero,
    ratio_null,
    ratio_zero,
    sum0,
)
from hydrolens.functions.text import title_case, zone_label

__all__ = [
    "clip",
    "finite_or_zero",
    "month_start",
    "parse_decimal_text",
    "parse_mon_yy",
    "parse_year",
    "parse_ymd",
    "ratio_null",
    "ratio_zero",
    "sum0",
    "title_case",
    "zone_label",
]
