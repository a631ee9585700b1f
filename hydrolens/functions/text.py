"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A private-use character that never occurs in the exports; it marks where a
# temporary space was inserted so that initcap sees a word boundary.
_MARK = "\ue000"


def title_case(c: Column | str) -> Column:
    """Title-case each run of letters: first letter upper, the rest lower.

    ``initcap`` only starts a word after a space, while country names such as
    ``guinea-BISSAU`` or ``CÔTE D'IVOIRE`` need a capital after any non-letter.
    A marker plus space is inserted after every non-letter that precedes a
    letter, ``initcap`` runs, and the markers are removed again.  Null stays
    null.  Pure JVM expressions, so it stays inside generated code.
    """
    col = F.col(c) if isinstance(c, str) else c
    spaced = F.regexp_replace(F.lower(col), r"(\P{L})(?=\p{L})", "$1" + _MARK + " ")
    return F.regexp_replace(F.initcap(spaced), _MARK + " ", "")


def zone_label(country: Column | str, zone: Column | str) -> Column:
    """``country – zone`` with an en dash; null when either part is null."""
    c = F.col(country) if isinstance(country, str) else country
    z = F.col(zone) if isinstance(zone, str) else zone
    return F.concat(c, F.lit(" – "), z)
