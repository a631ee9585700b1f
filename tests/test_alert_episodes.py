"""Alert episodes worked out by hand from made-up monthly values."""

from __future__ import annotations

import datetime as dt

from hydrolens.operators.alert_episodes import alert_episodes


def test_runs_of_breaches(spark):
    def rows(country, metric, **values):
        return [(country, dt.date(2023 + int(m[1:]) // 12, int(m[1:]) % 12 + 1, 1), metric, v) for m, v in values.items()]

    # Months 11 and 12 are December and January; month 4 has no value and ends a run.
    indicators = (rows("Kenya", "collection_rate", m1=80.0, m2=70.25, m3=84.9, m5=60.0, m6=85.0)
                  + rows("Ghana", "nrw_pct", m10=26.0, m11=45.0, m12=41.0, m13=40.0))
    found = alert_episodes(spark.createDataFrame(indicators, "country string, month_start date, metric string, value double")).collect()
    got = {(r.country, r.rule, str(r.first_month)[:7]): (str(r.last_month)[:7], r.months, r.is_open, r.worst_value) for r in found}
    assert got == {
        ("Kenya", 1, "2023-02"): ("2023-04", 3, False, 70.25), ("Kenya", 1, "2023-06"): ("2023-06", 1, False, 60.0),
        ("Ghana", 3, "2023-12"): ("2024-01", 2, False, 45.0),
        ("Ghana", 4, "2023-11"): ("2023-11", 1, False, 26.0), ("Ghana", 4, "2024-02"): ("2024-02", 1, True, 40.0)}
    message, = {r.message for r in found if r.months == 3}
    assert message == "Collection rate reached 70.3%, below the limit of 85%"
