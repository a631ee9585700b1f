"""Cleaning of the raw exports into typed tables.

One function per table, one cleaning path per table.  Every function is a
pure projection/filter over the raw DataFrame, so Catalyst pushes column
pruning into the Parquet scan and fuses the whole thing into one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolens.functions import (
    month_start,
    parse_decimal_text,
    parse_mon_yy,
    parse_year,
    parse_ymd,
    title_case,
)
from hydrolens.sources.schemas import (
    FIN_SERVICE_MEASURES,
    NATIONAL_BUDGET_MEASURES,
    SANITATION_SERVICE_MEASURES,
    WATER_SERVICE_MEASURES,
)

BILLING_COLUMNS = ["country", "zone", "customer_id", "date", "consumption_m3",
                   "billed", "paid", "source", "loaded_at"]
CALENDAR_COLUMNS = ["year", "month", "month_start"]
PRODUCTION_COLUMNS = ["country", "source", "date", "production_m3", "service_hours",
                      "loaded_at"]
WATER_SERVICE_COLUMNS = ["country", "zone", "date", *WATER_SERVICE_MEASURES]
SANITATION_SERVICE_COLUMNS = ["country", "zone", "date", *SANITATION_SERVICE_MEASURES]
FIN_SERVICE_COLUMNS = ["country", "city", "date", *FIN_SERVICE_MEASURES]
NATIONAL_BUDGET_COLUMNS = ["country", "city", "year", *NATIONAL_BUDGET_MEASURES]
ACCESS_LONG_COLUMNS = ["service", "country", "zone", "year", "safely_managed_pct",
                       "basic_pct", "limited_pct", "unimproved_pct", "fifth_level_pct",
                       "other_pct", "popn_total", "households"]


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``year``, ``month`` and ``month_start`` derived from a DATE column."""
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d), "month": F.month(d),
                           "month_start": month_start(d)})


def _date_reason(raw: Column, parsed: Column) -> Column:
    return (F.when(raw.isNull(), F.lit("missing date"))
            .when(parsed.isNull(), F.lit("unparseable date")))


# -- billing -----------------------------------------------------------------

def billing_with_status(raw: DataFrame) -> DataFrame:
    """Raw billing plus the parsed ``date`` and a quarantine ``reason``."""
    parsed = parse_ymd(F.col("date"), "-")
    return (raw.withColumn("raw_date", F.col("date"))
            .withColumn("date", parsed)
            .withColumn("country", title_case("country"))
            .withColumn("reason", _date_reason(F.col("raw_date"), F.col("date"))))


def clean_billing(raw: DataFrame, calendar: bool = True) -> DataFrame:
    """Typed billing rows with a readable bill date; repeats and re-issues kept."""
    df = (raw.withColumn("date", parse_ymd(F.col("date"), "-"))
          .where(F.col("date").isNotNull())
          .withColumn("country", title_case("country"))
          .select(*BILLING_COLUMNS))
    return with_calendar(df) if calendar else df


def quarantine_billing(raw: DataFrame) -> DataFrame:
    """Billing rows set aside because their bill date is missing or unreadable."""
    return (billing_with_status(raw).where(F.col("reason").isNotNull())
            .select(*[c for c in BILLING_COLUMNS if c != "date"], "raw_date", "reason"))


# -- production --------------------------------------------------------------

def production_with_status(raw: DataFrame) -> DataFrame:
    parsed = parse_ymd(F.col("date_YYMMDD"), "/")
    return (raw.withColumn("date", parsed)
            .withColumn("country", title_case("country"))
            .withColumn("reason", _date_reason(F.col("date_YYMMDD"), F.col("date"))))


def clean_production(raw: DataFrame, calendar: bool = True) -> DataFrame:
    """Typed daily production rows with a readable day; repeats kept."""
    df = (raw.withColumn("date", parse_ymd(F.col("date_YYMMDD"), "/"))
          .where(F.col("date").isNotNull())
          .withColumn("country", title_case("country"))
          .select(*PRODUCTION_COLUMNS))
    return with_calendar(df) if calendar else df


def quarantine_production(raw: DataFrame) -> DataFrame:
    return (production_with_status(raw).where(F.col("reason").isNotNull())
            .select("country", "source", "date_YYMMDD", "production_m3", "service_hours",
                    "loaded_at", "reason"))


# -- zone-month service exports (all text) ----------------------------------

def _service_text(raw: DataFrame, measures: list[str]) -> DataFrame:
    is_header = F.col("date_MMYY").eqNullSafe(F.lit("date_MMYY"))
    return (raw.where(~is_header)
            .withColumn("date", parse_mon_yy(F.col("date_MMYY")))
            .where(F.col("date").isNotNull())
            .select(title_case("country").alias("country"), "zone", "date",
                    *[parse_decimal_text(m).alias(m) for m in measures]))


def clean_water_service(raw: DataFrame) -> DataFrame:
    """Typed water service: header rows and bad months dropped, junk cells NULL."""
    return _service_text(raw, WATER_SERVICE_MEASURES)


def clean_sanitation_service(raw: DataFrame) -> DataFrame:
    """Typed sanitation service: header rows and bad months dropped, junk cells NULL."""
    return _service_text(raw, SANITATION_SERVICE_MEASURES)


def service_month_counts(raw: DataFrame) -> DataFrame:
    """How many rows a service export loses, by reason (one small aggregate)."""
    is_header = F.col("date_MMYY").eqNullSafe(F.lit("date_MMYY"))
    reason = (F.when(is_header, "repeated header")
              .when(parse_mon_yy(F.col("date_MMYY")).isNull(), "unparseable month")
              .otherwise("kept"))
    return raw.groupBy(reason.alias("outcome")).count()


# -- city finance -----------------------------------------------------------

def _required(parsed: Column, raw: Column, what: str) -> Column:
    """``parsed``, or fail the job when a row cannot be parsed."""
    msg = F.concat(F.lit(f"unparseable {what}: "), F.coalesce(raw, F.lit("NULL")))
    return F.when(parsed.isNotNull(), parsed).otherwise(F.raise_error(msg))


def clean_fin_service(raw: DataFrame, strict: bool = True) -> DataFrame:
    """City-month finance with a parsed month; an unreadable month fails the job.

    With ``strict=False`` such rows are dropped instead (search and metric views).
    """
    parsed = parse_mon_yy(F.col("date_MMYY"))
    if strict:
        df = raw.withColumn("date", _required(parsed, F.col("date_MMYY"), "month"))
    else:
        df = raw.withColumn("date", parsed).where(F.col("date").isNotNull())
    return df.withColumn("country", title_case("country")).select(*FIN_SERVICE_COLUMNS)


# -- yearly tables ------------------------------------------------------------

def _year(raw: DataFrame, strict: bool) -> DataFrame:
    parsed = parse_year(F.col("date_YY"))
    if strict:
        return raw.withColumn("year", _required(parsed, F.col("date_YY"), "year"))
    return raw.withColumn("year", parsed).where(F.col("year").isNotNull())


def clean_national_budget(raw: DataFrame, strict: bool = True) -> DataFrame:
    """National budget with an integer year; an unreadable year fails the job."""
    return (_year(raw, strict).withColumn("country", title_case("country"))
            .select(*NATIONAL_BUDGET_COLUMNS))


def clean_access(raw: DataFrame, strict: bool = True) -> DataFrame:
    """One wide access table (water or sanitation) with ``year`` and clean country.

    Every source column except ``date_YY`` is kept, so level populations and
    percentages pass through unchanged.
    """
    cols = ["country", "zone", "year"] + [c for c in raw.columns
                                          if c not in ("country", "zone", "date_YY")]
    return _year(raw, strict).withColumn("country", title_case("country")).select(*cols)


def access_long(water: DataFrame, sanitation: DataFrame) -> DataFrame:
    """Water and sanitation access in one long table with a ``service`` column.

    ``fifth_level_pct`` is surface water for water and open defecation for
    sanitation.  Inputs are the outputs of :func:`clean_access`.
    """
    def shape(df: DataFrame, service: str, fifth: str) -> DataFrame:
        return df.select(F.lit(service).alias("service"), "country", "zone", "year",
                         "safely_managed_pct", "basic_pct", "limited_pct", "unimproved_pct",
                         F.col(fifth).alias("fifth_level_pct"), "other_pct", "popn_total",
                         "households")

    return shape(water, "Water", "surface_water_pct").unionByName(
        shape(sanitation, "Sanitation", "open_def_pct"))


# -- searchable views ---------------------------------------------------------

def searchable_view(name: str, raw: DataFrame) -> DataFrame:
    """A data table cleaned on its own for search and ad-hoc metrics.

    Repeated headers and unparseable dates are dropped, the raw date column is
    replaced by a parsed ``date`` (``year`` for yearly tables), text numbers are
    typed and country is title-cased; other columns keep their names.
    """
    if name == "billing":
        return clean_billing(raw, calendar=False)
    if name == "production":
        return clean_production(raw, calendar=False)
    if name == "water_service":
        return clean_water_service(raw)
    if name == "s_service":
        return clean_sanitation_service(raw)
    if name == "fin_service":
        return clean_fin_service(raw, strict=False)
    if name in ("water_access", "s_access"):
        return clean_access(raw, strict=False)
    if name == "national_budget":
        return clean_national_budget(raw, strict=False)
    raise ValueError(f"not a data table: {name}")
