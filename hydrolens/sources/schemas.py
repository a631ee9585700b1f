"""Declared schemas of the raw exports.

Raw tables are always read with these schemas, so a file with reordered or
extra columns is still bound by column name and a missing column reads as
NULL instead of shifting its neighbours.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, L, I, TS = StringType(), DoubleType(), LongType(), IntegerType(), TimestampNTZType()

# Measure columns of the all-text zone-month service exports, in file order.
WATER_SERVICE_MEASURES = [
    "households", "tests_chlorine", "tests_ecoli", "tests_conducted_chlorine",
    "test_conducted_ecoli", "test_passed_chlorine", "tests_passed_ecoli",
    "w_supplied", "total_consumption", "metered", "ww_capacity",
]
SANITATION_SERVICE_MEASURES = [
    "households", "sewer_connections", "public_toilets", "workforce", "f_workforce",
    "ww_collected", "ww_treated", "ww_reused", "w_supplied", "hh_emptied",
    "fs_treated", "fs_reused",
]
FIN_SERVICE_MEASURES = [
    "sewer_length", "complaints", "resolved", "blocks", "sewer_billed",
    "sewer_revenue", "opex", "san_staff", "w_staff", "propoor_popn",
]
NATIONAL_BUDGET_MEASURES = [
    "budget_allocated", "san_allocation", "wat_allocation", "staff_cost",
    "water_resources", "trained_staff", "complaint_resolution", "registered_wtps",
    "inspected_wtps", "total_service_providers", "licensed_service_providers",
    "asset_health", "staff_training_budget",
]

BILLING = _struct(
    ("country", S), ("zone", S), ("customer_id", S), ("date", S),
    ("consumption_m3", D), ("billed", D), ("paid", D), ("source", S), ("loaded_at", TS),
)
PRODUCTION = _struct(
    ("country", S), ("source", S), ("date_YYMMDD", S), ("production_m3", D),
    ("service_hours", D), ("loaded_at", TS),
)
WATER_SERVICE = _struct(("country", S), ("zone", S), ("date_MMYY", S),
                        *[(m, S) for m in WATER_SERVICE_MEASURES])
S_SERVICE = _struct(("country", S), ("zone", S), ("date_MMYY", S),
                    *[(m, S) for m in SANITATION_SERVICE_MEASURES])
FIN_SERVICE = _struct(("country", S), ("city", S), ("date_MMYY", S),
                      *[(m, D) for m in FIN_SERVICE_MEASURES])
_ACCESS_COMMON = [
    ("country", S), ("zone", S), ("date_YY", S),
    ("safely_managed", D), ("safely_managed_pct", D), ("basic", D), ("basic_pct", D),
    ("limited", D), ("limited_pct", D), ("unimproved", D), ("unimproved_pct", D),
]
WATER_ACCESS = _struct(*_ACCESS_COMMON, ("surface_water", D), ("surface_water_pct", D),
                       ("other_pct", D), ("popn_total", L), ("households", L),
                       ("municipal_coverage", D))
S_ACCESS = _struct(*_ACCESS_COMMON, ("open_def", D), ("open_def_pct", D),
                   ("other_pct", D), ("popn_total", L), ("households", L))
NATIONAL_BUDGET = _struct(("country", S), ("city", S), ("date_YY", S),
                          *[(m, D) for m in NATIONAL_BUDGET_MEASURES])
USER_GRANTS = _struct(("username", S), ("role", S), ("country", S))
DATASET_NOTES = _struct(("dataset", S), ("description", S), ("column_notes", S))
QUESTIONS = _struct(("question_id", L), ("asked_at", TS), ("username", S), ("text", S))
FILTER = _struct(("column", S), ("op", S), ("value", S))
METRIC_REQUESTS = StructType([
    StructField("request_id", L), StructField("question_id", L), StructField("name", S),
    StructField("dataset", S), StructField("column", S), StructField("agg", S),
    StructField("filters", ArrayType(FILTER)), StructField("scope_type", S),
    StructField("year", I), StructField("start_year", I), StructField("end_year", I),
])

RAW_SCHEMAS: dict[str, StructType] = {
    "billing": BILLING,
    "production": PRODUCTION,
    "water_service": WATER_SERVICE,
    "s_service": S_SERVICE,
    "fin_service": FIN_SERVICE,
    "water_access": WATER_ACCESS,
    "s_access": S_ACCESS,
    "national_budget": NATIONAL_BUDGET,
    "user_grants": USER_GRANTS,
    "dataset_notes": DATASET_NOTES,
    "questions": QUESTIONS,
    "metric_requests": METRIC_REQUESTS,
}

# The eight data tables, in the order the catalog lists them.
DATA_TABLES = ["billing", "production", "water_service", "s_service", "fin_service",
               "water_access", "s_access", "national_budget"]
