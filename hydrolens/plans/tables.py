"""Cleaned inputs of the end-to-end jobs, read from a folder of raw exports.

Report jobs drop rows whose month or year cannot be read; only the ingest
jobs fail on them, as a load must not silently lose rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrolens.sources import (
    clean_access,
    clean_billing,
    clean_fin_service,
    clean_national_budget,
    clean_production,
    clean_sanitation_service,
    clean_water_service,
    read_raw,
)


def billing(spark: SparkSession, root: str) -> DataFrame:
    return clean_billing(read_raw(spark, root, "billing"))


def production(spark: SparkSession, root: str) -> DataFrame:
    return clean_production(read_raw(spark, root, "production"))


def water_service(spark: SparkSession, root: str) -> DataFrame:
    return clean_water_service(read_raw(spark, root, "water_service"))


def s_service(spark: SparkSession, root: str) -> DataFrame:
    return clean_sanitation_service(read_raw(spark, root, "s_service"))


def fin_service(spark: SparkSession, root: str) -> DataFrame:
    return clean_fin_service(read_raw(spark, root, "fin_service"), strict=False)


def water_access(spark: SparkSession, root: str) -> DataFrame:
    return clean_access(read_raw(spark, root, "water_access"), strict=False)


def s_access(spark: SparkSession, root: str) -> DataFrame:
    return clean_access(read_raw(spark, root, "s_access"), strict=False)


def national_budget(spark: SparkSession, root: str) -> DataFrame:
    return clean_national_budget(read_raw(spark, root, "national_budget"), strict=False)
