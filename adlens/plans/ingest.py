"""Ingest jobs over the delivered raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.sources import raw_log as RL
from adlens.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_log")


def ingest_raw_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed 85-column log parsed from the delivered lines."""
    return RL.parse_log(_lines(spark, base_dir))


def ingest_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered lines rejected for having fewer than 85 fields."""
    return RL.quarantine(_lines(spark, base_dir))


def ingest_parse_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per numeric column, how many kept lines held an invalid value that became 0."""
    return RL.parse_report(_lines(spark, base_dir))


def late_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file, lines older than the file's delivery hour."""
    return RL.late_rows_report(_lines(spark, base_dir))
