"""Funnel report jobs over a data set folder.

Each function takes a session and the folder holding the tables and returns the report.
The ``run_*`` variants also deliver the report to its sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import reports as R
from adlens.operators.funnel import EXCLUSIVE, INDEPENDENT, funnel_totals as _totals
from adlens.sources.dictionaries import app_dictionary
from adlens.sources.sinks import text_report_lines
from adlens.sources.tables import read_log, read_table


def _apps(spark: SparkSession, base_dir: str, trim: bool = True) -> DataFrame:
    return app_dictionary(read_table(spark, base_dir, "app_lines"), trim=trim)


def region_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent funnel per province and city."""
    return R.region_report(read_log(spark, base_dir))


def region_report_exclusive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exclusive funnel per province and city."""
    return R.region_report_exclusive(read_log(spark, base_dir))


def carrier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent funnel per carrier name."""
    return R.carrier_report(read_log(spark, base_dir))


def network_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent funnel per network type name."""
    return R.network_report(read_log(spark, base_dir))


def device_type_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent funnel per device type code, labelled."""
    return R.device_type_report(read_log(spark, base_dir))


def os_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent funnel per client code and device model, with an OS label."""
    return R.os_report(read_log(spark, base_dir))


def channel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent funnel per ad platform provider."""
    return R.channel_report(read_log(spark, base_dir))


def ad_slot_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent funnel per ad slot type code and slot name."""
    return R.ad_slot_report(read_log(spark, base_dir))


def app_id_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent funnel per raw app id."""
    return R.app_id_report(read_log(spark, base_dir))


def app_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent funnel per dictionary app name."""
    return R.app_report(read_log(spark, base_dir), _apps(spark, base_dir))


def app_report_exclusive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exclusive funnel per app name, blank names filled from the dictionary."""
    return R.app_report_exclusive(read_log(spark, base_dir), _apps(spark, base_dir))


def funnel_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent funnel over the whole log: one row."""
    return _totals(read_log(spark, base_dir), INDEPENDENT)


def funnel_exclusive_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exclusive funnel over the whole log: one row."""
    return _totals(read_log(spark, base_dir), EXCLUSIVE)


def daily_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent funnel per request day."""
    return R.daily_funnel(read_log(spark, base_dir))


def hourly_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent funnel per request hour."""
    return R.hourly_funnel(read_log(spark, base_dir))


def region_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent funnel per city, per province and in total."""
    return R.region_rollup(read_log(spark, base_dir))


def top_apps_by_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 dictionary app names with the highest spend."""
    return R.top_apps_by_spend(read_log(spark, base_dir), _apps(spark, base_dir))


def region_report_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exclusive region report as comma-joined text lines, as written to text files."""
    return text_report_lines(R.region_report_exclusive(read_log(spark, base_dir)))
