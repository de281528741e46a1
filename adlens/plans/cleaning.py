"""Column cleaning jobs: decimal maps, epoch-millisecond times and message templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.maps import clean_decimal_map as _clean
from adlens.functions.maps import substitute_params as _substitute
from adlens.functions.times import format_epoch_millis as _format
from adlens.operators.enrich import enrich_app_names as _enrich
from adlens.sources.dictionaries import app_dictionary
from adlens.sources.tables import read_log, read_table


def clean_decimal_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's JSON of month keys to decimal text as a clean decimal map."""
    sheets = read_table(spark, base_dir, "value_sheets")
    return sheets.select("sheet_id", _clean(F.col("json_data")).alias("values"))


def format_epoch_millis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log's epoch-millisecond callback times as UTC date-time text."""
    log = read_log(spark, base_dir)
    return log.select("sessionid", "callbackdate", _format(F.col("callbackdate")).alias("callback_time"))


def substitute_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message templates filled from their JSON parameters, keys in binary order."""
    sheets = read_table(spark, base_dir, "value_sheets")
    return sheets.select("sheet_id", _substitute(F.col("message"), F.col("params")).alias("text"))


def enrich_app_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log row with its dictionary app name and its blank-filled app name."""
    apps = app_dictionary(read_table(spark, base_dir, "app_lines"), trim=True)
    return _enrich(read_log(spark, base_dir), apps)
