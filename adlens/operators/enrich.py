"""Attaching dictionary app names to log rows.

Two rules exist. *Replace* always takes the dictionary's name for the row's app id (a miss
gives NULL). *Fill* keeps the row's own name and only fills a blank one from the dictionary.
Both are lookup joins against a dictionary that is unique on ``appid``, so the row count of
the log never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import is_blank
from adlens.operators.joins import lookup_join

DICT_NAME = "dict_name"


def attach_dictionary_name(log: DataFrame, apps: DataFrame, name: str = DICT_NAME) -> DataFrame:
    """Add column ``name`` holding the dictionary name of each row's ``appid`` (NULL on a miss)."""
    lookup = apps.select("appid", F.col("appname").alias(name))
    return lookup_join(log, lookup, ["appid"], "left")


def replace_app_name(log: DataFrame, apps: DataFrame) -> DataFrame:
    """Every row's ``appname`` becomes the dictionary name of its app id, NULL on a miss."""
    return attach_dictionary_name(log.drop("appname"), apps, "appname")


def fill_app_name(log: DataFrame, apps: DataFrame) -> DataFrame:
    """A blank ``appname`` (NULL or whitespace) is filled from the dictionary, NULL on a miss."""
    joined = attach_dictionary_name(log, apps, "__dict_name")
    filled = F.when(is_blank(F.col("appname")), F.col("__dict_name")).otherwise(F.col("appname"))
    return joined.withColumn("appname", filled).drop("__dict_name")


def enrich_app_names(log: DataFrame, apps: DataFrame) -> DataFrame:
    """``sessionid, appid, dict_name, filled_name``: both naming rules side by side, one row per log row."""
    joined = attach_dictionary_name(log.select("sessionid", "appid", "appname"), apps)
    filled = F.when(is_blank(F.col("appname")), F.col(DICT_NAME)).otherwise(F.col("appname"))
    return joined.select("sessionid", "appid", DICT_NAME, filled.alias("filled_name"))
