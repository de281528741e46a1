"""Reading the stored tables.

A data set is a folder holding one Parquet table per name (``<folder>/<name>.parquet``).
Readers take the folder as an argument; nothing here names a fixed location.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import LOG_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a data set."""
    return spark.read.parquet(table_path(base_dir, name))


def read_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the typed ad log with its fixed 85-column schema.

    The schema is given rather than inferred: a column of another type fails, and one that a file
    lacks is read as NULL.
    """
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(base_dir, "ad_log"))
