"""Streaming jobs run to completion over a data set's log, returning the maintained result.

The state and result folders are new folders under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.plans.tags import default_taggers
from adlens.schema import LOG_SCHEMA
from adlens.session import scratch_path
from adlens.streaming import jobs as S

_LOG_FILE = "ad_log.parquet"


def _log_source(spark: SparkSession, base_dir: str) -> tuple[str, str]:
    """Where the stream reads the log: the ``ad_log.parquet`` folder when it is one (as Spark
    writes tables), else the data folder filtered to the single ``ad_log.parquet`` file."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base_dir.rstrip("/") + "/" + _LOG_FILE)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return base_dir.rstrip("/") + "/" + _LOG_FILE, "*.parquet"
    return base_dir, _LOG_FILE


def _finish(query, table, aggregate) -> DataFrame:
    """Wait for the stream; an empty log runs no batch, which gives the empty result."""
    query.awaitTermination()
    result = table.read()
    if result is None:
        return aggregate(table.spark.createDataFrame([], LOG_SCHEMA))
    return result


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return root + "/result", root + "/checkpoint"


def stream_region_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The region funnel maintained by a stream over the log."""
    out, ck = _paths(spark, "stream-region-funnel")
    source, pattern = _log_source(spark, base_dir)
    return _finish(*S.stream_region_funnel(spark, source, out, ck, file_pattern=pattern),
                   S.region_funnel_aggregate)


def stream_hourly_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly funnel maintained by a stream; late rows count in their own hour."""
    out, ck = _paths(spark, "stream-hourly-funnel")
    source, pattern = _log_source(spark, base_dir)
    return _finish(*S.stream_hourly_funnel(spark, source, out, ck, file_pattern=pattern),
                   S.hourly_funnel_aggregate)


def stream_primary_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary-id profiles maintained by a stream; repeated observations count once."""
    out, ck = _paths(spark, "stream-primary-profiles")
    taggers = default_taggers(spark, base_dir)
    source, pattern = _log_source(spark, base_dir)
    return _finish(*S.stream_primary_profiles(spark, source, out, ck, taggers, file_pattern=pattern),
                   lambda log: S.primary_profile_aggregate(log, taggers))
