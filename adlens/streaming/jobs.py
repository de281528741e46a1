"""Streaming versions of the region funnel, the hourly funnel and primary-id profiles.

The log arrives as Parquet files in a folder; each trigger reads new files. Aggregation state
lives in the query's checkpoint, so a restart continues where it stopped without counting a
file twice, and the result table is updated after every micro-batch with only the keys that
changed.

State sizes: the region and hour funnels keep one row per region or hour. No watermark is
set on the hour funnel, because late rows must still count in their own hour; its state grows
only with the number of distinct hours. The profile stream remembers every distinct
observation (to ignore repeats across batches) and every (profile, tag) total; on a cluster
this state belongs in the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.operators.funnel import FUNNEL_INPUTS, funnel_measures
from adlens.operators.identity import ID_COLUMN_NAMES, device_ids
from adlens.operators.profiles import entries
from adlens.operators.reports import request_hour
from adlens.operators.tags import Tagger, tag_events
from adlens.schema import LOG_SCHEMA
from adlens.sources.versioned import KeyedChangeLog, KeyedResultTable


def log_stream(spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The typed log as a stream over Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(aggregated: DataFrame, table, checkpoint: str, once: bool) -> StreamingQuery:
    writer = (aggregated.writeStream.outputMode("update").foreachBatch(table.merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def region_funnel_aggregate(log: DataFrame) -> DataFrame:
    keys = ["provincename", "cityname"]
    return log.select(*keys, *FUNNEL_INPUTS).groupBy(*keys).agg(*funnel_measures())


def hourly_funnel_aggregate(log: DataFrame) -> DataFrame:
    return request_hour(log.select("requestdate", *FUNNEL_INPUTS)).groupBy("hour").agg(*funnel_measures())


def primary_profile_aggregate(log: DataFrame, taggers: list[Tagger]) -> DataFrame:
    """Distinct observations across all batches, weighed per first id and entry text.

    Lookups made by the taggers are stream-to-table joins.
    """
    tagged = tag_events(log, taggers, keep=ID_COLUMN_NAMES).select(device_ids().alias("ids"), "tags")
    observations = tagged.where(F.size("ids") > 0).dropDuplicates(["ids", "tags"])
    weighed = observations.select(F.get(F.col("ids"), 0).alias("profile_id"),
                                  F.inline(entries(F.col("ids"), F.col("tags"))))
    return weighed.groupBy("profile_id", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def start(aggregate: Callable[[DataFrame], DataFrame], keys: list[str], spark: SparkSession, source_dir: str,
          output_path: str, checkpoint_path: str, file_pattern: str = "*.parquet",
          max_files_per_trigger: int | None = None, once: bool = True,
          change_log: bool = False) -> tuple[StreamingQuery, KeyedResultTable | KeyedChangeLog]:
    """Start a maintained aggregate over the log files in ``source_dir``.

    ``once`` processes what is there and stops (a scheduled run); otherwise it keeps
    running with a one-minute trigger. ``change_log`` keeps the result as an append-only log
    of changed keys (for large results) instead of one full version per batch.
    """
    table = (KeyedChangeLog if change_log else KeyedResultTable)(spark, output_path, keys)
    stream = log_stream(spark, source_dir, file_pattern, max_files_per_trigger)
    return _run(aggregate(stream), table, checkpoint_path, once), table


def stream_region_funnel(spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str,
                         **options) -> tuple[StreamingQuery, KeyedResultTable]:
    return start(region_funnel_aggregate, ["provincename", "cityname"], spark, source_dir, output_path,
                 checkpoint_path, **options)


def stream_hourly_funnel(spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str,
                         **options) -> tuple[StreamingQuery, KeyedResultTable]:
    return start(hourly_funnel_aggregate, ["hour"], spark, source_dir, output_path, checkpoint_path, **options)


def stream_primary_profiles(spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str,
                            taggers: list[Tagger], **options) -> tuple[StreamingQuery, KeyedChangeLog]:
    """Primary-id profiles kept as a change log: a batch writes only the profiles it changed."""
    options.setdefault("change_log", True)
    return start(lambda log: primary_profile_aggregate(log, taggers), ["profile_id", "tag"], spark, source_dir,
                 output_path, checkpoint_path, **options)
