"""Tagging jobs: tag counts per tagger, full per-row tag lists, and the side dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.times import request_time
from adlens.operators import tags as T
from adlens.operators.geo import current_areas
from adlens.sources.dictionaries import app_dictionary, stop_words
from adlens.sources.dictionaries import app_dictionary_conflicts as _conflicts
from adlens.sources.tables import read_log, read_table


def side_inputs(spark: SparkSession, base_dir: str, app_lines: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The untrimmed app dictionary, the stop list and the current area dictionary.

    ``app_lines`` replaces the dictionary lines of ``base_dir``.
    """
    apps = app_dictionary(read_table(spark, base_dir, "app_lines") if app_lines is None else app_lines, trim=False)
    words = stop_words(read_table(spark, base_dir, "stop_words"))
    areas = current_areas(read_table(spark, base_dir, "area_cache"))
    return apps, words, areas


def default_taggers(spark: SparkSession, base_dir: str, app_lines: DataFrame | None = None) -> list[T.Tagger]:
    return T.default_taggers(*side_inputs(spark, base_dir, app_lines))


def _count(spark: SparkSession, base_dir: str, tagger: T.Tagger) -> DataFrame:
    return T.tag_occurrences(read_log(spark, base_dir), [tagger])


def ad_slot_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each ad slot tag occurs."""
    return _count(spark, base_dir, T.ad_slot_tagger())


def app_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each app tag occurs, package-style and blank names repaired."""
    apps, _, _ = side_inputs(spark, base_dir)
    return _count(spark, base_dir, T.app_tagger(apps))


def channel_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each channel tag occurs."""
    return _count(spark, base_dir, T.channel_tagger())


def os_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each operating system tag occurs."""
    return _count(spark, base_dir, T.os_tagger())


def network_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each network tag occurs."""
    return _count(spark, base_dir, T.network_tagger())


def carrier_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each carrier tag occurs."""
    return _count(spark, base_dir, T.carrier_tagger())


def keyword_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each keyword tag occurs, stop words, blanks and long words dropped."""
    _, words, _ = side_inputs(spark, base_dir)
    return _count(spark, base_dir, T.keyword_tagger(words))


def region_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each province and city tag occurs."""
    return _count(spark, base_dir, T.region_tagger())


def area_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each business area tag occurs."""
    _, _, areas = side_inputs(spark, base_dir)
    return _count(spark, base_dir, T.area_tagger(areas))


def tag_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log row with its full ordered tag list from all nine taggers."""
    return T.tag_events(read_log(spark, base_dir), default_taggers(spark, base_dir))


def read_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyword stop list as a set of exact words."""
    return stop_words(read_table(spark, base_dir, "stop_words"))


def build_app_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trimmed app lookup used by reports: app id to app name, later lines winning."""
    return app_dictionary(read_table(spark, base_dir, "app_lines"), trim=True)


def app_dictionary_untrimmed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app lookup used by tagging: app id to app name exactly as written."""
    return app_dictionary(read_table(spark, base_dir, "app_lines"), trim=False)


def app_dictionary_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """App ids listed with different names, with the winning and the overridden names."""
    return _conflicts(read_table(spark, base_dir, "app_lines"), trim=True)


def keyword_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """``day, tag, occurrences``: keyword tag counts per request day (NULL day when unusable)."""
    _, words, _ = side_inputs(spark, base_dir)
    log = read_log(spark, base_dir).withColumn("day", F.to_date(request_time(F.col("requestdate"))))
    tagged = T.tag_events(log, [T.keyword_tagger(words)], keep=("day",))
    return (tagged.select("day", F.explode("tags").alias("tag"))
            .groupBy("day", "tag").agg(F.count(F.lit(1)).alias("occurrences")))
