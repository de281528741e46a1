"""Geo enrichment jobs: points to geocode, replies, and the business-area dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import geo as G
from adlens.operators.funnel import FUNNEL_INPUTS, funnel
from adlens.session import RoundTables, scratch_path
from adlens.sources.sinks import read_lookup_table, upsert_lookup_table, write_run_partition
from adlens.sources.tables import read_log, read_table

# The run time under which fetched replies are stored unless told otherwise.
DEFAULT_RUN_TS = "2026-11-08 00:00:00"


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.distinct_points(read_log(spark, base_dir))


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "geo_responses")


def _areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.current_areas(read_table(spark, base_dir, "area_cache"))


def bounding_box_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log rows whose coordinates lie in the service box."""
    return G.bounding_box_rows(read_log(spark, base_dir))


def distinct_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct in-box coordinate texts: the points to geocode."""
    return _points(spark, base_dir)


def assign_geohash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct in-box point with its 8-character geohash."""
    return G.assign_geohash(_points(spark, base_dir))


def geocode_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct in-box point with its best stored geocoder reply."""
    return G.geocode_points(_points(spark, base_dir), _responses(spark, base_dir))


def extract_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every geocoder reply decoded into ok, address and business areas."""
    return G.extract_areas(_responses(spark, base_dir))


def ungeocoded_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-box points still lacking a successful reply, with their failed reply counts."""
    return G.ungeocoded_points(_points(spark, base_dir), _responses(spark, base_dir))


def build_area_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geohash-to-areas entries built from the log's points and their replies."""
    return G.build_area_dictionary(_points(spark, base_dir), _responses(spark, base_dir))


def merge_area_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earlier area dictionary with new successful entries merged in."""
    new = G.build_area_dictionary(_points(spark, base_dir), _responses(spark, base_dir))
    return G.merge_area_dictionary(_areas(spark, base_dir), new)


def enrich_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log row with its geohash cell and the cell's business areas."""
    log = read_log(spark, base_dir).select("sessionid", "long", "lat")
    return G.attach_areas(log, _areas(spark, base_dir)).select("sessionid", "geohash", "areas")


def area_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent funnel per business area; a row counts once in each distinct area.

    Rows without an area share the NULL row. The explode happens after the lookup and before
    the aggregate, whose partial step keeps a crowded area from becoming one large shuffle.
    """
    log = read_log(spark, base_dir).select("long", "lat", *FUNNEL_INPUTS)
    with_areas = G.attach_areas(log, _areas(spark, base_dir))
    exploded = with_areas.withColumn("area", F.explode_outer(F.array_distinct("areas")))
    return funnel(exploded, ["area"])


def refresh_area_dictionary(spark: SparkSession, base_dir: str, table_path: str,
                            resolver: G.Resolver | None = None) -> int:
    """Upsert the log's newly geocoded cells into the versioned area lookup table.

    Starts from the earlier dictionary when the table has no version yet; only successful
    lookups replace entries. With a ``resolver``, points still lacking a successful reply are
    fetched first, in parallel batches. Returns the new table version.
    """
    keys = ["geohash"]
    if read_lookup_table(spark, table_path, keys) is None:
        upsert_lookup_table(spark, table_path, keys, _areas(spark, base_dir))
    new = G.build_area_dictionary(_points(spark, base_dir), _responses(spark, base_dir), resolver)
    return upsert_lookup_table(spark, table_path, keys, new.where(F.col("ok")).select("geohash", "address", "areas"))


def work_off_backlog(spark: SparkSession, log: DataFrame, responses: DataFrame, ask: G.Geocoder, areas: DataFrame, out_root: str,
                     run_ts: str) -> DataFrame:
    """Ask the geocoder for every point without a successful reply, store the replies, and complete the area table.

    Each point is asked for once, and what comes back is stored under ``out_root/replies`` in this run's
    partition before anything else reads it; a rerun of the same run replaces it. Areas of successful
    replies go into the versioned lookup table ``out_root/areas``, which starts from ``areas``. Returns
    the points that were asked for, with what their replies say.
    """
    tables = RoundTables(spark, "geocode-backlog")
    backlog = tables.write(G.ungeocoded_points(G.distinct_points(log), responses).select("long", "lat"), "points")
    write_run_partition(ask(backlog), f"{out_root}/replies", run_ts)
    fetched = stored_replies(spark, out_root).where(F.col("run_ts") == run_ts).drop("run_ts")
    answered = RoundTables(spark, "geocoded-backlog").write(G.answered_points(backlog, fetched), "points")
    keys, path = ["geohash"], f"{out_root}/areas"
    if read_lookup_table(spark, path, keys) is None:
        upsert_lookup_table(spark, path, keys, areas)
    upsert_lookup_table(spark, path, keys, G.best_areas(answered.where("ok")).select("geohash", "address", "areas"))
    tables.remove_all_except()
    return answered


def stored_replies(spark: SparkSession, out_root: str) -> DataFrame:
    """All replies fetched by ``work_off_backlog``, with the run that asked for them."""
    schema = "lng string, lat string, http_status int, body string, fetched_at timestamp, run_ts string"
    return spark.read.schema(schema).parquet(f"{out_root}/replies")


def geocode_backlog(spark: SparkSession, base_dir: str, out_root: str | None = None, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """In-box points that lacked a successful reply, with the geocoder's answers, which also complete the area table.

    The recorded service answers. Without ``out_root``, replies and areas go to a new folder under the
    shared checkpoint folder.
    """
    ask = G.recorded_geocoder(read_table(spark, base_dir, "geo_service"), run_ts)
    return work_off_backlog(spark, read_log(spark, base_dir), _responses(spark, base_dir), ask, _areas(spark, base_dir),
                            out_root or scratch_path(spark, "geocoding"), run_ts)
