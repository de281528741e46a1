"""Geo enrichment: points to geocode, reply decoding and the geohash area dictionary.

The log carries coordinates as text. Points are compared as text (``31.5`` and ``31.50``
are different points), parsed strictly, and placed in 8-character geohash cells. A
geocoder reply is decoded into an address and business areas; the area dictionary maps a
cell to its areas and is joined back to the log by cell.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import geohash_of_steps, geohash_steps
from adlens.functions.maps import strict_json
from adlens.functions.numbers import parse_decimal_text
from adlens.functions.text import is_blank
from adlens.operators.joins import lookup_join
from adlens.session import RoundTables

# The service area: longitude 73 to 136 and latitude 3 to 54 (degrees).
LON_MIN, LON_MAX = 73.0, 136.0
LAT_MIN, LAT_MAX = 3.0, 54.0

# A reply body may be JSONP-wrapped as name&&name( ... ) or name( ... ).
_WRAPPED = r"(?s)^\s*[A-Za-z_$][\w$.]*(?:\s*&&\s*[A-Za-z_$][\w$.]*)?\s*\((.*)\)\s*;?\s*$"

REPLY_SCHEMA = (
    "status: int, result: struct<formatted_address: string, business: string, "
    "pois: array<struct<tag: string>>>"
)

REPLY_COLUMNS = ["http_status", "body", "fetched_at"]


def in_service_box(lon_text: Column, lat_text: Column, lat_max_inclusive: bool = False) -> Column:
    """Both texts parse as decimals and lie in the box; NULL, blank and junk text are outside.

    Building the dictionary excludes latitude 54 itself; tagging rows includes it.
    """
    lon, lat = parse_decimal_text(lon_text), parse_decimal_text(lat_text)
    lat_ok = (lat <= LAT_MAX) if lat_max_inclusive else (lat < LAT_MAX)
    inside = lon.between(LON_MIN, LON_MAX) & (lat >= LAT_MIN) & lat_ok
    return F.coalesce(inside, F.lit(False))


def bounding_box_rows(log: DataFrame) -> DataFrame:
    """``sessionid, long, lat`` of rows inside the box (latitude 54 outside)."""
    return log.where(in_service_box(F.col("long"), F.col("lat"))).select("sessionid", "long", "lat")


def distinct_points(log: DataFrame) -> DataFrame:
    """Distinct in-box ``long, lat`` text pairs: the points to geocode."""
    return log.select("long", "lat").where(in_service_box(F.col("long"), F.col("lat"))).distinct()


def assign_geohash(points: DataFrame) -> DataFrame:
    """Add the 8-character geohash cell of each text point."""
    return with_geohash(points, parse_decimal_text(F.col("long")), parse_decimal_text(F.col("lat")))


def with_geohash(rows: DataFrame, lon: Column, lat: Column) -> DataFrame:
    """Add ``geohash``, its two steps computed once per row in their own projection.

    They stay two columns: the optimizer would merge a struct back into the expression.
    """
    x, y = geohash_steps(lon, lat)
    return rows.withColumns({"__x": x, "__y": y}).withColumn("geohash", geohash_of_steps(F.col("__x"), F.col("__y"))).drop("__x", "__y")


def unwrap_reply(body: Column) -> Column:
    """The JSON inside a ``name&&name( ... )`` or ``name( ... )`` wrapper, else the body."""
    return F.when(body.rlike(_WRAPPED), F.regexp_extract(body, _WRAPPED, 1)).otherwise(body)


def reply_ok(http_status: Column, body: Column) -> Column:
    """HTTP 200 and a body that parses as JSON whose ``status`` is 0."""
    parsed = strict_json(unwrap_reply(body), f"struct<{REPLY_SCHEMA}>")
    return F.coalesce((http_status == 200) & (parsed["status"] == 0), F.lit(False))


def _nonempty(arr: Column) -> Column:
    return F.filter(arr, lambda x: x != F.lit(""))


def decode_reply(http_status: Column, body: Column) -> tuple[Column, Column, Column]:
    """``(ok, address, areas)`` of one reply.

    Areas come from ``business`` split on comma or semicolon; when that yields nothing, from
    the distinct non-empty POI tags in first-seen order, each split on semicolons. Commas in
    the address become semicolons. A reply that is not ok gives no address and no areas.
    """
    parsed = strict_json(unwrap_reply(body), f"struct<{REPLY_SCHEMA}>")
    ok = F.coalesce((http_status == 200) & (parsed["status"] == 0), F.lit(False))
    result = parsed["result"]
    address = F.regexp_replace(result["formatted_address"], ",", ";")
    business = F.coalesce(_nonempty(F.split(result["business"], "[,;]", -1)), F.array().cast("array<string>"))
    poi_tags = F.array_distinct(F.filter(F.transform(result["pois"], lambda p: p["tag"]),
                                         lambda t: t.isNotNull() & (t != F.lit(""))))
    from_pois = F.coalesce(F.flatten(F.transform(poi_tags, lambda t: _nonempty(F.split(t, ";", -1)))),
                           F.array().cast("array<string>"))
    areas = F.when(ok, F.when(F.size(business) > 0, business).otherwise(from_pois)).otherwise(
        F.array().cast("array<string>"))
    return ok, F.when(ok, address), areas


def extract_areas(responses: DataFrame) -> DataFrame:
    """One decoded row per reply: ``lng, lat, fetched_at, http_status, ok, address, areas``."""
    ok, address, areas = decode_reply(F.col("http_status"), F.col("body"))
    return responses.select("lng", "lat", "fetched_at", "http_status", ok.alias("ok"),
                            address.alias("address"), areas.alias("areas"))


def best_replies(responses: DataFrame) -> DataFrame:
    """One reply per text point: ok first, then latest ``fetched_at``, then greatest body.

    The HTTP status breaks any remaining tie, so the choice never depends on row order.

    Pre-aggregating here, before any join, collapses a popular point fetched in every batch
    to one row with map-side partial aggregation.
    """
    ranked = responses.select(
        F.col("lng").alias("long"), "lat",
        F.struct(reply_ok(F.col("http_status"), F.col("body")).alias("ok"), "fetched_at", "body",
                 "http_status").alias("__rank"),
        F.struct(*REPLY_COLUMNS).alias("__reply"),
    )
    best = ranked.groupBy("long", "lat").agg(F.max_by("__reply", "__rank").alias("__reply"),
                                               F.max("__rank.ok").alias("ok"))
    return best.select("long", "lat", *[F.col("__reply")[c].alias(c) for c in REPLY_COLUMNS], "ok")


Resolver = Callable[[pd.DataFrame], pd.DataFrame]


def fetch_missing_replies(points: DataFrame, responses: DataFrame, resolver: Resolver,
                          batches: int = 50) -> DataFrame:
    """Call ``resolver`` for points that have no ok reply yet, in parallel batches.

    ``resolver`` receives a pandas frame of ``long, lat`` and returns rows of
    ``lng, lat, http_status, body, fetched_at``. Returns the new replies only.
    """
    missing = ungeocoded_points(points, responses).select("long", "lat")

    def call(frames):
        for frame in frames:
            if len(frame):
                yield resolver(frame)

    return missing.repartition(batches).mapInPandas(call, schema=responses.schema)


Geocoder = Callable[[DataFrame], DataFrame]


def recorded_geocoder(service: DataFrame, asked_at: str) -> Geocoder:
    """A geocoder that answers from a table of ``lng, lat, http_status, body``, one answer per point.

    Rows equal in their coordinate texts are copies. A point that the table lacks gets no reply.
    """
    answers = service.groupBy(F.col("lng").alias("long"), "lat").agg(F.max(F.struct("http_status", "body")).alias("answer"))

    def ask(points: DataFrame) -> DataFrame:
        return points.select("long", "lat").join(answers, ["long", "lat"]).select(
            F.col("long").alias("lng"), "lat", "answer.http_status", "answer.body", F.lit(asked_at).cast("timestamp").alias("fetched_at"))
    return ask


def answered_points(points: DataFrame, replies: DataFrame) -> DataFrame:
    """``long, lat, geohash, http_status, ok, address, areas``: points with what their single reply says.

    A point without a reply is not ok and has no address and no areas.
    """
    replied = points.select("long", "lat").join(replies.withColumnRenamed("lng", "long"), ["long", "lat"], "left")
    ok, address, areas = decode_reply(F.col("http_status"), F.col("body"))
    return assign_geohash(replied).select("long", "lat", "geohash", "http_status", ok.alias("ok"), address.alias("address"), areas.alias("areas"))


def geocode_points(points: DataFrame, responses: DataFrame, resolver: Resolver | None = None,
                   batches: int = 50) -> DataFrame:
    """Each point with its chosen reply (all NULL and ``ok`` false when it has none).

    With a ``resolver``, the replies fetched for points lacking an ok reply are written once
    to the shared checkpoint folder and read back, so later actions on the result never call
    the geocoder again.
    """
    if resolver is not None:
        fetched = RoundTables(points.sparkSession, "geocoder-replies").write(
            fetch_missing_replies(points, responses, resolver, batches), "fetched")
        responses = responses.unionByName(fetched)
    chosen = points.join(best_replies(responses), ["long", "lat"], "left")
    return chosen.select("long", "lat", *REPLY_COLUMNS, F.coalesce(F.col("ok"), F.lit(False)).alias("ok"))


def ungeocoded_points(points: DataFrame, responses: DataFrame) -> DataFrame:
    """Points lacking an ok reply, with how many replies for them failed."""
    per_point = responses.select(
        F.col("lng").alias("long"), "lat", reply_ok(F.col("http_status"), F.col("body")).alias("ok"),
    ).groupBy("long", "lat").agg(
        F.max("ok").alias("any_ok"), F.count_if(~F.col("ok")).alias("failed_replies"))
    joined = points.join(per_point, ["long", "lat"], "left")
    return joined.where(~F.coalesce(F.col("any_ok"), F.lit(False))).select(
        "long", "lat", F.coalesce(F.col("failed_replies"), F.lit(0)).cast("bigint").alias("failed_replies"))


def build_area_dictionary(points: DataFrame, responses: DataFrame, resolver: Resolver | None = None) -> DataFrame:
    """One entry per geohash cell from the points that have a reply, chosen by ``best_areas``."""
    replied = geocode_points(points, responses, resolver).where(F.col("http_status").isNotNull())
    ok, address, areas = decode_reply(F.col("http_status"), F.col("body"))
    return best_areas(assign_geohash(replied).select("geohash", "long", "lat", ok.alias("ok"), address.alias("address"), areas.alias("areas")))


def best_areas(decoded: DataFrame) -> DataFrame:
    """One entry per cell: an ok reply first, then the greatest ``long`` text, then the greatest ``lat`` text."""
    entry = F.struct("long", "lat", "ok", "address", "areas")
    best = decoded.groupBy("geohash").agg(F.max_by(entry, F.struct("ok", "long", "lat")).alias("e"))
    return best.select("geohash", "e.*")


def split_packed(packed: Column) -> tuple[Column, Column]:
    """``address|area1;area2`` to ``(address or NULL, [areas])``, empty areas dropped."""
    pos = F.instr(packed, "|")
    address = F.when(pos > 0, F.substring_index(packed, "|", 1)).otherwise(packed)
    rest = F.regexp_extract(packed, r"(?s)^[^|]*\|(.*)$", 1)
    areas = _nonempty(F.split(rest, ";", -1))
    return F.when(address != F.lit(""), address), areas


def current_areas(area_cache: DataFrame) -> DataFrame:
    """The earlier dictionary as ``geohash, address, areas``: latest entry per cell.

    Ties on ``updated_at`` go to the greatest packed text.
    """
    latest = area_cache.groupBy("geohash").agg(
        F.max_by("packed", F.struct("updated_at", "packed")).alias("packed"))
    address, areas = split_packed(F.col("packed"))
    return latest.select("geohash", address.alias("address"), areas.alias("areas"))


def merge_area_dictionary(current: DataFrame, new_entries: DataFrame) -> DataFrame:
    """New ok entries replace current ones by cell; other cells keep their current entry."""
    def entry(name: str) -> Column:
        return F.struct("address", "areas").alias(name)

    fresh = new_entries.where(F.col("ok")).select("geohash", entry("new"))
    both = current.select("geohash", entry("old")).join(fresh, "geohash", "full_outer")
    chosen = F.coalesce("new", "old")
    return both.select("geohash", chosen["address"].alias("address"), chosen["areas"].alias("areas"), F.col("new").isNotNull().alias("from_lookup"))


def row_coordinates() -> tuple[Column, Column]:
    """The numbers of a row's coordinates when both are non-blank, numeric and in the box.

    Latitude 54 is inside here, as it is for tagging and enrichment.
    """
    usable = (~is_blank(F.col("long")) & ~is_blank(F.col("lat"))
              & in_service_box(F.col("long"), F.col("lat"), lat_max_inclusive=True))
    return F.when(usable, parse_decimal_text(F.col("long"))), F.when(usable, parse_decimal_text(F.col("lat")))


def attach_areas(log: DataFrame, areas: DataFrame, name: str = "areas") -> DataFrame:
    """Add ``geohash`` and the cell's areas (empty when the cell is unknown) to every row.

    ``areas`` is ``geohash, areas``. The lookup is broadcast only when its size is checked
    small; otherwise a salted shuffle join keeps a crowded cell from overloading one task.
    """
    with_cell = with_geohash(log, *row_coordinates())
    lookup = areas.select("geohash", F.col("areas").alias(name))
    joined = lookup_join(with_cell, lookup, ["geohash"], "left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.array().cast("array<string>")))
