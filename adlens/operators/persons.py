"""Persons: log rows whose device ids belong together, and what persons saw, clicked and resemble.

A person is a connected component of the identity graph after hub ids (placeholders shared by very
many devices) are left out, named by its smallest id. ``find_persons`` settles this once per distinct
id list; every analysis then looks its rows up in that table. A row left without ids has no person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.times import request_time
from adlens.operators.components import connected_components
from adlens.operators.identity import device_ids, hubs_of_lists, reduced_id_lists, star_edges
from adlens.operators.joins import lookup_join
from adlens.session import RoundTables

HUB_THRESHOLD = 100

IMPRESSION, CLICK = 2, 3  # request modes


def find_persons(log: DataFrame, excluded: DataFrame | None = None, threshold: int = HUB_THRESHOLD) -> DataFrame:
    """``ids, reduced, person`` for every distinct id list of the log.

    ``reduced`` is the list without the ``excluded`` ids (column ``id``), by default those linked to
    ``threshold`` or more others. ``person`` is NULL if nothing is left of the list.
    """
    tables = RoundTables(log.sparkSession, "persons")
    lists = tables.write(log.select(device_ids().alias("ids")).where(F.size("ids") > 0).distinct(), "lists")
    hubs = tables.write(hubs_of_lists(lists, threshold).select("id"), "hubs") if excluded is None else excluded
    reduced = reduced_id_lists(lists, hubs)
    named = connected_components(star_edges(reduced.select(F.col("reduced").alias("ids"))), results=tables, store_edges=False)
    persons = tables.write(
        reduced.withColumn("id", F.get("reduced", 0)).join(named, "id", "left").select(
            "ids", "reduced", F.col("component").alias("person")), "persons")
    tables.remove_all_except("persons")
    return persons


def add_person(rows: DataFrame, persons: DataFrame) -> DataFrame:
    """Add ``person`` to rows with ``ids``, NULL where there is none, and drop ``ids``."""
    return lookup_join(rows, persons.select("ids", "person"), ["ids"], "left", fallback="shuffle").drop("ids")


def reach_frequency(log: DataFrame, persons: DataFrame) -> DataFrame:
    """``advertisersid, frequency, people``: how many persons saw an advertiser exactly so often.

    Impressions are counted per id list before persons are looked up, so a busy device joins as one
    row per advertiser.
    """
    shown = log.where((F.col("requestmode") == IMPRESSION) & (F.col("iseffective") == 1))
    per_list = shown.groupBy(device_ids().alias("ids"), "advertisersid").agg(F.count(F.lit(1)).alias("n"))
    per_person = add_person(per_list, persons).where(F.col("person").isNotNull()).groupBy("person", "advertisersid").agg(
        F.sum("n").alias("frequency"))
    return per_person.groupBy("advertisersid", "frequency").agg(F.count(F.lit(1)).alias("people"))


def attribute_clicks(log: DataFrame, persons: DataFrame) -> DataFrame:
    """``sessionid, advertisersid, person, impression_sessionid, delay_seconds`` for every click.

    The impression is the latest one that the same person had from the same advertiser, not after the
    click; of several in that second, the one with the greatest session id.

    All impressions and clicks of one second are first reduced to a single row per person and
    advertiser. One pass over these rows in time order carries the latest impression forward, so no
    click is ever paired with all impressions, and even the busiest person has at most one row per
    second. The clicks then look their second up.
    """
    tables = RoundTables(log.sparkSession, "click-attribution")
    rows = log.where(F.col("requestmode").isin(IMPRESSION, CLICK) & (F.col("iseffective") == 1)).select(
        "sessionid", "advertisersid", request_time(F.col("requestdate")).alias("time"), (F.col("requestmode") == CLICK).alias("clicked"),
        device_ids().alias("ids"))
    rows = tables.write(add_person(rows, persons), "rows")
    own = ["person", "advertisersid", "time"]
    seconds = rows.dropna(subset=["person", "time"]).groupBy(*own).agg(
        F.max(F.when(~F.col("clicked"), F.struct("time", "sessionid"))).alias("shown"), F.max("clicked").alias("clicked"))
    so_far = Window.partitionBy("person", "advertisersid").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = seconds.withColumn("latest", F.last("shown", ignorenulls=True).over(so_far)).where(F.col("clicked") & F.col("latest").isNotNull())
    latest = tables.write(latest.select(*own, "latest"), "latest")  # a table, so that the join can split busy seconds
    found = rows.where("clicked").join(latest, own, "left").select(
        "sessionid", "advertisersid", "person", F.col("latest.sessionid").alias("impression_sessionid"),
        F.timestamp_diff("SECOND", F.col("latest.time"), F.col("time")).alias("delay_seconds"))
    result = tables.write(found, "clicks")
    tables.remove_all_but_last()
    return result


def clicking_persons(log: DataFrame, persons: DataFrame) -> DataFrame:
    """``profile_id`` of every person with at least one click."""
    clicks = log.where((F.col("requestmode") == CLICK) & (F.col("iseffective") == 1))
    return add_person(clicks.select(device_ids().alias("ids")).distinct(), persons).where(F.col("person").isNotNull()).select(
        F.col("person").alias("profile_id")).distinct()


def lookalikes(profiles: DataFrame, seeds: DataFrame) -> DataFrame:
    """``profile_id, score``: how much each profile that is no seed resembles the seeds together.

    ``score`` is the cosine between a profile's tag weights and the sum of the seeds' weights. Profiles
    are ``profile_id, tag, weight``; entries without weight do not count. The summed vector has one row
    per tag and is looked up by tag; a tag that very many profiles carry is spread by salting. Without
    seeds there are no rows.
    """
    tables = RoundTables(profiles.sparkSession, "lookalikes")
    seeds = tables.write(seeds.select("profile_id", F.lit(True).alias("seed")), "seeds")
    marked = tables.write(lookup_join(profiles.where(F.col("weight") > 0), seeds, ["profile_id"], "left", fallback="shuffle"), "marked")
    vector = tables.write(marked.where("seed").groupBy("tag").agg(F.sum("weight").cast("double").alias("wanted")), "seed-vector")
    length = vector.agg(F.sqrt(F.sum(F.col("wanted") * F.col("wanted")))).first()[0]
    others = lookup_join(marked.where(F.col("seed").isNull() & F.lit(length is not None)), vector, ["tag"], "left")
    weight = F.col("weight").cast("double")
    sums = others.groupBy("profile_id").agg(F.sum(weight * F.coalesce("wanted", F.lit(0.0))).alias("shared"),
                                            F.sqrt(F.sum(weight * weight)).alias("length"))
    result = tables.write(sums.select("profile_id", F.least(F.lit(1.0), F.col("shared") / (F.col("length") * F.lit(length or 1.0))).alias("score")),
                          "scores")
    tables.remove_all_but_last()
    return result
