"""Which person ids were replaced, and when, as devices turned out to belong together.

A person is named by its smallest id, so its name changes when a smaller id joins. Stored data keyed
by the old name can follow the person with this list of changes.

Working out the persons anew for every day would read the early days again and again. Instead the
range of days is halved: one labelling of the links of all first halves gives the names with which the
second halves start, and links within a person then vanish. All ranges of one length are labelled
together, so a log of n days takes about log2(n) labellings, each over every link at most once.

Ids are numbered in their order once. All labellings then run on numbers, a fraction of the ids'
text, and the smallest number of a person stands for its smallest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.times import request_time
from adlens.operators.components import smallest_linked
from adlens.operators.identity import device_ids, hubs_of_lists, reduced_id_lists
from adlens.operators.joins import lookup_join
from adlens.operators.persons import HUB_THRESHOLD
from adlens.session import RoundTables

_IDS = 1 << 40  # more than a log has ids
_TASK_ROWS = 1 << 33  # monotonically_increasing_id leaves so many numbers to each task

_NO_CHANGES = "day date, old_person string, new_person string"


def _dated_lists(log: DataFrame, tables: RoundTables) -> DataFrame:
    """``ids, day``: each distinct id list with the day it was first seen; rows without a valid time count on the first day."""
    day = request_time(F.col("requestdate")).cast("date")
    seen = tables.write(log.select(device_ids().alias("ids"), day.alias("day")).groupBy("ids").agg(
        F.min("day").alias("day"), F.max(F.col("day").isNull()).alias("undated")), "seen")
    first = seen.agg(F.min("day").alias("first")).first()["first"]
    return seen.where(F.size("ids") > 0).select("ids", F.when(F.col("undated"), F.lit(first)).otherwise(F.col("day")).alias("day"))


def _numbered(ids: DataFrame, tables: RoundTables) -> DataFrame:
    """Add ``n`` to distinct ids (column ``id``): their place in binary order, from 0.

    The ids are sorted in parallel. Each task counts its own; one row per task then tells where its count starts.
    """
    placed = tables.write(ids.orderBy("id").select("*", F.monotonically_increasing_id().alias("place")), "placed").withColumn(
        "task", F.floor(F.col("place") / _TASK_ROWS))
    sizes = placed.groupBy("task").agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select("task", (F.sum("size").over(Window.orderBy("task")) - F.col("size")).alias("start"))
    return tables.write(placed.join(F.broadcast(starts), "task").select(*ids.columns, (F.col("start") + F.col("place") % _TASK_ROWS).alias("n")), "ids")


def _within(scope: Column, n: str) -> Column:
    """An id's number as a node of one range of days; nodes of a range compare like their ids."""
    return scope.cast("bigint") * _IDS + F.col(n)


def _rename(links: DataFrame, named: DataFrame, scope: Column) -> DataFrame:
    """Links between the persons that hold their ends, without those inside one person."""
    for end in ("a", "b"):
        names = named.select(F.col("id").alias("__node"), F.col("component").alias("__name"))
        links = lookup_join(links.withColumn("__node", _within(scope, end)), names, ["__node"], "left", fallback="shuffle").withColumn(
            end, F.coalesce(F.col("__name") % _IDS, F.col(end))).drop("__node", "__name")
    return links.where(F.col("a") != F.col("b")).select("turn", "a", "b").distinct()


def person_id_changes(log: DataFrame, threshold: int = HUB_THRESHOLD) -> DataFrame:
    """``day, old_person, new_person``: one row per name that ended, on the first day it names nobody.

    ``new_person`` is the name, on that day, of the person that holds the id ``old_person``. Ids linked
    to ``threshold`` or more others in the whole log are left out on every day. Repeated rows change
    nothing; a log without ids or valid times has no changes.
    """
    spark = log.sparkSession
    tables = RoundTables(spark, "person-id-changes")
    lists = _dated_lists(log, tables)
    hubs = tables.write(hubs_of_lists(lists, threshold).select("id"), "hubs")
    reduced = tables.write(reduced_id_lists(lists, hubs).select("reduced", "day"), "reduced")
    ids = _numbered(reduced.select(F.explode("reduced").alias("id"), "day").groupBy("id").agg(F.min("day").alias("since")), tables)
    dated = reduced.select(F.get("reduced", 0).alias("a"), F.explode("reduced").alias("b"), "day").where(F.col("a") != F.col("b"))
    for end in ("b", "a"):
        numbers = ids.select(F.col("id").alias(end), "n")
        dated = lookup_join(dated, numbers, [end], "inner", fallback="shuffle").withColumn(end, F.col("n")).drop("n")
    dated = dated.groupBy("a", "b").agg(F.min("day").alias("day"))
    # One row per calendar day, so a single task can number them.
    turns = tables.write(reduced.select("day").distinct().withColumn("turn", F.row_number().over(Window.orderBy("day")) - 1), "turns")
    links = tables.write(lookup_join(dated, turns, ["day"], "inner").select("turn", "a", "b"), "links")
    days = turns.count()
    if days < 2:
        return spark.createDataFrame([], _NO_CHANGES)

    for bit in reversed(range((days - 1).bit_length())):
        scope, early = F.shiftright("turn", bit + 1), F.shiftright("turn", bit) % 2 == 0
        labels = RoundTables(spark, "person-id-names")
        named = smallest_linked(links.where(early).select(_within(scope, "a").alias("src"), _within(scope, "b").alias("dst")), results=labels)
        links = tables.write(links.where(early).unionByName(_rename(links.where(~early), named, scope)), f"links-{bit}")
        labels.remove_all_except()

    # Every link now joins persons of the evening before, or ids new on its day.
    labels = RoundTables(spark, "person-id-names")
    named = smallest_linked(links.select(_within(F.col("turn"), "a").alias("src"), _within(F.col("turn"), "b").alias("dst")), results=labels)
    ended = named.where(F.col("id") != F.col("component")).select(
        F.floor(F.col("id") / _IDS).cast("int").alias("turn"), (F.col("id") % _IDS).alias("old"), (F.col("component") % _IDS).alias("new"))
    old_ids = ids.select(F.col("n").alias("old"), F.col("id").alias("old_person"), "since")
    changes = lookup_join(ended, turns, ["turn"], "inner").join(old_ids, "old").where(F.col("since") < F.col("day"))
    changes = changes.join(ids.select(F.col("n").alias("new"), F.col("id").alias("new_person")), "new")
    result = tables.write(changes.select("day", "old_person", "new_person"), "changes")
    labels.remove_all_except()
    tables.remove_all_except("changes")
    return result
