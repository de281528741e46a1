"""Erasing people from the log and the stored profile runs, on all their devices."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.identity import device_ids
from adlens.operators.joins import lookup_join
from adlens.operators.persons import add_person
from adlens.session import RoundTables


@dataclass
class Erasure:
    log: DataFrame  # the rows left
    profile_runs: DataFrame
    account: DataFrame  # what each request covered


def _no_requests() -> Column:
    return F.array().cast("array<string>")


def _mentioned_ids() -> Column:
    """The ids of a stored profile row: its key, and the entries that its text packs at weight 0."""
    entries = F.filter(F.split("text", ";", -1), lambda e: e.endswith(",0"))
    ids = F.transform(entries, lambda e: F.left(e, F.length(e) - 2))
    return F.array_distinct(F.concat(F.array_compact(F.array("profile_id")), F.coalesce(ids, _no_requests())))


def erase_people(log: DataFrame, profile_runs: DataFrame, persons: DataFrame, userids: list[str]) -> Erasure:
    """Leave out the people behind ``userids``, with an account of each request.

    A request covers every person with a log row of its user id. It removes the rows with that id and all other
    rows of these persons, and stored profiles that are keyed by, or list, one of their ids. The
    account has ``userid, people, ids, log_rows, profile_rows``; a row that several requests cover
    counts in each.

    The requests of each person are gathered once and looked up by id list (log) and by id (profiles),
    so both tables are compared only with the ids to erase. Long profile texts are shuffled as digests.
    """
    spark = log.sparkSession
    tables = RoundTables(spark, "erasure")
    requested = F.coalesce(F.col("userid").isin(userids), F.lit(False))
    named = add_person(log.where(requested).select(device_ids().alias("ids"), "userid").distinct(), persons)
    named = tables.write(named.where(F.col("person").isNotNull()).distinct(), "named")
    per_person = named.groupBy("person").agg(F.sort_array(F.collect_set("userid")).alias("requests"))
    lists = tables.write(persons.join(per_person, "person").select("ids", "reduced", "requests"), "lists")
    ids = tables.write(lists.select(F.explode("reduced").alias("id"), "requests").distinct(), "ids")

    marked = lookup_join(log.withColumn("ids", device_ids()), lists.select("ids", "requests"), ["ids"], "left", fallback="shuffle")
    covering = F.array_union(F.coalesce("requests", _no_requests()), F.when(requested, F.array("userid")).otherwise(_no_requests()))
    log_left = marked.where(F.col("requests").isNull() & ~requested).select(*log.columns)
    log_rows = marked.select(F.explode(covering).alias("userid")).groupBy("userid").agg(F.count(F.lit(1)).alias("log_rows"))

    runs = profile_runs.withColumn("__key", F.sha2(F.to_json(F.struct("profile_id", "text")), 256))
    mentions = lookup_join(runs.select("__key", F.explode(_mentioned_ids()).alias("id")), ids, ["id"], "inner", fallback="shuffle")
    found = tables.write(mentions.select("__key", F.explode("requests").alias("userid")).distinct(), "profiles")
    runs_left = lookup_join(runs, found.select("__key").distinct(), ["__key"], "left_anti", fallback="shuffle").select(*profile_runs.columns)
    profile_rows = runs.groupBy("__key").agg(F.count(F.lit(1)).alias("n")).join(found, "__key").groupBy("userid").agg(
        F.sum("n").alias("profile_rows"))

    account = spark.createDataFrame([(u,) for u in dict.fromkeys(userids)], "userid string")
    for counts in (named.groupBy("userid").agg(F.count(F.lit(1)).alias("people")),
                   ids.select(F.explode("requests").alias("userid")).groupBy("userid").agg(F.count(F.lit(1)).alias("ids")), log_rows, profile_rows):
        account = account.join(counts, "userid", "left")
    return Erasure(log_left, runs_left, tables.write(account.fillna(0), "account"))
