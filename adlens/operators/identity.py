"""Device identifiers and the identity graph.

A row's ids are its non-empty id columns written as ``PREFIX: value`` (for example
``TM: 123``), raw ids first, then md5 digests, then sha1 digests. The first id is the row's
primary id. Ids are exact strings: no trimming or case folding, and no hashing, so two
different ids can never merge by accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import is_blank, is_empty
from adlens.operators.joins import lookup_join
from adlens.schema import ID_COLUMNS, PREFERRED_ID_COLUMNS

ID_COLUMN_NAMES = [c for c, _ in ID_COLUMNS]
MAX_LISTED_IDS = 1000  # ids that an expression may list


def _written(col: str, prefix: str) -> Column:
    return F.concat(F.lit(f"{prefix}: "), F.col(col))


def device_ids() -> Column:
    """``array<string>`` of the row's non-empty ids in priority order (empty when none)."""
    return F.array_compact(F.array(*[F.when(~is_empty(F.col(c)), _written(c, p)) for c, p in ID_COLUMNS]))


def has_device_id() -> Column:
    """At least one id column is neither NULL nor ''; whitespace counts as a value."""
    cond = F.lit(False)
    for c in ID_COLUMN_NAMES:
        cond = cond | ~is_empty(F.col(c))
    return cond


def preferred_id() -> Column:
    """The first non-blank id in preference order (openudid before androidid), or NULL."""
    return F.coalesce(*[F.when(~is_blank(F.col(c)), _written(c, p)) for c, p in PREFERRED_ID_COLUMNS])


def filter_identified(log: DataFrame) -> DataFrame:
    return log.where(has_device_id())


def with_ids(log: DataFrame) -> DataFrame:
    """Add ``ids`` and ``profile_id`` (the first id, NULL when the row has none)."""
    return log.withColumn("ids", device_ids()).withColumn("profile_id", F.get(F.col("ids"), 0))


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` edges from each row's first id to each of its ids, itself included.

    The de-duplication is a partial aggregate before the shuffle, so a device seen on many rows
    adds work only once per task.
    """
    return edges_from_ids(log.select(device_ids().alias("ids")))


def star_edges(id_lists: DataFrame) -> DataFrame:
    """``src, dst``: the first id of each list (column ``ids``) with every id of the list."""
    return id_lists.where(F.size("ids") > 0).select(F.get(F.col("ids"), 0).alias("src"), F.explode("ids").alias("dst"))


def edges_from_ids(id_lists: DataFrame) -> DataFrame:
    """Distinct star edges (first id to every id) of a frame with an ``ids`` column."""
    return star_edges(id_lists).distinct()


def reduced_id_lists(lists: DataFrame, excluded: DataFrame) -> DataFrame:
    """Add ``reduced`` to distinct id lists (column ``ids``): the same list without the excluded ids.

    Up to ``MAX_LISTED_IDS`` excluded ids (column ``id``) become part of the expression, as a hash set, so
    that no list is shuffled. Beyond that each list is exploded with its positions, the excluded
    ids are removed with a size-checked lookup join, and the survivors are regrouped in their
    original order. Lists are bounded by the 15 id columns, so each regrouped group is small. A list
    whose ids are all excluded gets an empty list.
    """
    few = [r["id"] for r in excluded.select("id").dropna().distinct().limit(MAX_LISTED_IDS + 1).collect()]
    if len(few) <= MAX_LISTED_IDS:
        return lists.withColumn("reduced", F.filter("ids", lambda i: ~i.isin(few)) if few else F.col("ids"))
    pieces = lists.select("ids", F.posexplode("ids").alias("pos", "id"))
    marked = lookup_join(pieces, excluded.select("id").distinct().withColumn("__excluded", F.lit(True)),
                         ["id"], "left")
    kept = marked.where(F.col("__excluded").isNull())
    regrouped = kept.groupBy("ids").agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("__kept"))
    reduced = regrouped.select("ids", F.transform("__kept", lambda s: s["id"]).alias("reduced"))
    return lists.join(reduced, "ids", "left").withColumn("reduced", F.coalesce(F.col("reduced"), F.array().cast("array<string>")))


def apply_reduced_ids(log_ids: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace every row's ``ids`` by its reduced list from ``reduced_id_lists``; further columns of ``mapping`` are added.

    A size-checked lookup join; once the map of lists is too large to broadcast, adaptive
    skew splitting handles a placeholder list shared by many rows.
    """
    joined = lookup_join(log_ids, mapping, ["ids"], "left", fallback="shuffle")
    return joined.withColumn("ids", F.coalesce(F.col("reduced"), F.array().cast("array<string>"))).drop("reduced")


def remove_ids(log_ids: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the ids listed in ``excluded`` (column ``id``) from every ``ids`` list, in order."""
    return apply_reduced_ids(log_ids, reduced_id_lists(log_ids.select("ids").distinct(), excluded))


def hub_ids(log: DataFrame, threshold: int = 100) -> DataFrame:
    """Ids linked (sharing a row) with at least ``threshold`` distinct other ids.

    An id has at most as many others as its distinct id lists hold together. That sum is cheap and leaves
    few ids; only their pairs are built, made distinct, and counted per id with a partial
    aggregate: a placeholder id shared by a third of all rows is counted in every task before the
    shuffle, never in one group.
    """
    return hubs_of_lists(log.select(device_ids().alias("ids")).distinct(), threshold)


def hubs_of_lists(lists: DataFrame, threshold: int) -> DataFrame:
    """``hub_ids`` from the distinct id lists (column ``ids``)."""
    pieces = lists.where(F.size("ids") > 1).select(F.explode("ids").alias("id"), "ids").withColumn("hash", F.xxhash64("id"))
    # Ids that share a hash are summed together, which may keep one too many but never loses one.
    likely = pieces.groupBy("hash").agg(F.sum(F.size("ids") - 1).alias("most")).where(F.col("most") >= threshold).select("hash")
    pairs = lookup_join(pieces, likely, ["hash"], "left_semi", fallback="shuffle").select(
        "id", F.explode("ids").alias("other")).where(F.col("id") != F.col("other")).distinct()
    linked = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("linked"))
    return linked.where(F.col("linked") >= threshold)
