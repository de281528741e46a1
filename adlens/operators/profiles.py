"""Weighted audience profiles built from tagged, identified log rows.

An *observation* is a row's ordered id list and ordered tag list; identical observations
count once. Its profile key is its first id (primary-id profiles) or the identity component
of that id (unified profiles). Each observation adds every id at weight 0 and every tag
occurrence at weight 1; weights are summed per profile and entry text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.joins import lookup_join

ENTRY_TYPE = "array<struct<tag:string,weight:int>>"
DEFAULT_TOP_SALT = 16
TAG_RANGE_CHARS = 8  # tags that begin alike are packed together


def entries(ids: Column, tags: Column) -> Column:
    """The ids at weight 0 followed by the tags at weight 1, in order."""
    as_ids = F.transform(ids, lambda x: F.struct(x.alias("tag"), F.lit(0).alias("weight")))
    as_tags = F.transform(tags, lambda t: F.struct(t.alias("tag"), F.lit(1).alias("weight")))
    return F.concat(as_ids, as_tags).cast(ENTRY_TYPE)


def key_by_primary_id(tagged: DataFrame) -> DataFrame:
    """``sessionid, profile_id, entries`` for every row that has an id (``tagged`` has ``ids, tags``)."""
    return tagged.where(F.size("ids") > 0).select(
        "sessionid", F.get(F.col("ids"), 0).alias("profile_id"), entries(F.col("ids"), F.col("tags")).alias("entries"))


def distinct_observations(tagged: DataFrame) -> DataFrame:
    """``profile_id, ids, tags`` per distinct (ids, tags) pair; tag order matters.

    The de-duplication is a hash aggregate on the two arrays with a partial step, so a row
    repeated a great many times collapses inside each task before the shuffle. A ``component`` of the
    rows, which their ids decide, is kept.
    """
    known = [c for c in tagged.columns if c == "component"]
    obs = tagged.where(F.size("ids") > 0).select("ids", "tags", *known).distinct()
    return obs.select(F.get(F.col("ids"), 0).alias("profile_id"), "ids", "tags", *known)


def _weigh(keyed: DataFrame) -> DataFrame:
    exploded = keyed.select("profile_id", F.inline(entries(F.col("ids"), F.col("tags"))))
    return exploded.groupBy("profile_id", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def primary_id_profiles(observations: DataFrame) -> DataFrame:
    """``profile_id, tag, weight`` keyed by each observation's first id."""
    return _weigh(observations)


def unified_profiles(observations: DataFrame, components: DataFrame | None = None) -> DataFrame:
    """``profile_id, tag, weight`` keyed by the identity component of each first id.

    Each observation takes its component, still in one piece, with a size-checked lookup join (a shuffle
    join with adaptive skew splitting once the map is too large to broadcast). Only then are its
    entries unfolded, which are many times larger, and summed with a partial aggregate. Observations that
    have their ``component`` already need no ``components``.
    """
    if components is not None:
        mapping = components.select(F.col("id").alias("profile_id"), "component")
        observations = lookup_join(observations, mapping, ["profile_id"], "inner", fallback="shuffle")
    return _weigh(observations.select(F.col("component").alias("profile_id"), "ids", "tags"))


def pack_profiles(profiles: DataFrame) -> DataFrame:
    """``profile_id, text``: entries sorted by tag (binary order) as ``tag,weight`` joined by ``;``.

    No escaping: commas or semicolons inside tags stay as they are. Entries are sorted and packed per
    range of tags (those with the same beginning), then the ranges of a profile are joined in order. A
    placeholder id's huge profile is thus sorted in many tasks; only its finished texts meet in one.
    """
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("tag", "weight"))),
                                    lambda e: F.concat(e["tag"], F.lit(","), e["weight"].cast("string"))), ";")
    ranges = profiles.groupBy("profile_id", F.substring("tag", 1, TAG_RANGE_CHARS).alias("range")).agg(text.alias("text"))
    ordered = F.sort_array(F.collect_list(F.struct("range", "text")))
    return ranges.groupBy("profile_id").agg(F.array_join(F.transform(ordered, lambda r: r["text"]), ";").alias("text"))


def top_tags_per_profile(profiles: DataFrame, k: int = 5, salt: int = DEFAULT_TOP_SALT) -> DataFrame:
    """``profile_id, rank, tag, weight``: each profile's ``k`` heaviest tags (weight > 0).

    Two-stage top-k: tags are first ranked within (profile, hash bucket of tag), keeping ``k``
    per bucket, and only those candidates are ranked per profile. A profile with a huge number
    of tags is thus split over ``salt`` tasks instead of one.
    """
    order = [F.col("weight").desc(), F.col("tag").asc()]
    weighted = profiles.where(F.col("weight") > 0).withColumn("__b", F.pmod(F.xxhash64("tag"), F.lit(salt)))
    first = weighted.withColumn("__r", F.row_number().over(Window.partitionBy("profile_id", "__b").orderBy(*order)))
    candidates = first.where(F.col("__r") <= k).drop("__r", "__b")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("profile_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("profile_id", F.col("rank").cast("int"), "tag", "weight")


def audience_by_tag(profiles: DataFrame) -> DataFrame:
    """``tag, profiles, weight``: profiles carrying each tag (weight > 0) and their total weight."""
    return profiles.where(F.col("weight") > 0).groupBy("tag").agg(
        F.count(F.lit(1)).alias("profiles"), F.sum("weight").cast("bigint").alias("weight"))


def compare_runs(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``profile_id, status``: new, gone, changed or same between two packed runs."""
    a = earlier.select("profile_id", F.col("text").alias("a"), F.lit(True).alias("in_a"))
    b = later.select("profile_id", F.col("text").alias("b"), F.lit(True).alias("in_b"))
    j = a.join(b, "profile_id", "full_outer")
    status = (F.when(F.col("in_a").isNull(), "new").when(F.col("in_b").isNull(), "gone")
              .when(~F.col("a").eqNullSafe(F.col("b")), "changed").otherwise("same"))
    return j.select("profile_id", status.alias("status"))


def profile_history(stored: DataFrame) -> DataFrame:
    """``profile_id, run_ts, status, previous_text, text``: a profile's changes over stored runs.

    ``stored`` has ``run_ts, profile_id, text``; rows equal in the first two are copies. A profile is
    new, changed or gone against the run before. Its rows, applied in run order, give back its text
    in every run. Each stored text is compared only with its profile's texts next to it, so the work
    is one sort within profiles however many runs there are.
    """
    by_run = Window.orderBy("run_ts")  # over the few run times only
    runs = stored.where(F.col("run_ts").isNotNull()).select("run_ts").distinct().select(
        "run_ts", F.lag("run_ts").over(by_run).alias("run_before"), F.lead("run_ts").over(by_run).alias("run_after"))
    texts = stored.groupBy("run_ts", "profile_id").agg(F.max("text").alias("text")).where(F.col("text").isNotNull())
    own = Window.partitionBy("profile_id").orderBy("run_ts")
    near = texts.join(F.broadcast(runs), "run_ts").select(
        "*", F.lag(F.struct("run_ts", "text")).over(own).alias("last"), F.lead("run_ts").over(own).alias("next_ts"))
    follows = F.coalesce(F.col("last.run_ts") == F.col("run_before"), F.lit(False))
    none = F.lit(None).cast("string")

    def change(run_ts: Column, status: Column, previous_text: Column, text: Column) -> Column:
        return F.struct(run_ts.alias("run_ts"), status.alias("status"), previous_text.alias("previous_text"), text.alias("text"))

    here = F.when(~follows | (F.col("last.text") != F.col("text")), change(
        F.col("run_ts"), F.when(follows, "changed").otherwise("new"), F.when(follows, F.col("last.text")), F.col("text")))
    after = F.when(F.col("run_after").isNotNull() & ~F.col("next_ts").eqNullSafe(F.col("run_after")), change(
        F.col("run_after"), F.lit("gone"), F.col("text"), none))
    return near.select("profile_id", F.inline(F.array_compact(F.array(here, after))))
