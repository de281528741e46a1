"""Identity and profile jobs: ids, the identity graph, components and audience profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.times import request_time
from adlens.operators import components as C
from adlens.operators import erasure as E
from adlens.operators import identity as I
from adlens.operators import person_changes as Pc
from adlens.operators import persons as Pe
from adlens.operators import profiles as Pr
from adlens.operators.tags import tag_events as _tag_events
from adlens.plans.tags import default_taggers
from adlens.session import RoundTables, scratch_path
from adlens.sources.tables import read_log, read_table, table_path

# The earlier of the two stand-in runs compared by ``profile_run_compare`` covers rows
# requested before this time.
EARLIER_RUN_CUTOFF = "2026-11-07 00:00:00"

# The run time under which ``profile_snapshot`` stores profiles unless told otherwise.
DEFAULT_RUN_TS = "2026-11-08 00:00:00"

# The user ids that ``erase_people`` handles unless told otherwise.
DEFAULT_ERASED = tuple(f"u{n}" for n in range(1, 100))


def tagged_ids(spark: SparkSession, base_dir: str, log: DataFrame | None = None, app_lines: DataFrame | None = None) -> DataFrame:
    """``sessionid, ids, tags`` for every log row."""
    log = read_log(spark, base_dir) if log is None else log
    tagged = _tag_events(log, default_taggers(spark, base_dir, app_lines), keep=("sessionid", *I.ID_COLUMN_NAMES))
    return tagged.select("sessionid", I.device_ids().alias("ids"), "tags")


def device_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's device ids in priority order, prefixed by kind."""
    return read_log(spark, base_dir).select("sessionid", I.device_ids().alias("ids"))


def filter_identified(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that carry at least one device id."""
    return I.filter_identified(read_log(spark, base_dir)).select("sessionid")


def preferred_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's preferred device id, the first non-blank one in a fixed order."""
    return read_log(spark, base_dir).select("sessionid", I.preferred_id().alias("preferred_id"))


def identity_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges from each row's first id to all of its ids."""
    return I.identity_edges(read_log(spark, base_dir))


def connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every id labelled with the smallest id of its connected component."""
    return C.connected_components(I.identity_edges(read_log(spark, base_dir)))


def component_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids and log rows gathered by each identity component."""
    log = read_log(spark, base_dir)
    comps = C.connected_components(I.identity_edges(log))
    first_ids = I.with_ids(log).where(F.col("profile_id").isNotNull()).select("profile_id")
    return C.component_sizes(comps, first_ids)


def hub_ids(spark: SparkSession, base_dir: str, threshold: int = Pe.HUB_THRESHOLD) -> DataFrame:
    """Ids shared with implausibly many other ids, such as placeholder device ids."""
    return I.hub_ids(read_log(spark, base_dir), threshold)


def key_by_primary_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each identified row keyed by its first id, with ids at weight 0 and tags at weight 1."""
    return Pr.key_by_primary_id(tagged_ids(spark, base_dir))


def distinct_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (ids, ordered tags) observations of identified rows."""
    return Pr.distinct_observations(tagged_ids(spark, base_dir))


def primary_id_profiles(spark: SparkSession, base_dir: str, log: DataFrame | None = None) -> DataFrame:
    """Profiles keyed by each row's first id: summed tag weights."""
    return Pr.primary_id_profiles(Pr.distinct_observations(tagged_ids(spark, base_dir, log)))


def unified_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile per identity component.

    The graph is built from the id columns alone, so the tagging joins run only for the
    observations.
    """
    log = read_log(spark, base_dir)
    comps = C.connected_components(I.identity_edges(log))
    return Pr.unified_profiles(Pr.distinct_observations(tagged_ids(spark, base_dir, log)), comps)


def unified_profiles_without_hubs(spark: SparkSession, base_dir: str, excluded: DataFrame | None = None,
                                  persons: DataFrame | None = None) -> DataFrame:
    """Component profiles after removing hub ids (by default those linked to 100 or more ids).

    The graph is built from the distinct id lists without hubs (``persons``, unless given); the
    tagged rows take their reduced lists and their persons by one lookup.
    """
    log = read_log(spark, base_dir)
    persons = Pe.find_persons(log, excluded) if persons is None else persons
    tagged = I.apply_reduced_ids(tagged_ids(spark, base_dir, log), persons.select("ids", "reduced", F.col("person").alias("component")))
    return Pr.unified_profiles(Pr.distinct_observations(tagged))


def reach_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per advertiser, how many people saw its ads once, twice and so on, on all their devices."""
    log = read_log(spark, base_dir)
    return Pe.reach_frequency(log, Pe.find_persons(log))


def click_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click with the latest earlier impression of the same person and advertiser, on any device."""
    log = read_log(spark, base_dir)
    return Pe.attribute_clicks(log, Pe.find_persons(log))


def lookalike_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the profile of each person who never clicked resembles those of the people who did."""
    log = read_log(spark, base_dir)
    persons = Pe.find_persons(log)
    return Pe.lookalikes(unified_profiles_without_hubs(spark, base_dir, persons=persons), Pe.clicking_persons(log, persons))


def erase_people(spark: SparkSession, base_dir: str, userids: tuple[str, ...] = DEFAULT_ERASED, out_root: str | None = None) -> DataFrame:
    """What each erasure request covered; the log and the profile runs without the covered rows are written.

    They go to ``out_root`` under their usual table names, by default in a new folder under the shared
    checkpoint folder.
    """
    out_root = out_root or scratch_path(spark, "erased")
    log = read_log(spark, base_dir)
    left = E.erase_people(log, read_table(spark, base_dir, "profile_runs"), Pe.find_persons(log), list(userids))
    left.log.write.parquet(table_path(out_root, "ad_log"))
    left.profile_runs.write.parquet(table_path(out_root, "profile_runs"))
    return left.account


def person_id_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which person ids were replaced on which day, so that data stored under them can follow the person."""
    return Pc.person_id_changes(read_log(spark, base_dir))


def pack_profiles(spark: SparkSession, base_dir: str, log: DataFrame | None = None) -> DataFrame:
    """Each primary-id profile packed into one ``tag,weight;...`` text."""
    return Pr.pack_profiles(primary_id_profiles(spark, base_dir, log))


def top_tags_per_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each unified profile's five heaviest tags."""
    return Pr.top_tags_per_profile(unified_profiles(spark, base_dir))


def audience_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many unified profiles carry each tag, and their total weight."""
    return Pr.audience_by_tag(unified_profiles(spark, base_dir))


def profile_run_compare(spark: SparkSession, base_dir: str, cutoff: str = EARLIER_RUN_CUTOFF) -> DataFrame:
    """Profiles that appeared, vanished or changed between an earlier and a later run.

    The earlier run packs only rows requested before ``cutoff``; the later run packs all rows.
    The log is tagged once: its distinct observations are written with a mark for those that the
    earlier run saw, and both runs read that table.
    """
    log = read_log(spark, base_dir)
    tagged = _tag_events(log, default_taggers(spark, base_dir), keep=("requestdate", *I.ID_COLUMN_NAMES)).select(
        "requestdate", I.device_ids().alias("ids"), "tags")
    before = F.coalesce(request_time(F.col("requestdate")) < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    observed = RoundTables(spark, "compared-observations").write(
        tagged.where(F.size("ids") > 0).groupBy("ids", "tags").agg(F.max(before).alias("earlier")), "observations")

    def packed(rows: DataFrame) -> DataFrame:
        return Pr.pack_profiles(Pr.primary_id_profiles(Pr.distinct_observations(rows)))

    return Pr.compare_runs(packed(observed.where("earlier")), packed(observed))


def profile_snapshot(spark: SparkSession, base_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Packed primary-id profiles stamped with the run time they are stored under."""
    return pack_profiles(spark, base_dir).select(F.lit(run_ts).alias("run_ts"), "profile_id", "text")


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each primary-id profile's packed text changed across the stored runs."""
    return Pr.profile_history(read_table(spark, base_dir, "profile_runs"))
