"""Tagging: each tagger turns a log row into an ordered list of tag texts.

A tagger is a small object with an optional ``prepare`` step (a lookup join that brings in
a side table) and a ``tags`` column expression returning ``array<string>``. ``tag_events``
concatenates the taggers' arrays in list order, so adding a tagger never touches the others,
and everything stays a JVM-side expression: no Python runs per row.

Every tag has weight 1. Prefixes end in one space and matching is case-sensitive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import is_blank, is_blank_expr, utf16_length
from adlens.operators.geo import attach_areas
from adlens.operators.joins import lookup_join

# Default app name for an app missing from the dictionary ("unknown").
UNKNOWN_APP = "未知"

# Operating system tags by client code: Android, iOS, Windows Phone; anything else is "other".
OS_TAGS = {1: "Android D00010001", 2: "IOS D00010002", 3: "WinPhone D00010003"}
OS_OTHER = "其他 D00010004"

# Network tags by exact network name; Wi-Fi gives the bare tag WIFI, anything else is "other".
NETWORK_TAGS = {"WIFI": "WIFI", "4G": "4G D00020002", "3G": "3G D00020003", "2G": "2G D00020004"}
NETWORK_OTHER = "其他 D00020005"

# Carrier tags by exact carrier name: China Mobile, China Unicom, China Telecom; else "other".
CARRIER_TAGS = {"移动": "移动 D00030001", "联通": "联通 D00030002", "电信": "电信 D00030003"}
CARRIER_OTHER = "其他 D00030004"

# Keywords longer than this many UTF-16 code units are not tags.
MAX_KEYWORD_UNITS = 10


def empty_tags() -> Column:
    """An empty tag list, typed ``array<string>``."""
    return F.array().cast("array<string>")


def _identity(df: DataFrame) -> DataFrame:
    return df


@dataclass
class Tagger:
    """One tagging rule.

    ``prepare`` adds any looked-up columns, ``tags`` builds the ``array<string>`` and
    ``columns`` names the log columns it reads, so ``tag_events`` can prune the scan to them.
    """

    name: str
    tags: Callable[[], Column]
    prepare: Callable[[DataFrame], DataFrame] = field(default=_identity)
    columns: Sequence[str] = ()


def _lookup(col: str, mapping: dict, other: str) -> Column:
    expr = None
    for value, text in mapping.items():
        expr = (F.when if expr is None else expr.when)(F.col(col) == F.lit(value), F.lit(text))
    return expr.otherwise(F.lit(other))


def ad_slot_tagger() -> Tagger:
    """Slot type 1-9 gives ``LC n``, over 9 ``LN n``, 0 or less nothing; a name adds ``LN name``."""
    def tags() -> Column:
        t = F.col("adspacetype")
        by_type = (F.when(t.between(1, 9), F.concat(F.lit("LC "), t.cast("string")))
                   .when(t > 9, F.concat(F.lit("LN "), t.cast("string"))))
        name = F.col("adspacetypename")
        by_name = F.when(~is_blank(name), F.concat(F.lit("LN "), name))
        return F.array_compact(F.array(by_type, by_name))
    return Tagger("ad_slot", tags, columns=("adspacetype", "adspacetypename"))


def app_tagger(apps: DataFrame) -> Tagger:
    """``APP name``; a blank name or one containing ``com`` is taken from the dictionary.

    ``apps`` is the untrimmed dictionary (``appid, appname``); a miss gives the unknown name.
    """
    def prepare(log: DataFrame) -> DataFrame:
        lookup = apps.select("appid", F.col("appname").alias("__app_dict_name"))
        return lookup_join(log, lookup, ["appid"], "left")

    def tags() -> Column:
        name = F.col("appname")
        repaired = F.coalesce(F.col("__app_dict_name"), F.lit(UNKNOWN_APP))
        chosen = F.when(is_blank(name) | name.contains("com"), repaired).otherwise(name)
        return F.array(F.concat(F.lit("APP "), chosen))
    return Tagger("app", tags, prepare, columns=("appid", "appname"))


def channel_tagger() -> Tagger:
    """``CN id`` from the ad platform provider id."""
    return Tagger("channel", lambda: F.array(F.concat(F.lit("CN "), F.col("adplatformproviderid").cast("string"))),
                  columns=("adplatformproviderid",))


def os_tagger() -> Tagger:
    return Tagger("os", lambda: F.array(_lookup("client", OS_TAGS, OS_OTHER)), columns=("client",))


def network_tagger() -> Tagger:
    return Tagger("network", lambda: F.array(_lookup("networkmannername", NETWORK_TAGS, NETWORK_OTHER)),
                  columns=("networkmannername",))


def carrier_tagger() -> Tagger:
    return Tagger("carrier", lambda: F.array(_lookup("ispname", CARRIER_TAGS, CARRIER_OTHER)),
                  columns=("ispname",))


def _keyword_ok(word: Column, stop: list[str]) -> Column:
    ok = ~is_blank_expr(word) & (utf16_length(word) <= MAX_KEYWORD_UNITS)
    if stop:
        ok = ok & ~word.isin(stop)
    return ok


def keyword_tagger(stop_words: DataFrame) -> Tagger:
    """``K word`` for each pipe-separated keyword that is not blank, not a stop word, and short.

    Keywords are neither trimmed nor de-duplicated, and keep their order. The stop list is kept by
    hand and does not grow with the log, so it becomes part of the expression as a hash set. Each
    row is thus tagged on its own, in batches and on streams alike.
    """
    stop = [r["word"] for r in stop_words.select("word").distinct().collect()]

    def tags() -> Column:
        words = F.coalesce(F.split(F.col("keywords"), r"\|", -1), empty_tags())
        return F.transform(F.filter(words, lambda w: _keyword_ok(w, stop)), lambda w: F.concat(F.lit("K "), w))
    return Tagger("keyword", tags, columns=("keywords",))


def region_tagger() -> Tagger:
    """``ZP province`` and ``ZC city`` when non-blank, as stored."""
    def tags() -> Column:
        p, c = F.col("provincename"), F.col("cityname")
        return F.array_compact(F.array(F.when(~is_blank(p), F.concat(F.lit("ZP "), p)),
                                       F.when(~is_blank(c), F.concat(F.lit("ZC "), c))))
    return Tagger("region", tags, columns=("provincename", "cityname"))


def area_tagger(areas: DataFrame) -> Tagger:
    """Each business area of the row's geohash cell, with no prefix.

    ``areas`` is ``geohash, areas``; rows outside the box or with unusable coordinates get none.
    """
    def prepare(log: DataFrame) -> DataFrame:
        return attach_areas(log, areas, "__areas").drop("geohash")
    return Tagger("area", lambda: F.col("__areas"), prepare, columns=("long", "lat"))


def default_taggers(apps_untrimmed: DataFrame, stop_words: DataFrame, areas: DataFrame) -> list[Tagger]:
    """The nine taggers in profile order: slot, app, channel, OS, network, carrier,
    keywords, region, business area."""
    return [
        ad_slot_tagger(), app_tagger(apps_untrimmed), channel_tagger(), os_tagger(),
        network_tagger(), carrier_tagger(), keyword_tagger(stop_words), region_tagger(),
        area_tagger(areas),
    ]


def _internal(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("__")]


def tag_events(log: DataFrame, taggers: Sequence[Tagger], keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """``keep`` columns plus ``tags``: every tagger's tags for the row, concatenated in order."""
    needed = list(dict.fromkeys([*keep, *[c for t in taggers for c in t.columns]]))
    df = log.select(*needed)
    for t in taggers:
        df = t.prepare(df)
    tags = F.concat(*[F.coalesce(t.tags(), empty_tags()) for t in taggers]) if taggers else empty_tags()
    return df.select(*keep, tags.alias("tags"))


def tag_occurrences(log: DataFrame, taggers: Sequence[Tagger]) -> DataFrame:
    """``tag, occurrences``: how often each tag text is produced over all rows.

    The explode feeds a partial aggregate, so a frequent tag is pre-counted in every task.
    """
    tagged = tag_events(log, taggers, keep=())
    return (tagged.select(F.explode("tags").alias("tag"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences")))
