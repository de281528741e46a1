"""Taggers: reference SQL comparisons and hand-worked rows."""

import pytest

from adlens.operators import tags as T
from adlens.plans import tags as P
from adlens.schema import LOG_SCHEMA

JOBS = [
    "ad_slot_tags", "app_tags", "channel_tags", "os_tags", "network_tags", "carrier_tags",
    "keyword_tags", "region_tags", "area_tags", "read_stop_words", "build_app_dictionary",
    "app_dictionary_untrimmed", "app_dictionary_conflicts", "keyword_trends",
]


def _log(spark, rows):
    names = LOG_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LOG_SCHEMA)


def _tags(spark, rows, taggers):
    return [r.tags for r in T.tag_events(_log(spark, rows), taggers).orderBy("sessionid").collect()]


def test_hand_worked_tags(spark):
    apps = spark.createDataFrame([("a1", "Reader")], "appid string, appname string")
    words = spark.createDataFrame([("the",)], "word string")
    rows = [
        {"sessionid": "01", "adspacetype": 9, "adspacetypename": "banner"},
        {"sessionid": "02", "adspacetype": 12, "adspacetypename": ""},
        {"sessionid": "03", "adspacetype": 0, "adspacetypename": "banner"},
    ]
    assert _tags(spark, rows, [T.ad_slot_tagger()]) == [["LC 9", "LN banner"], ["LN 12"], ["LN banner"]]
    rows = [{"sessionid": f"0{i}", "appid": a, "appname": n}
            for i, (a, n) in enumerate([("a1", ""), ("a1", "Welcome"), ("a1", "News"), ("zz", ""), ("a1", None)])]
    assert _tags(spark, rows, [T.app_tagger(apps)]) == [["APP Reader"], ["APP Reader"], ["APP News"], ["APP 未知"],
                                                       ["APP Reader"]]
    rows = [{"sessionid": "1", "adplatformproviderid": 0, "client": 2, "networkmannername": "WIFI", "ispname": "联通"},
            {"sessionid": "2", "adplatformproviderid": 7, "client": 9, "networkmannername": "Wifi", "ispname": ""}]
    taggers = [T.channel_tagger(), T.os_tagger(), T.network_tagger(), T.carrier_tagger()]
    assert _tags(spark, rows, taggers) == [["CN 0", "IOS D00010002", "WIFI", "联通 D00030002"],
                                           ["CN 7", "其他 D00010004", "其他 D00020005", "其他 D00030004"]]
    rows = [{"sessionid": "1", "keywords": "tea|the||tea|exactlyten|elevenchars| |\t"},
            {"sessionid": "2", "keywords": "\U0001F600" * 6},
            {"sessionid": "3", "keywords": "\U0001F600" * 5 + "|The"},
            {"sessionid": "4", "keywords": None}]
    expected = [["K tea", "K tea", "K exactlyten"], [], ["K " + "\U0001F600" * 5, "K The"], []]
    assert _tags(spark, rows, [T.keyword_tagger(words)]) == expected
    many = words.union(spark.range(60_000).selectExpr("concat('w', id)"))
    assert _tags(spark, rows + [{"sessionid": "5", "keywords": "w7|w60000|w59999"}], [T.keyword_tagger(many)]) == expected + [["K w60000"]]
    rows = [{"sessionid": "1", "provincename": "P1", "cityname": "\t"},
            {"sessionid": "2", "provincename": "　", "cityname": "C1 "}]
    assert _tags(spark, rows, [T.region_tagger()]) == [["ZP P1"], ["ZC C1 "]]


def test_tag_order_follows_tagger_list(spark):
    rows = [{"sessionid": "1", "adspacetype": 3, "client": 1, "provincename": "P", "keywords": "k"}]
    words = spark.createDataFrame([], "word string")
    got = _tags(spark, rows, [T.region_tagger(), T.keyword_tagger(words), T.ad_slot_tagger(), T.os_tagger()])
    assert got == [["ZP P", "K k", "LC 3", "Android D00010001"]]
