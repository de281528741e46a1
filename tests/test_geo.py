"""Geo enrichment: reference SQL comparisons and hand-worked cells and replies."""

import pytest
from pyspark.sql import functions as F

from adlens.functions.geohash import geohash
from adlens.operators import geo as G

GEO_JOBS = [
    "bounding_box_rows", "distinct_points", "assign_geohash", "extract_areas", "geocode_points",
    "ungeocoded_points", "build_area_dictionary", "merge_area_dictionary", "enrich_areas",
    "area_funnel",
]


def test_geohash_cells(spark):
    points = [
        (121.4737, 31.2304, "wtw3sjq6"),
        (121.47371, 31.23041, "wtw3sjq6"),
        (90.0, 45.0, "y0000000"),
        (73.0, 3.0, "t8ecj4hu"),
        (136.0, 54.0, "z18eny2h"),
        (10.40744, 57.64911, "u4pruydq"),
        (180.0, 90.0, "zzzzzzzz"),
        (-180.0, -90.0, "00000000"),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in points] + [(None, 1.0)], "lon double, lat double")
    got = [r[0] for r in df.select(geohash(F.col("lon"), F.col("lat"))).collect()]
    assert got == [c for _, _, c in points] + [None]


def test_service_box_bounds(spark):
    rows = [("121.5", "31.2", True, True), ("136", "54", False, True), (" 73 ", "3", True, True),
            ("n/a", "31", False, False), ("", "31", False, False), (None, "31", False, False),
            ("72.9", "30", False, False), ("1e2", "30", False, False)]
    df = spark.createDataFrame([(a, b) for a, b, _, _ in rows], "long string, lat string")
    got = df.select(G.in_service_box(F.col("long"), F.col("lat")),
                    G.in_service_box(F.col("long"), F.col("lat"), lat_max_inclusive=True)).collect()
    assert [tuple(r) for r in got] == [(a, b) for _, _, a, b in rows]


def test_reply_decoding(spark):
    # Replies below are made up for the test.
    body = '{"status": 0, "result": {"formatted_address": "Main St, X", "business": "%s", "pois": %s}}'
    rows = [
        (200, body % ("North,Docks", "[]")),
        (200, "cb&&cb(" + body % ("", '[{"tag": "food;cafe"}, {"tag": ""}, {"tag": "food;cafe"}]') + ")"),
        (200, body % ("", "[]")),
        (200, '{"status": 1}'),
        (500, body % ("North", "[]")),
        (200, '{"status": 0, "resu'),
        (200, None),
    ]
    df = spark.createDataFrame(rows, "http_status int, body string")
    ok, address, areas = G.decode_reply(F.col("http_status"), F.col("body"))
    got = [tuple(r) for r in df.select(ok, address, areas).collect()]
    assert got == [
        (True, "Main St; X", ["North", "Docks"]),
        (True, "Main St; X", ["food", "cafe"]),
        (True, "Main St; X", []),
        (False, None, []),
        (False, None, []),
        (False, None, []),
        (False, None, []),
    ]


def test_packed_area_entries(spark):
    df = spark.createDataFrame([("Main St|North;;Docks",), ("|",), ("Main St|",), ("NoPipe",)], "packed string")
    address, areas = G.split_packed(F.col("packed"))
    got = [tuple(r) for r in df.select(address, areas).collect()]
    assert got == [("Main St", ["North", "Docks"]), (None, []), ("Main St", []), ("NoPipe", [])]
