"""Lookup joins above the broadcast bound, and geocoding through a resolver function."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from adlens.operators import geo as G
from adlens.operators.joins import lookup_join, mark_listed
from adlens.plans import reports as P
from adlens.plans.sql import reference_sql
from tests.compare import assert_same, duckdb_over


def test_salted_lookup_join_matches_broadcast(spark):
    big = spark.createDataFrame([(i, f"k{i % 3}") for i in range(500)] + [(900, None), (901, "zz")], "i int, k string")
    small = spark.createDataFrame([("k0", "A"), ("k1", "B"), ("k2", None)], "k string, v string")
    broadcast = sorted(map(tuple, lookup_join(big, small, ["k"]).collect()), key=str)
    salted = lookup_join(big, small, ["k"], max_broadcast_rows=0, salt_buckets=7)
    assert sorted(map(tuple, salted.collect()), key=str) == broadcast
    assert salted.count() == big.count()
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "__salt" in plan and "ResolvedHint (strategy=broadcast)" not in salted._jdf.queryExecution().toString()


def test_wide_rows_are_not_broadcast(spark):
    big = spark.createDataFrame([(i, f"k{i % 3}") for i in range(90)], "i int, k string")
    small = spark.createDataFrame([("k0", "A" * 5000), ("k1", "B" * 5000)], "k string, v string")
    joined = lookup_join(big, small, ["k"], max_broadcast_bytes=9_000)
    assert "__salt" in joined._jdf.queryExecution().toString()
    assert joined.where(F.length("v") == 5000).count() == 60 and joined.count() == 90


def test_every_listed_key_is_marked_and_few_others(spark):
    rows = spark.range(-5_000, 5_000).select(F.col("id").cast("int").alias("k"), F.lit("text").alias("v")).union(spark.sql("select null, 'none'"))
    listed = spark.range(-5_000, 5_000, 10).withColumnRenamed("id", "of")
    marked = mark_listed(rows, "k", listed, "flag")
    assert marked.columns == ["k", "v", "flag"] and marked.count() == 10_001
    found = {r["k"] for r in marked.where("flag").collect()}
    assert set(range(-5_000, 5_000, 10)) <= found and len(found) < 1_050
    assert mark_listed(rows, "k", listed.limit(0), "flag").where("not flag").count() == 10_001


def test_app_report_through_the_salted_join(spark, sf001, monkeypatch):
    import adlens.operators.enrich as enrich
    original = enrich.lookup_join
    monkeypatch.setattr(enrich, "lookup_join", lambda *a, **k: original(*a, **{**k, "max_broadcast_rows": 0}))
    assert_same(P.app_report(spark, sf001), duckdb_over(sf001), reference_sql("app_report"))


def test_resolver_called_only_for_points_without_an_ok_reply(spark):
    # Coordinates and replies below are made up for the test.
    points = spark.createDataFrame([("121.5", "31.2"), ("100.1", "20.2"), ("90.0", "45.0")], "long string, lat string")
    when = dt.datetime(2026, 11, 8, 0, 0, 0)
    ok_body = '{"status": 0, "result": {"formatted_address": "A", "business": "North", "pois": []}}'
    responses = spark.createDataFrame(
        [("121.5", "31.2", 200, ok_body, when), ("100.1", "20.2", 500, None, when)],
        "lng string, lat string, http_status int, body string, fetched_at timestamp")

    calls = spark.sparkContext.accumulator(0)

    def resolver(frame: pd.DataFrame) -> pd.DataFrame:
        calls.add(len(frame))
        return pd.DataFrame({
            "lng": frame["long"], "lat": frame["lat"], "http_status": 200,
            "body": ['{"status": 0, "result": {"business": "Fetched", "pois": []}}'] * len(frame),
            "fetched_at": pd.Timestamp("2026-11-09 00:00:00"),
        })

    fetched = G.fetch_missing_replies(points, responses, resolver, batches=3)
    assert sorted((r.lng, r.lat) for r in fetched.collect()) == [("100.1", "20.2"), ("90.0", "45.0")]
    chosen = G.geocode_points(points, responses, resolver, batches=3)
    before = calls.value
    assert chosen.where(F.col("ok")).count() == 3
    assert chosen.count() == 3
    assert calls.value == before
    areas = {(r.long, r.lat): r.areas for r in G.build_area_dictionary(points, responses, resolver).collect()}
    assert sorted(areas.values()) == [["Fetched"], ["Fetched"], ["North"]]


def test_shuffle_fallback_matches_broadcast(spark):
    big = spark.createDataFrame([(i, f"k{i % 5}") for i in range(300)] + [(900, None)], "i int, k string")
    small = spark.createDataFrame([("k0", "A"), ("k1", "B"), ("k3", "C")], "k string, v string")
    expected = sorted(map(tuple, lookup_join(big, small, ["k"], "inner").collect()), key=str)
    got = lookup_join(big, small, ["k"], "inner", max_broadcast_rows=0, fallback="shuffle")
    assert sorted(map(tuple, got.collect()), key=str) == expected
