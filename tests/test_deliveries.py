"""The nightly reports and the geocoding backlog: what they return and what they store."""

import os

import pytest
from pyspark.sql import functions as F

from adlens.operators import geo as G
from adlens.plans import geo, nightly
from adlens.sources import raw_log as RL
from adlens.sources import sinks as K
from adlens.sources.tables import read_log, read_table
from tests.compare import  rows_of_spark


def test_every_report_reaches_its_outputs_in_its_mode(spark, data_root, scratch, monkeypatch):
    base = os.path.join(data_root, "sf0.001")
    tables = []
    monkeypatch.setattr(K, "write_report_jdbc", lambda report, url, table, mode, props: tables.append((table, mode, report.count())))
    for _ in range(2):
        result = nightly.nightly_reports(spark, base, scratch, "jdbc:made-up:")
    rows = {r.report: r["count"] for r in result.groupBy("report").count().collect()}
    assert set(rows) == set(nightly.REPORT_KEYS)
    lines = read_table(spark, base, "raw_log")
    assert spark.read.parquet(f"{scratch}/log").dtypes == RL.parse_log(lines).dtypes
    assert spark.read.parquet(f"{scratch}/log").count() == RL.parse_log(lines).count()
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 2 * RL.quarantine(lines).count()
    assert K.read_lookup_table(spark, f"{scratch}/app_lookup", ["appid"]).count() > 0
    for name, table, json_mode, jdbc_mode in nightly.REPORT_SINKS:
        written = spark.read.json(f"{scratch}/reports/{table}")
        assert written.count() == rows[name] * (2 if json_mode == "append" else 1)
        assert tables.count((table, jdbc_mode, rows[name])) == 2
    text = [r.value for r in spark.read.text(f"{scratch}/reports/location_text").collect()]
    assert len(text) == rows["region_report_exclusive"] and all(line.count(",") >= 10 for line in text)


def test_the_backlog_shrinks_to_the_points_without_an_answer(spark, sf001, scratch):
    asked = []
    service = G.recorded_geocoder(read_table(spark, sf001, "geo_service"), "2026-11-08 00:00:00")

    def ask(points):
        asked.append(points.count())
        return service(points)

    log, responses = read_log(spark, sf001), read_table(spark, sf001, "geo_responses")
    before = G.current_areas(read_table(spark, sf001, "area_cache"))
    for _ in range(2):  # a repeated run replaces its own replies
        found = geo.work_off_backlog(spark, log, responses, ask, before, scratch, "2026-11-08 00:00:00")
    points = G.distinct_points(log)
    assert asked == [G.ungeocoded_points(points, responses).count()] * 2
    replies = geo.stored_replies(spark, scratch).drop("run_ts")
    assert replies.select("lng", "lat").distinct().count() == replies.count() > 0
    left = G.ungeocoded_points(points, responses.unionByName(replies.select(*responses.columns))).select("long", "lat")
    assert rows_of_spark(left) == rows_of_spark(found.where(~F.col("ok")).select("long", "lat"))
    areas = K.read_lookup_table(spark, f"{scratch}/areas", ["geohash"])
    assert areas.groupBy("geohash").count().where("count > 1").count() == 0
    new = found.where("ok").select("geohash").distinct()
    assert new.count() > 0 and new.join(areas, "geohash", "left_anti").count() == 0
    assert areas.count() == before.select("geohash").union(new).distinct().count()
