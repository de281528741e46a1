"""Sinks: round trips in each save mode."""

import os

from adlens.plans import reports as R
from adlens.sources import sinks as K


def test_json_round_trip_append_and_overwrite(spark, sf001, scratch):
    report = R.carrier_report(spark, sf001)
    path = os.path.join(scratch, "carrier")
    K.write_report_json(report, path, "append")
    K.write_report_json(report, path, "append")
    assert spark.read.json(path).count() == 2 * report.count()
    K.write_report_json(report, path, "overwrite", single_file=True)
    back = spark.read.schema(report.schema).json(path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()), key=str)


def test_jdbc_round_trip(spark, sf001):
    report = R.device_type_report(spark, sf001)
    url = "jdbc:derby:memory:adlens_reports;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    K.write_report_jdbc(report, url, "equipment", "overwrite", props)
    K.write_report_jdbc(report, url, "equipment", "append", props)
    assert K.read_report_jdbc(spark, url, "equipment", props).count() == 2 * report.count()
    K.write_report_jdbc(report, url, "equipment", "overwrite", props)
    assert K.read_report_jdbc(spark, url, "equipment", props).count() == report.count()


def test_text_report_lines(spark):
    row = ("P1", None, 3, 2, 1, 1, 0, 1.5, 0.25, 4, 5)
    df = spark.createDataFrame([row], "provincename string, cityname string, raw_requests bigint, "
                               "valid_requests bigint, ad_requests bigint, bids bigint, wins bigint, "
                               "dsp_spend double, dsp_cost double, impressions bigint, clicks bigint")
    assert K.text_report_lines(df).first()[0] == "P1,null,3.0,2.0,1.0,1.0,0.0,1.5,0.25,4.0,5.0"


def test_lookup_table_upserts_keep_old_versions(spark, scratch):
    path = os.path.join(scratch, "apps")
    v0 = spark.createDataFrame([("a", "A"), ("b", "B")], "appid string, appname string")
    v1 = spark.createDataFrame([("b", "B2"), ("c", "C")], "appid string, appname string")
    assert K.upsert_lookup_table(spark, path, ["appid"], v0) == 0
    assert K.upsert_lookup_table(spark, path, ["appid"], v1) == 1
    latest = dict(map(tuple, K.read_lookup_table(spark, path, ["appid"]).collect()))
    assert latest == {"a": "A", "b": "B2", "c": "C"}
    assert dict(map(tuple, K.read_lookup_table(spark, path, ["appid"], 0).collect())) == {"a": "A", "b": "B"}


def test_profile_snapshot_replaces_only_its_run(spark, scratch):
    path = os.path.join(scratch, "profiles")
    p1 = spark.createDataFrame([("TM: 1", "K x,1")], "profile_id string, text string")
    p2 = spark.createDataFrame([("TM: 2", "K y,2")], "profile_id string, text string")
    K.write_profile_snapshot(p1, path, "2026-11-07 00:00:00")
    K.write_profile_snapshot(p1, path, "2026-11-08 00:00:00")
    K.write_profile_snapshot(p2, path, "2026-11-08 00:00:00")
    got = sorted(map(tuple, K.read_profile_snapshots(spark, path).collect()))
    assert got == [("2026-11-07 00:00:00", "TM: 1", "K x,1"), ("2026-11-08 00:00:00", "TM: 2", "K y,2")]


def test_partitioned_log_prunes_days(spark, odd_dir, scratch):
    from pyspark.sql import functions as F

    from adlens.functions.times import request_time
    from adlens.sources.tables import read_log
    log = read_log(spark, odd_dir).withColumn("day", F.to_date(request_time(F.col("requestdate"))).cast("string"))
    path = os.path.join(scratch, "log")
    K.write_log(log, path, partition_by=["day"])
    back = spark.read.parquet(path).where(F.col("day") == "2026-11-03")
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert back.count() == log.where(F.col("day") == "2026-11-03").count() > 0
