"""Streaming jobs: many small batches, restarts from the checkpoint, and replayed batches."""

import os
from adlens.plans.tags import default_taggers
from adlens.sources.tables import read_log
from adlens.sources.versioned import KeyedResultTable


def _split_log(spark, base, folder, parts=6, where=None):
    log = read_log(spark, base)
    if where is not None:
        log = log.where(where)
    log.repartition(parts).write.mode("append").parquet(folder)


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    table = KeyedResultTable(spark, os.path.join(scratch, "t"), ["k"])
    b0 = spark.createDataFrame([("a", 1), (None, 2)], "k string, n long")
    b1 = spark.createDataFrame([("a", 5), ("b", 1)], "k string, n long")
    table.merge(b0, 0)
    table.merge(b1, 1)
    table.merge(b1, 1)
    b2 = spark.createDataFrame([(None, 9)], "k string, n long")
    table.merge(b2, 2)
    assert sorted((tuple(r) for r in table.read().collect()), key=str) == sorted([("a", 5), ("b", 1), (None, 9)], key=str)
    assert sorted((tuple(r) for r in table.read(1).collect()), key=str) == sorted([("a", 5), ("b", 1), (None, 2)], key=str)


def test_change_log_replay_and_null_keys(spark, scratch):
    from adlens.sources.versioned import KeyedChangeLog
    table = KeyedChangeLog(spark, os.path.join(scratch, "log"), ["k"])
    assert table.read() is None
    table.merge(spark.createDataFrame([("a", 1), (None, 2)], "k string, n long"), 0)
    b1 = spark.createDataFrame([("a", 5), ("b", 1)], "k string, n long")
    table.merge(b1, 1)
    table.merge(b1, 1)
    table.merge(spark.createDataFrame([(None, 9)], "k string, n long"), 2)
    expected = sorted([("a", 5), ("b", 1), (None, 9)], key=str)
    assert sorted((tuple(r) for r in table.read().collect()), key=str) == expected
    table.merge(spark.createDataFrame([("b", 7)], "k string, n long"), 3)
    assert sorted((tuple(r) for r in table.read().collect()), key=str) == sorted([("a", 5), ("b", 7), (None, 9)], key=str)


def test_streams_over_an_empty_log(spark, scratch):
    from adlens.plans import streams
    from adlens.schema import LOG_SCHEMA
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(os.path.join(scratch, "ad_log.parquet"))
    region = streams.stream_region_funnel(spark, scratch)
    assert region.count() == 0 and region.columns[:2] == ["provincename", "cityname"]
    assert streams.stream_hourly_funnel(spark, scratch).count() == 0


def test_old_versions_of_this_run_are_pruned(spark, scratch):
    path = os.path.join(scratch, "t")
    earlier = KeyedResultTable(spark, path, ["k"], keep_versions=None)
    earlier.merge(spark.createDataFrame([("a", 1)], "k string, n long"), 0)
    table = KeyedResultTable(spark, path, ["k"], keep_versions=2)
    for i in range(1, 6):
        table.merge(spark.createDataFrame([("a", i), (f"k{i}", i)], "k string, n long"), i)
    assert table.versions() == [0, 4, 5]
    assert sorted(map(tuple, table.read().collect())) == [("a", 5), ("k1", 1), ("k2", 2), ("k3", 3), ("k4", 4), ("k5", 5)]
