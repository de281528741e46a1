"""The command line runner and reading compressed raw log text."""

import bz2
import os

from adlens.__main__ import jobs, main
from adlens.schema import LOG_FIELDS
from adlens.sources import raw_log as RL


def test_every_job_is_listed():
    names = set(jobs())
    assert {"region_report", "unified_profiles", "ingest_raw_log", "stream_region_funnel", "tag_events"} <= names
    assert "side_inputs" not in names and "tagged_ids" in names


def test_run_writes_a_job_result(spark, sf001, scratch):
    out = os.path.join(scratch, "carrier")
    assert main(["run", "carrier_report", "--data", sf001, "--out", out, "--format", "json"]) == 0
    from adlens.plans.reports import carrier_report
    assert spark.read.json(out).count() == carrier_report(spark, sf001).count()


def test_bzip2_lines_are_parsed(spark, scratch):
    # A made-up log line: every field set to its position, so the typed values are checkable.
    fields = []
    for i, (_, kind) in enumerate(LOG_FIELDS):
        fields.append(str(i) if kind != "string" else f"s{i}")
    good = ",".join(fields)
    short = ",".join(fields[:40])
    path = os.path.join(scratch, "dt=2026-11-01", "hour=00")
    os.makedirs(path)
    with bz2.open(os.path.join(path, "p000.log.bz2"), "wt", encoding="utf-8") as f:
        f.write("\n".join([good, short, good + ",extra", ""]) + "\n")
    lines = RL.read_raw_lines(spark, os.path.join(scratch, "dt=*", "hour=*", "*.bz2"))
    rows = RL.parse_log(lines).collect()
    assert len(rows) == 2
    assert rows[0]["advertisersid"] == 1 and rows[0]["adprice"] == 9.0 and rows[0]["sessionid"] == "s0"
    assert all(r["source_file"].endswith("p000.log.bz2") for r in lines.collect())
    assert [(r.line_no, r.field_count) for r in RL.quarantine(lines).orderBy("line_no").collect()] == [(2, 40), (4, 1)]


def test_line_numbers_across_splits(spark, scratch):
    # Made-up lines whose text is their own line number, in two files read as many splits.
    for name, count in (("a.txt", 3000), ("b.txt", 1200)):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write("\n".join(f"{i:06d}" for i in range(1, count + 1)) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = RL.read_raw_lines(spark, os.path.join(scratch, "*.txt"))
        assert lines.rdd.getNumPartitions() > 4
        spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")  # later reads may split files differently
        got = lines.select("*").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(got) == 4200
    assert all(int(r.line) == r.line_no for r in got)
