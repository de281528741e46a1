"""The nightly run writes every output in its save mode."""

import os

from adlens.plans.nightly import REPORT_SINKS, run_nightly_on_folder
from adlens.sources import raw_log as RL
from adlens.sources import sinks as K
from adlens.sources.tables import read_table


def test_nightly_run_twice(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    url = "jdbc:derby:memory:adlens_nightly;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for run_ts in ("2026-11-07 00:00:00", "2026-11-08 00:00:00"):
        out = run_nightly_on_folder(spark, base, scratch, run_ts, jdbc_url=url, jdbc_properties=props)
    lines = read_table(spark, base, "raw_log")
    assert spark.read.parquet(out.log).count() == RL.parse_log(lines).count()
    assert spark.read.parquet(out.quarantine).count() == 2 * RL.quarantine(lines).count()
    for name, table, json_mode, jdbc_mode in REPORT_SINKS:
        single = spark.read.json(out.reports[name]).count()
        rows = K.read_report_jdbc(spark, url, table, props).count()
        per_run = single if json_mode == "overwrite" else single // 2
        assert rows == (per_run if jdbc_mode == "overwrite" else 2 * per_run)
    snapshots = K.read_profile_snapshots(spark, out.profiles)
    assert sorted(r.run_ts for r in snapshots.select("run_ts").distinct().collect()) == [
        "2026-11-07 00:00:00", "2026-11-08 00:00:00"]
    unified = spark.read.parquet(out.unified_profiles)
    assert unified.select("run_ts").distinct().count() == 2


def test_area_dictionary_refresh_keeps_versions(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from adlens.plans import geo
    from adlens.sources.sinks import read_lookup_table
    path = os.path.join(scratch, "areas")
    assert geo.refresh_area_dictionary(spark, sf001, path) == 1
    assert geo.refresh_area_dictionary(spark, sf001, path) == 2
    first = read_lookup_table(spark, path, ["geohash"], 0)
    latest = read_lookup_table(spark, path, ["geohash"])
    merged = geo.merge_area_dictionary(spark, sf001)
    assert latest.count() == merged.count()
    assert first.count() == geo._areas(spark, sf001).count()
    fresh = merged.where(F.col("from_lookup")).select("geohash", "address", "areas")
    assert fresh.exceptAll(latest).count() == 0


def test_nightly_run_from_delivered_files(spark, data_root, scratch):
    import bz2

    from adlens.operators.reports import app_report, region_report_exclusive
    from adlens.plans.nightly import run_nightly
    from adlens.sources.dictionaries import app_dictionary, read_text_lines
    base = os.path.join(data_root, "sf0.001")
    raw = read_table(spark, base, "raw_log").orderBy("source_file", "line_no").collect()
    landing = os.path.join(scratch, "landing")
    files = {}
    for r in raw:
        files.setdefault(r.source_file, []).append(r.line)
    for i, (name, lines) in enumerate(sorted(files.items())):
        folder = os.path.join(landing, os.path.dirname(name))
        os.makedirs(folder, exist_ok=True)
        with bz2.open(os.path.join(folder, f"p{i:03d}.log.bz2"), "wt", encoding="utf-8", newline="\n") as f:
            f.write("\n".join(lines) + "\n")
    dictionary = os.path.join(scratch, "apps.txt")
    apps = read_table(spark, base, "app_lines").orderBy("line_no").collect()
    with open(dictionary, "w", encoding="utf-8", newline="\n") as f:
        f.write("\n".join(r.line for r in apps) + "\n")
    lines = RL.read_raw_lines(spark, os.path.join(landing, "adlog", "dt=*", "hour=*", "*.bz2"))
    side = os.path.join(scratch, "side")  # holds no app dictionary: the delivered one is used throughout
    for name in ("stop_words", "area_cache"):
        read_table(spark, base, name).write.parquet(os.path.join(side, f"{name}.parquet"))
    out = run_nightly(spark, lines, read_text_lines(spark, dictionary), side, os.path.join(scratch, "out"),
                      "2026-11-08 00:00:00")
    log = RL.parse_log(read_table(spark, base, "raw_log"))

    def without_money(report):  # sums of fractions depend on the order of the rows
        return sorted(r.start for r in report.selectExpr("slice(split(value, ','), 1, 7) AS start").collect())

    assert without_money(spark.read.text(out.region_text)) == without_money(K.text_report_lines(region_report_exclusive(log)))
    names = app_dictionary(read_table(spark, base, "app_lines"), trim=True)
    written = {r.asDict().get("appname"): r.raw_requests for r in spark.read.json(out.reports["app_report"]).collect()}
    assert written == {r.appname: r.raw_requests for r in app_report(log, names).collect()}
