"""Raw-line ingest and column cleaning: reference SQL comparisons and hand-worked values."""

import pytest
from pyspark.sql import functions as F

from adlens.functions import format_epoch_millis, parse_double, parse_int, request_time
from adlens.plans import cleaning as C
from adlens.plans import ingest as P
from adlens.plans.sql import reference_sql
from adlens.sources import raw_log as RL
from tests.compare import assert_same, duckdb_over

JOBS = [
    (P, "ingest_raw_log"), (P, "ingest_quarantine"), (P, "ingest_parse_report"), (P, "late_rows_report"),
    (C, "clean_decimal_map"), (C, "format_epoch_millis"), (C, "substitute_params"), (C, "enrich_app_names"),
]


@pytest.mark.parametrize("module,name", JOBS)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, request, module, name, which):
    base = request.getfixturevalue(which)
    assert_same(getattr(module, name)(spark, base), duckdb_over(base), reference_sql(name))


def test_number_parsing(spark):
    cases = ["12", "+7", "", "abc", "1.5", "2147483648", " 12 ", "1\r", "1e3", "1.5d", "nan", "inf", "NaN",
             "-Infinity", None, "１２"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [tuple(r) for r in df.select(parse_int(F.col("s")), parse_double(F.col("s"))).collect()]
    ints = [g[0] for g in got]
    assert ints == [12, 7, None, None, None, None, None, None, None, None, None, None, None, None, None, None]
    doubles = [g[1] for g in got]
    assert doubles[:10] == [12.0, 7.0, None, None, 1.5, 2147483648.0, 12.0, 1.0, 1000.0, 1.5]
    assert doubles[10] is None and doubles[11] is None
    assert doubles[12] != doubles[12] and doubles[13] == float("-inf")
    assert doubles[14] is None and doubles[15] is None


def test_line_width_rules(spark):
    def line(n):
        return ",".join(["1"] * n)
    rows = [("f", 1, line(84)), ("f", 2, line(84) + ","), ("f", 3, line(90)), ("f", 4, ""),
            ("f", 5, '"a,b",' + line(84))]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    kept = RL.parse_log(lines)
    assert kept.count() == 3
    assert [(r.line_no, r.field_count) for r in RL.quarantine(lines).orderBy("line_no").collect()] == [(1, 84), (4, 1)]
    shifted = kept.where(F.col("sessionid") == '"a').collect()
    assert shifted and shifted[0]["advertisersid"] == 0


def test_request_time_and_epoch_formatting(spark):
    df = spark.createDataFrame([("2026-11-01 10:11:12",), ("2026-02-30 10:00:00",), ("2026/11/01 10:00:00",),
                                ("",), (None,), ("2026-11-01 10:00:60",)], "s string")
    got = [r[0] for r in df.select(request_time(F.col("s")).cast("string")).collect()]
    assert got == ["2026-11-01 10:11:12", None, None, None, None, None]
    ms = spark.createDataFrame([("0",), ("",), ("-1",), ("1793491223825",), ("abc",), (None,), ("+1000",)], "s string")
    got = [r[0] for r in ms.select(format_epoch_millis(F.col("s"))).collect()]
    assert got == ["1970-01-01 00:00:00", "", "1969-12-31 23:59:59", "2026-11-01 00:00:23", None, None,
                   "1970-01-01 00:00:01"]


def test_epoch_formatting_ignores_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        df = spark.createDataFrame([("1793491223825",)], "s string")
        assert df.select(format_epoch_millis(F.col("s"))).first()[0] == "2026-11-01 00:00:23"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_parsing_jobs_agree_with_and_without_ansi_mode(spark, odd_dir):
    from adlens.plans import geo, ingest, reports
    from tests.compare import rows_of_spark
    jobs = [ingest.ingest_raw_log, ingest.ingest_parse_report, C.clean_decimal_map, C.format_epoch_millis,
            C.substitute_params, geo.bounding_box_rows, geo.assign_geohash, reports.hourly_funnel]
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = [rows_of_spark(job(spark, odd_dir)) for job in jobs]
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = [rows_of_spark(job(spark, odd_dir)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    for job, a, b in zip(jobs, strict, lenient):
        assert a == b, job.__name__


def test_epoch_times_of_any_year(spark):
    day = 86_400_000
    cases = {
        "0": "1970-01-01 00:00:00", "-1": "1969-12-31 23:59:59", "+951782399999": "2000-02-28 23:59:59", "951782400000": "2000-02-29 00:00:00",
        "253402300799999": "9999-12-31 23:59:59", "253402300800000": "10000-01-01 00:00:00", "-62135596800000": "0001-01-01 00:00:00",
        "-62135596800001": "0000-12-31 23:59:59", str(146_097 * 1000 * day + 3_661_000): "401970-01-01 01:01:01",
        "9223372036854775807": "292278994-08-17 07:12:55", "-9223372036854775808": "-292275055-05-16 16:47:04",
        "9223372036854775808": None, "": "", " 1": None, "1.5": None, "x": None,
    }
    rows = spark.createDataFrame([(c,) for c in cases], "t string").select("t", format_epoch_millis(F.col("t")).alias("v")).collect()
    assert {r.t: r.v for r in rows} == cases
