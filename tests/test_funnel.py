"""The two funnel definitions on hand-worked rows, and report invariants."""

from pyspark.sql import functions as F

from adlens.operators import reports as R
from adlens.operators.funnel import EXCLUSIVE, INDEPENDENT, MEASURES, funnel, funnel_totals
from adlens.sources.tables import read_log

COLUMNS = "requestmode int, processnode int, iseffective int, isbilling int, isbid int, iswin int, " \
          "adorderid int, winprice double, adpayment double"

ROWS = [
    (1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
    (1, 2, 0, 0, 0, 0, 0, 0.0, 0.0),
    (1, 3, 1, 1, 1, 1, 7, 2000.0, 1000.0),
    (1, 4, 0, 0, 0, 0, 0, 0.0, 0.0),
    (2, 0, 1, 1, 0, 1, 7, 3000.0, 1500.0),
    (3, 0, 1, 1, 0, 1, 0, 4000.0, 2000.0),
    (2, 0, 1, 1, 0, 0, 7, 5000.0, 2500.0),
    (3, 0, 0, 1, 1, 1, 7, 6000.0, 3000.0),
]

INDEPENDENT_ROWS = [
    (1, 0, 0, 0, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0), (1, 1, 1, 1, 1, 0, 0, 2, 1),
    (1, 1, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 1, 1, 0, 3, 1.5), (0, 0, 0, 0, 0, 0, 1, 4, 2),
    (0, 0, 0, 0, 0, 1, 0, 5, 2.5), (0, 0, 0, 0, 0, 0, 0, 0, 0),
]
EXCLUSIVE_ROWS = [
    (1, 0, 0, 0, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0), (1, 1, 1, 1, 0, 0, 0, 0, 0),
    (0, 0, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 1, 1, 0, 3, 1.5), (0, 0, 0, 0, 0, 0, 1, 4, 2),
    (0, 0, 0, 0, 0, 1, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0),
]


def _per_row(spark, kind):
    df = spark.createDataFrame([(i,) + r for i, r in enumerate(ROWS)], "i int, " + COLUMNS)
    return [tuple(r)[1:] for r in funnel(df, ["i"], kind).orderBy("i").collect()]


def test_hand_worked_rows(spark):
    assert _per_row(spark, INDEPENDENT) == INDEPENDENT_ROWS
    assert _per_row(spark, EXCLUSIVE) == EXCLUSIVE_ROWS
    df = spark.createDataFrame(ROWS, COLUMNS)
    assert tuple(funnel_totals(df, INDEPENDENT).first()) == (4, 3, 1, 1, 2, 2, 1, 14.0, 7.0)
    assert tuple(funnel_totals(df, EXCLUSIVE).first()) == (3, 2, 1, 1, 1, 2, 1, 7.0, 3.5)


def test_empty_log_gives_one_zero_row(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert tuple(funnel_totals(empty).first()) == (0, 0, 0, 0, 0, 0, 0, 0.0, 0.0)


def test_report_totals_equal_the_ungrouped_funnel(spark, odd_dir):
    log = read_log(spark, odd_dir)
    total = funnel_totals(log).first()
    for report in (R.region_report(log), R.os_report(log), R.hourly_funnel(log), R.device_type_report(log)):
        sums = report.agg(*[F.sum(m).alias(m) for m in MEASURES]).first()
        for m in MEASURES:
            assert abs(sums[m] - total[m]) < 1e-6


def test_reports_do_not_depend_on_partitioning(spark, odd_dir):
    log = read_log(spark, odd_dir)
    a = sorted(map(tuple, R.region_report(log).collect()), key=str)
    b = sorted(map(tuple, R.region_report(log.repartition(13)).collect()), key=str)
    assert [x[:9] for x in a] == [x[:9] for x in b]


def test_reports_read_only_the_columns_they_need(spark, odd_dir):
    plan = R.carrier_report(read_log(spark, odd_dir))._jdf.queryExecution().executedPlan().toString()
    scanned = plan.split("FileScan parquet [", 1)[1].split("]", 1)[0]
    fields = {f.split("#")[0] for f in scanned.split(",")}
    assert fields == {"ispname", "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
                      "adorderid", "winprice", "adpayment"}
