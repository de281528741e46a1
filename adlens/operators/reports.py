"""Funnel reports: a choice of grouping keys and labels over one funnel definition.

Each report reads only its keys and the nine funnel inputs, so the Parquet scan is pruned
to those columns, and aggregates once with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.times import request_hour as _request_hour
from adlens.functions.times import request_time
from adlens.operators.enrich import fill_app_name, replace_app_name
from adlens.operators.funnel import (
    EXCLUSIVE, FUNNEL_INPUTS, INDEPENDENT, MEASURES, funnel, funnel_measures,
)

# Labels of the device type codes: 1 phone, 2 tablet, 3 other.
DEVICE_TYPE_LABELS = {1: "手机", 2: "平板", 3: "其他"}

# Labels of the client codes: 1 Android, 2 iOS, 3 Windows Phone.
OS_LABELS = {1: "Android", 2: "IOS", 3: "WP"}


def _label(code: str, labels: dict[int, str]):
    expr = None
    for value, text in labels.items():
        expr = (F.when if expr is None else expr.when)(F.col(code) == value, F.lit(text))
    return expr


def _report(log: DataFrame, keys: list[str], kind: str = INDEPENDENT) -> DataFrame:
    return funnel(log.select(*keys, *FUNNEL_INPUTS), keys, kind)


def region_report(log: DataFrame) -> DataFrame:
    return _report(log, ["provincename", "cityname"])


def region_report_exclusive(log: DataFrame) -> DataFrame:
    return _report(log, ["provincename", "cityname"], EXCLUSIVE)


def carrier_report(log: DataFrame) -> DataFrame:
    return _report(log, ["ispname"])


def network_report(log: DataFrame) -> DataFrame:
    return _report(log, ["networkmannername"])


def channel_report(log: DataFrame) -> DataFrame:
    return _report(log, ["adplatformproviderid"])


def ad_slot_report(log: DataFrame) -> DataFrame:
    return _report(log, ["adspacetype", "adspacetypename"])


def app_id_report(log: DataFrame) -> DataFrame:
    return _report(log, ["appid"])


def device_type_report(log: DataFrame) -> DataFrame:
    """By raw ``devicetype`` code; unmapped codes keep their own row with a NULL label."""
    r = _report(log, ["devicetype"])
    return r.select("devicetype", _label("devicetype", DEVICE_TYPE_LABELS).alias("device_type_name"),
                    *MEASURES)


def os_report(log: DataFrame) -> DataFrame:
    """By raw ``client`` code and ``device`` model, labelled with the OS name."""
    r = _report(log, ["client", "device"])
    return r.select("client", "device", _label("client", OS_LABELS).alias("os_name"), *MEASURES)


def app_report(log: DataFrame, apps: DataFrame) -> DataFrame:
    """By dictionary app name (every name replaced); dictionary misses form one NULL row."""
    named = replace_app_name(log.select("appid", *FUNNEL_INPUTS), apps)
    return funnel(named, ["appname"])


def app_report_exclusive(log: DataFrame, apps: DataFrame) -> DataFrame:
    """Exclusive funnel by app name, blank names filled from the dictionary."""
    named = fill_app_name(log.select("appid", "appname", *FUNNEL_INPUTS), apps)
    return funnel(named, ["appname"], EXCLUSIVE)


def request_day(log: DataFrame) -> DataFrame:
    return log.withColumn("day", F.to_date(request_time(F.col("requestdate"))))


def request_hour(log: DataFrame) -> DataFrame:
    return log.withColumn("hour", _request_hour(F.col("requestdate")))


def daily_funnel(log: DataFrame) -> DataFrame:
    """By request day; rows whose request time is unusable share the NULL day."""
    return funnel(request_day(log.select("requestdate", *FUNNEL_INPUTS)), ["day"])


def hourly_funnel(log: DataFrame) -> DataFrame:
    """By request hour (timestamp without time zone); late rows count in their own hour."""
    return funnel(request_hour(log.select("requestdate", *FUNNEL_INPUTS)), ["hour"])


def region_rollup(log: DataFrame) -> DataFrame:
    """City rows, a subtotal per province and a grand total, told apart by ``level``.

    ``grouping_id`` separates a subtotal from a stored NULL city, which plain NULL keys cannot.
    """
    keys = ["provincename", "cityname"]
    r = log.select(*keys, *FUNNEL_INPUTS).rollup(*keys).agg(
        F.grouping_id().alias("__gid"), *funnel_measures(INDEPENDENT))
    level = (F.when(F.col("__gid") == 0, "city").when(F.col("__gid") == 1, "province")
             .otherwise("total"))
    return r.select(level.alias("level"), *keys, *MEASURES)


def top_apps_by_spend(log: DataFrame, apps: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` dictionary app names with the highest independent spend.

    Ranked by spend descending, ties by name ascending; dictionary misses are left out.
    ``orderBy().limit()`` plans as a per-partition top-n merged once, so no full sort happens.
    """
    named = replace_app_name(log.select("appid", *FUNNEL_INPUTS), apps).where(F.col("appname").isNotNull())
    r = funnel(named, ["appname"]).select("appname", "dsp_spend", "impressions")
    order = [F.col("dsp_spend").desc(), F.col("appname").asc()]
    top = r.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "appname", "dsp_spend", "impressions")
