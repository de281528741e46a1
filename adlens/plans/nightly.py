"""The nightly batch run: ingest, dictionary upkeep, the funnel reports and the profiles.

Each step is an ordinary job from the other plan modules; this module only fixes their order,
their sinks and the save modes each report is usually written with.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import components as C
from adlens.operators import identity as I
from adlens.operators import profiles as Pr
from adlens.operators import reports as R
from adlens.operators.funnel import MEASURES
from adlens.plans.identity import tagged_ids
from adlens.session import RoundTables, scratch_path
from adlens.sources import raw_log as RL
from adlens.sources import sinks as K
from adlens.sources.dictionaries import app_dictionary
from adlens.sources.tables import read_table

# Report name, output table name, JSON save mode and relational save mode. Both app reports are known
# as ``media``; the one that takes every name from the dictionary has a table of its own here, so that
# neither overwrites the other.
REPORT_SINKS = [
    ("device_type_report", "equipment", "overwrite", "overwrite"),
    ("network_report", "network", "overwrite", "append"),
    ("carrier_report", "operator", "append", "append"),
    ("os_report", "os", "append", "append"),
    ("app_report_exclusive", "media", "overwrite", "append"),
    ("region_report", "location", "append", "append"),
    ("app_report", "media_by_dictionary", "overwrite", "append"),
]

# The key columns of each report and, where it has one, the column that labels its first key.
REPORT_KEYS = {
    "region_report": (["provincename", "cityname"], None),
    "region_report_exclusive": (["provincename", "cityname"], None),
    "carrier_report": (["ispname"], None),
    "network_report": (["networkmannername"], None),
    "device_type_report": (["devicetype"], "device_type_name"),
    "os_report": (["client", "device"], "os_name"),
    "app_report": (["appname"], None),
    "app_report_exclusive": (["appname"], None),
}


@dataclass
class NightlyOutputs:
    log: str
    quarantine: str
    app_lookup: str
    reports: dict[str, str] = field(default_factory=dict)
    region_text: str = ""
    profiles: str = ""
    unified_profiles: str = ""


def build_reports(log: DataFrame, apps: DataFrame) -> dict[str, DataFrame]:
    """The eight funnel reports of a typed log, each computed once and stored, so every delivery reads its table."""
    tables = RoundTables(log.sparkSession, "nightly-reports")
    reports = {
        "region_report": R.region_report(log),
        "region_report_exclusive": R.region_report_exclusive(log),
        "carrier_report": R.carrier_report(log),
        "network_report": R.network_report(log),
        "device_type_report": R.device_type_report(log),
        "os_report": R.os_report(log),
        "app_report": R.app_report(log, apps),
        "app_report_exclusive": R.app_report_exclusive(log, apps),
    }
    return {name: tables.write(report, name) for name, report in reports.items()}


def combined_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports in one table: ``report, dim1, dim2, label`` and the nine measures, keys as text."""
    def rows(name: str) -> DataFrame:
        keys, label = REPORT_KEYS[name]
        dims = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")]
        return reports[name].select(F.lit(name).alias("report"), dims[0].alias("dim1"), dims[1].alias("dim2"),
                                    (F.col(label) if label else F.lit(None).cast("string")).alias("label"), *MEASURES)
    return reduce(DataFrame.unionByName, map(rows, REPORT_KEYS))


def deliver_reports(spark: SparkSession, raw_lines: DataFrame, app_lines: DataFrame, out_root: str, jdbc_url: str | None = None,
                    jdbc_properties: dict[str, str] | None = None) -> tuple[NightlyOutputs, DataFrame]:
    """Ingest the delivered lines and deliver all funnel reports; returns where they went and ``combined_reports``.

    The typed log, the rejected lines and the app lookup table are stored first. Reports go to JSON
    lines under ``out_root/reports`` and, when ``jdbc_url`` is given, to relational tables; the
    exclusive region report is written as plain text.
    """
    out = NightlyOutputs(log=os.path.join(out_root, "log"), quarantine=os.path.join(out_root, "quarantine"),
                         app_lookup=os.path.join(out_root, "app_lookup"), region_text=os.path.join(out_root, "reports", "location_text"))
    K.write_log(RL.parse_log(raw_lines), out.log, mode="overwrite")
    K.write_quarantine(RL.quarantine(raw_lines), out.quarantine, mode="append")
    K.upsert_lookup_table(spark, out.app_lookup, ["appid"], app_dictionary(app_lines, trim=True))
    reports = build_reports(spark.read.parquet(out.log), K.read_lookup_table(spark, out.app_lookup, ["appid"]))
    for name, table, json_mode, jdbc_mode in REPORT_SINKS:
        path = os.path.join(out_root, "reports", table)
        K.write_report_json(reports[name], path, json_mode)
        if jdbc_url:
            K.write_report_jdbc(reports[name], jdbc_url, table, jdbc_mode, jdbc_properties)
        out.reports[name] = path
    K.write_report_text(reports["region_report_exclusive"], out.region_text)
    return out, combined_reports(reports)


def run_nightly(spark: SparkSession, raw_lines: DataFrame, app_lines: DataFrame, side_dir: str, out_root: str,
                run_ts: str, jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None) -> NightlyOutputs:
    """Deliver the reports, then store the profiles of the run; returns where each output went.

    ``raw_lines`` has ``source_file, line_no, line``; ``side_dir`` holds ``stop_words`` and ``area_cache``.
    """
    out, _ = deliver_reports(spark, raw_lines, app_lines, out_root, jdbc_url, jdbc_properties)
    out.profiles, out.unified_profiles = os.path.join(out_root, "profiles"), os.path.join(out_root, "unified_profiles")
    log = spark.read.parquet(out.log)
    observations = Pr.distinct_observations(tagged_ids(spark, side_dir, log, app_lines)).persist()
    K.write_profile_snapshot(Pr.pack_profiles(Pr.primary_id_profiles(observations)), out.profiles, run_ts)
    components = C.connected_components(I.identity_edges(log))
    K.write_run_partition(Pr.unified_profiles(observations, components), out.unified_profiles, run_ts)
    observations.unpersist()
    return out


def nightly_reports(spark: SparkSession, base_dir: str, out_root: str | None = None, jdbc_url: str | None = None,
                    jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """All eight funnel reports of the delivered lines in one table, each also delivered to its outputs.

    Without ``out_root``, the outputs go to a new folder under the shared checkpoint folder.
    """
    lines, apps = read_table(spark, base_dir, "raw_log"), read_table(spark, base_dir, "app_lines")
    return deliver_reports(spark, lines, apps, out_root or scratch_path(spark, "nightly"), jdbc_url, jdbc_properties)[1]


def run_nightly_on_folder(spark: SparkSession, base_dir: str, out_root: str, run_ts: str, **jdbc) -> NightlyOutputs:
    """``run_nightly`` with every input read from one data folder."""
    return run_nightly(spark, read_table(spark, base_dir, "raw_log"), read_table(spark, base_dir, "app_lines"),
                       base_dir, out_root, run_ts, **jdbc)
