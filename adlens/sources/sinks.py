"""Writing reports, lookup tables, quarantined lines and profile snapshots.

Save modes are parameters: each report documents its usual mode, and callers choose.
Nothing is funnelled through one task unless a caller asks for a single output file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.funnel import MEASURES
from adlens.sources.versioned import KeyedResultTable

# The column order of the plain text region report: province, city, the three request
# counts, bids, wins, spend, cost, impressions, clicks.
TEXT_REPORT_ORDER = [
    "provincename", "cityname", "raw_requests", "valid_requests", "ad_requests", "bids", "wins",
    "dsp_spend", "dsp_cost", "impressions", "clicks",
]


def write_log(log: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """The typed log as Parquet; by default an existing path is an error.

    ``partition_by`` (for example a request day column) lets later reads prune whole folders.
    """
    writer = log.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_report_json(report: DataFrame, path: str, mode: str = "append", single_file: bool = False) -> None:
    """JSON lines, one object per report row."""
    (report.coalesce(1) if single_file else report).write.mode(mode).json(path)


def write_report_jdbc(report: DataFrame, url: str, table: str, mode: str = "append",
                      properties: dict[str, str] | None = None) -> None:
    """A relational table through JDBC; the caller supplies the driver in ``properties``."""
    report.write.mode(mode).jdbc(url, table, properties=properties or {})


def read_report_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def text_report_lines(report: DataFrame) -> DataFrame:
    """The region report as comma-joined text, no header and no quoting.

    Counts print as doubles (``3.0``) and a NULL value prints as ``null``.
    """
    parts = []
    for c in TEXT_REPORT_ORDER:
        v = F.col(c).cast("double").cast("string") if c in MEASURES else F.col(c)
        parts.append(F.coalesce(v, F.lit("null")))
    return report.select(F.concat_ws(",", *parts).alias("value"))


def write_report_text(report: DataFrame, path: str, mode: str = "overwrite") -> None:
    text_report_lines(report).write.mode(mode).text(path)


def upsert(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """New values replace old ones by key (NULL-safe); other keys stay."""
    changed = updates.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    cond = [current[k].eqNullSafe(changed[f"__k_{k}"]) for k in keys]
    return current.join(changed, cond, "left_anti").unionByName(updates.select(*current.columns))


def upsert_lookup_table(spark: SparkSession, path: str, keys: list[str], updates: DataFrame) -> int:
    """Write a new version of a lookup table with ``updates`` upserted; returns the version.

    Earlier versions stay readable, so readers of the old table are never disturbed.
    """
    table = KeyedResultTable(spark, path, keys)
    versions = table.versions()
    version = versions[-1] + 1 if versions else 0
    table.merge(updates, version)
    return version


def read_lookup_table(spark: SparkSession, path: str, keys: list[str], version: int | None = None) -> DataFrame | None:
    return KeyedResultTable(spark, path, keys).read(version)


def write_quarantine(rejected: DataFrame, path: str, mode: str = "append") -> None:
    """Rejected raw lines, kept for inspection and replay."""
    rejected.write.mode(mode).parquet(path)


def write_run_partition(df: DataFrame, path: str, run_ts: str) -> None:
    """Store ``df`` under ``run_ts`` (``yyyy-MM-dd HH:mm:ss``), one partition per run.

    Dynamic partition overwrite replaces only this run's partition, so a rerun of the same run
    is idempotent and earlier runs stay readable.
    """
    (df.select(F.lit(run_ts).alias("run_ts"), *df.columns)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_ts").parquet(path))


def write_profile_snapshot(packed: DataFrame, path: str, run_ts: str) -> None:
    """Store packed profiles (``profile_id, text``) under the run time."""
    write_run_partition(packed.select("profile_id", "text"), path, run_ts)


def read_profile_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(F.col("run_ts").cast("string"), "profile_id", "text")
