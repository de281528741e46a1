"""Ingest of delimited log lines into the typed log.

A delivered line is the 85 log fields joined by commas with no quoting: it is split on every
comma, empty and trailing fields kept, and quotes mean nothing (a quoted comma shifts later
fields). Lines with fewer than 85 fields are rejected into a quarantine table; extra fields
are ignored. Numbers are parsed strictly and an invalid one becomes 0, so the typed log never
holds NULL. Everything is one projection over the scan: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.numbers import parse_double, parse_int
from adlens.functions.times import request_time
from adlens.operators.joins import lookup_join
from adlens.schema import LOG_FIELDS, LOG_WIDTH, NUMERIC_FIELDS
from adlens.session import RoundTables

_FIELDS = "__fields"
_REQUESTDATE_POS = [n for n, _ in LOG_FIELDS].index("requestdate")


def read_raw_lines(spark, path: str) -> DataFrame:
    """Compressed or plain text files as ``source_file, line_no, line``.

    bzip2 and gzip are read natively, and bzip2 files split across tasks. ``line_no`` is the
    exact 1-based line number in its file: lines are counted per file split, the counts are
    summed over the earlier splits of the same file (a table with one row per split), and each
    line adds its position inside its split. Files are read and unpacked once, into a table in the
    shared checkpoint folder: a second scan could split them differently and number other lines.
    """
    text = RoundTables(spark, "raw-lines").write(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row"),
        F.col("value").alias("line")), "lines")
    splits = text.groupBy("source_file", "__block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    earlier = Window.partitionBy("source_file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("source_file", "__block", "__first",
                            F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    numbered = lookup_join(text, offsets, ["source_file", "__block"], "inner")
    line_no = (F.col("__before") + F.col("__row") - F.col("__first") + F.lit(1)).cast("bigint")
    return numbered.select("source_file", line_no.alias("line_no"), "line")


def split_fields(lines: DataFrame) -> DataFrame:
    """Add the comma-split field array (empty and trailing fields kept)."""
    return lines.withColumn(_FIELDS, F.split(F.col("line"), ",", -1))


def field_count() -> Column:
    return F.size(F.col(_FIELDS))


def _field(pos: int) -> Column:
    return F.get(F.col(_FIELDS), pos)


def quarantine(lines: DataFrame) -> DataFrame:
    """``source_file, line_no, field_count, line`` of lines with fewer than 85 fields."""
    split = split_fields(lines)
    return split.where(field_count() < LOG_WIDTH).select(
        "source_file", "line_no", field_count().cast("int").alias("field_count"), "line")


def _typed(pos: int, kind: str) -> Column:
    raw = _field(pos)
    if kind == "int":
        return F.coalesce(parse_int(raw), F.lit(0))
    if kind == "double":
        return F.coalesce(parse_double(raw), F.lit(0.0))
    return raw


def parse_log(lines: DataFrame) -> DataFrame:
    """The typed 85-column log from lines with at least 85 fields."""
    split = split_fields(lines).where(field_count() >= LOG_WIDTH)
    return split.select(*[_typed(i, kind).alias(name) for i, (name, kind) in enumerate(LOG_FIELDS)])


def parse_fields(lines: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns and only the named log fields, typed, of lines with at least 85 fields."""
    split = split_fields(lines).where(field_count() >= LOG_WIDTH)
    return split.select(*keep, *[_typed(i, kind).alias(name) for i, (name, kind) in enumerate(LOG_FIELDS) if name in names])


def parse_report(lines: DataFrame) -> DataFrame:
    """``column_name, bad_values, kept_lines`` for each numeric column of the kept lines.

    One aggregate computes all 37 failure counts in a single pass; ``unpivot`` then turns the
    one wide row into a row per column.
    """
    split = split_fields(lines).where(field_count() >= LOG_WIDTH)
    positions = {name: i for i, (name, _) in enumerate(LOG_FIELDS)}
    checks = []
    for name, kind in NUMERIC_FIELDS:
        parsed = parse_int(_field(positions[name])) if kind == "int" else parse_double(_field(positions[name]))
        checks.append(F.count_if(parsed.isNull()).alias(name))
    wide = split.agg(F.count(F.lit(1)).alias("kept_lines"), *checks)
    long = wide.unpivot(["kept_lines"], [n for n, _ in NUMERIC_FIELDS], "column_name", "bad_values")
    return long.select("column_name", F.col("bad_values").cast("bigint"), F.col("kept_lines").cast("bigint"))


def file_hour(source_file: Column) -> Column:
    """Start of a file's delivery hour from the ``dt=YYYY-MM-DD`` and ``hour=HH`` path parts."""
    day = F.regexp_extract(source_file, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    hour = F.regexp_extract(source_file, r"hour=([0-9]{1,2})", 1)
    text = F.when((day != "") & (hour != ""), F.concat(day, F.lit(" "), F.lpad(hour, 2, "0"), F.lit(":00:00")))
    return request_time(text)


def late_rows_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: kept lines, lines older than the file hour, unusable request times.

    ``max_lateness_seconds`` is the largest gap between the file hour and a late line's request
    time (NULL when no line is late). One aggregate per file, partially pre-aggregated.
    """
    split = split_fields(lines).where(field_count() >= LOG_WIDTH)
    rt = request_time(_field(_REQUESTDATE_POS))
    start = file_hour(F.col("source_file"))
    late = rt.isNotNull() & (rt < start)
    lateness = F.when(late, F.timestamp_diff("SECOND", rt, start))
    return split.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("kept_lines"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines"),
        F.count_if(rt.isNull()).alias("invalid_time_lines"),
        F.max(lateness).cast("bigint").alias("max_lateness_seconds"),
    )
