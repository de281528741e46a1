"""The app dictionary and the keyword stop list.

The app dictionary file is tab separated: field 1 is the app name and field 4 the app id
(0-based). Lines with fewer than five fields are ignored and, when an app id is listed again,
the later line (greater ``line_no``) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.text import control_trim

_MIN_FIELDS = 5


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``line_no, line`` where ``line_no`` orders lines as they appear.

    Rows carry no order, so the position is rebuilt at the scan: file path, the start offset of
    the file split, then the row's position inside its split (``monotonically_increasing_id``
    grows with the row order within a task). Comparing these three in turn gives file order
    even when one file is read as several splits by different tasks.
    """
    text = spark.read.text(path)
    order = F.struct(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row"))
    return text.select(order.alias("line_no"), F.col("value").alias("line"))


def read_stop_word_file(spark: SparkSession, path: str) -> DataFrame:
    """A stop list file, one word per line taken exactly as written."""
    return stop_words(spark.read.text(path).select(F.col("value").alias("word")))


def app_dictionary(app_lines: DataFrame, trim: bool = True) -> DataFrame:
    """``appid, appname`` with one row per app id, later lines winning.

    Reports trim both fields (Java-style, characters up to U+0020); the tagging job uses them
    exactly as written, so ``' AP1'`` and ``'AP1'`` stay different keys.
    """
    fields = F.split(F.col("line"), "\t", -1)
    appid = F.get(fields, 4)
    appname = F.get(fields, 1)
    if trim:
        appid, appname = control_trim(appid), control_trim(appname)
    return (
        app_lines.where(F.size(fields) >= _MIN_FIELDS)
        .select(appid.alias("appid"), appname.alias("appname"), F.col("line_no"))
        .groupBy("appid")
        .agg(F.max_by("appname", "line_no").alias("appname"))
    )


def stop_words(words: DataFrame) -> DataFrame:
    """The stop list as a set of exact words: no trimming or case folding, '' included."""
    return words.select("word").where(F.col("word").isNotNull()).distinct()


def app_dictionary_conflicts(app_lines: DataFrame, trim: bool = True) -> DataFrame:
    """App ids listed with more than one name: ``appid, appname, overridden, lines``.

    ``appname`` is the winning (latest) name, ``overridden`` the other names the id was listed
    with, distinct and in binary order, and ``lines`` how many lines list the id.
    """
    fields = F.split(F.col("line"), "\t", -1)
    appid, appname = F.get(fields, 4), F.get(fields, 1)
    if trim:
        appid, appname = control_trim(appid), control_trim(appname)
    entries = app_lines.where(F.size(fields) >= _MIN_FIELDS).select(
        appid.alias("appid"), appname.alias("appname"), F.col("line_no"))
    grouped = entries.groupBy("appid").agg(
        F.max_by("appname", "line_no").alias("appname"),
        F.array_sort(F.collect_set("appname")).alias("__names"),
        F.count(F.lit(1)).alias("lines"))
    overridden = F.filter("__names", lambda n: n != F.col("appname"))
    return grouped.where(F.size("__names") > 1).select("appid", "appname", overridden.alias("overridden"), "lines")
