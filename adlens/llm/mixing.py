"""Mix document sources to target weights by pivotal dependent rounding.

Every source gets a target number of words. Its documents then need a fractional number of
copies each (target / source size), and rounding them one by one would miss the target. The
pivotal method instead takes two documents with fractional copies and moves words from one to
the other, in a random direction, until one of them has a whole number of copies. The words of
the source stay constant in every such step and each document's expected copies stay as they
were. Each task settles one block of a source and is left with at most one fractional document;
these residuals are combined in a tree of further blocks, so no task ever holds a whole source.

Defined cases: a NULL or empty text has size 0 and takes no words; a NULL source is a source of
its own, ordered last; an empty table gives an empty result. Rows that repeat are separate rows
of the mix. Only ``doc_id``, ``text`` and ``source`` are read, so other columns cannot clash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.joins import mark_listed
from adlens.session import RoundTables

WORD = r"[^\x20\x09-\x0D]+"
WEIGHT_CYCLE = (5.0, 2.0, 1.0)
MAX_REPEAT = 3
BLOCK_ROWS = 20_000
SOURCE_GROUPS = 4_096  # of sources whose usual number of copies is known to all tasks
_STATE = "doc_id long, size long, source string, source_size long, target double, copies long, part double, block long"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_repeat: float = MAX_REPEAT) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size, weight`` (one row per source).

    The targets share the sum of all sizes by weight. No target exceeds ``max_repeat`` times its
    source's size; what is cut off is shared again by weight among the rest. In the order of
    size / weight the capped sources come first, so the share per unit of weight follows from
    running sums. The windows see one row per source, not per document.
    """
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    rest = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shares = (sources.withColumn("cap", F.col("source_size") * F.lit(float(max_repeat)))
              .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(rest)))
    uncapped = F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))
    return (shares.withColumn("share", F.max(uncapped).over(everything))
            .withColumn("target", F.when(uncapped.isNull(), F.col("cap")).otherwise(F.col("share") * F.col("weight")))
            .drop("cap", "level", "share"))


def _settler(seed: int, last: bool, max_repeat: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda rows: _settle(rows, seed, last, max_repeat)


def _settle(rows: pd.DataFrame, seed: int, last: bool, max_repeat: int) -> pd.DataFrame:
    """Round the fractional copies of one block; at most one row stays fractional."""
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    size, part, copies = rows["size"].to_numpy(float), rows["part"].to_numpy(float).copy(), rows["copies"].to_numpy().copy()
    first = int(rows["doc_id"].iloc[0])
    draws = np.random.default_rng([seed, first & 0xFFFFFFFFFFFFFFFF, len(rows)]).random(len(rows) + 1)
    held = -1
    for i in range(len(rows)):
        if not 0.0 < part[i] < 1.0:
            continue
        if held < 0:
            held = i
            continue
        up = min((1.0 - part[held]) * size[held], part[i] * size[i])  # words that can move to the held row
        down = min(part[held] * size[held], (1.0 - part[i]) * size[i])
        moved = up if draws[i] * (up + down) < down else -down
        a, b = part[held] + moved / size[held], part[i] - moved / size[i]
        part[held], part[i] = (0.0 if a < 1e-9 else 1.0 if a > 1 - 1e-9 else a), (0.0 if b < 1e-9 else 1.0 if b > 1 - 1e-9 else b)
        if not 0.0 < part[held] < 1.0:
            held = i if 0.0 < part[i] < 1.0 else -1
    off = 0.0
    if last and held >= 0:
        taken = float(draws[-1] < part[held])
        off, part[held] = (taken - part[held]) * size[held], taken
    whole = part >= 1.0
    copies[whole] += 1
    part[whole] = 0.0
    if off:  # the last document was rounded alone: smaller ones make up for it
        for i in range(len(rows)):
            step = -1 if off > 0 else 1
            if abs(off + step * size[i]) < abs(off) and 0 <= copies[i] + step <= max_repeat:
                copies[i] += step
                off += step * size[i]
    return rows.assign(copies=copies, part=part)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHT_CYCLE, max_repeat: int = MAX_REPEAT,
                seed: int = 17, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often the mix takes each document.

    Sources in code-point order take the ``weights`` in turn. Returns ``doc_id, source, size,
    source_size, target, copies``; a source's taken words differ from its target by less than one
    of its documents. The same input gives the same mix, whatever its partitioning.
    """
    spark = docs.sparkSession
    tables = RoundTables(spark, "source-mix")
    sizes = tables.write(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
               .withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int"))))
    sources = tables.write(source_targets(sources, max_repeat).withColumn(
        "blocks", F.ceil(F.col("n") / block_rows)).withColumnRenamed("source", "of"), "targets")
    need = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    need = F.least(need, F.lit(float(max_repeat)))
    rows = (sizes.join(sources, sizes["source"].eqNullSafe(sources["of"]))
            .withColumn("copies", F.floor(need + F.lit(1e-12)).cast("long"))
            .withColumn("part", F.greatest(need - F.col("copies"), F.lit(0.0)))
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
            .select("doc_id", "size", "source", "source_size", "target", "copies", "part", "block"))
    blocks = sources.agg(F.max("blocks")).first()[0] or 1
    settled, level = [], 0
    while True:
        last = blocks <= 1
        step = tables.write(rows.groupBy("source", "block").applyInPandas(_settler(seed + level, last, max_repeat), _STATE), f"level-{level}")
        settled.append(step.where(F.col("part") == 0))
        if last:
            break
        rows = step.where(F.col("part") > 0).withColumn("block", F.floor(F.col("block") / block_rows))
        blocks, level = -(-blocks // block_rows), level + 1
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "source", "size", "source_size", "target", "copies")


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents themselves: every row as often as the mix takes it.

    Rows that share a ``doc_id`` are all taken as often as the one taken most. Most documents of a
    source are taken equally often, so only the texts of the others are shuffled.
    """
    tables = RoundTables(docs.sparkSession, "mixed-documents")
    group = F.pmod(F.xxhash64("source"), F.lit(SOURCE_GROUPS)).alias("__group")
    taken = mix_sources(docs, **settings).select("doc_id", "copies", group)
    usual = tables.write(taken.groupBy("__group").agg(F.mode("copies", True).alias("__usual")), "usual")
    most = taken.join(F.broadcast(usual), "__group").groupBy("doc_id").agg(
        F.max("copies").alias("__copies"), F.min("__usual").alias("least"), F.max("__usual").alias("greatest"))
    others = tables.write(most.where((F.col("__copies") != F.col("least")) | (F.col("__copies") != F.col("greatest"))).select("doc_id", "__copies"), "others")

    marked = mark_listed(docs.where(F.col("doc_id").isNotNull()), "doc_id", others.select("doc_id"), "__other")
    marked = marked.select("*", group).join(F.broadcast(usual), "__group")
    plain = marked.where(~F.col("__other") & (F.col("__usual") > 0)).withColumn("__copies", F.col("__usual"))
    checked = marked.where("__other").join(others, "doc_id", "left").withColumn("__copies", F.coalesce("__copies", "__usual"))
    return (plain.unionByName(checked).where(F.col("__copies") > 0)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies")))).select(*docs.columns))
