"""Audit how the filters of a corpus interact, for every order in which they could run.

Every filter keeps a posting list: the ascending ids of the documents that fail it, per part of the
corpus. The ids are dealt out by range. Within a range, lists are united by galloping merges (the
shorter list looks its ids up in the longer one), once for each set of filters, and the sizes of the
unions add up over the ranges. What a filter removes after others is the difference between two
unions, so ``2**k`` sizes per part answer all ``k!`` orders.

Defined cases: NULL texts count as empty; a NULL part is the part ``''``; rows without an id take no
part; rows that repeat an id within a part are one document, which fails what any of them fails, and
is labelled as any of its labels says; other columns of the documents are ignored; an empty table
gives an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import RoundTables

WHITE = r"[ \t-\r]+"
COPY_FILTER = "E"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SIZES = ["documents", "failing", "good", "toxic"]


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails: A few words, B few different words, C many capitals, D special signs."""
    words = F.filter(F.split(text, WHITE, -1), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, _CAPITALS, ""))
    return {
        "A": F.size(words) < 200,
        "B": F.get(F.transform(F.array(words), lambda own: F.size(F.array_distinct(own)) * 100 < F.size(own) * 50), 0),
        "C": capitals * 100 > F.length(text) * 2,
        "D": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """``part, doc_id, fails, good, toxic``: the filters that each document fails, as bits in order.

    The last filter, ``COPY_FILTER``, fails documents whose text a smaller id has too. Only the smallest
    id of each text is looked up, by id, so a text with very many copies stays spread out.
    """
    tables = RoundTables(docs.sparkSession, "filter-audit")
    text = F.coalesce(F.col("text"), F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_filters(text).values())]
    judged = tables.write(docs.where(F.col("doc_id").isNotNull()).select(
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "doc_id", F.unhex(F.sha2(text, 256)).alias("text_key"),
        sum(bits[1:], bits[0]).alias("fails")), "judged")
    firsts = judged.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("__first", F.lit(True))
    grades = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(name)
                                            for c, name in (("quality", "good"), ("toxic", "toxic"))])
    copy = F.when(F.col("__first").isNull(), 1 << len(bits)).otherwise(0)
    marked = judged.join(firsts, ["doc_id", "text_key"], "left").join(grades, "doc_id", "left")
    found = tables.write(marked.groupBy("part", "doc_id").agg(
        F.bit_or(F.col("fails") + copy).alias("fails"), F.coalesce(F.max("good"), F.lit(False)).alias("good"),
        F.coalesce(F.max("toxic"), F.lit(False)).alias("toxic")), "failures")
    tables.remove_all_but_last()
    return found


def missing(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The ascending ``ids`` that the ascending list ``other`` lacks."""
    if not len(other):
        return ids
    return ids[other[np.minimum(np.searchsorted(other, ids), len(other) - 1)] != ids]


def united(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The union of two ascending lists; the shorter one is looked up in the longer one."""
    short, long = (a, b) if len(a) < len(b) else (b, a)
    new = missing(short, long)
    return np.insert(long, np.searchsorted(long, new), new)


def union_sizes(postings: list[np.ndarray], marks: list[np.ndarray]) -> np.ndarray:
    """For each set of lists (as bits): the size of its union, and how much of each of ``marks`` it holds."""
    unions = [np.zeros(0, np.int64)]
    for chosen in range(1, 1 << len(postings)):
        last = chosen.bit_length() - 1
        unions.append(united(unions[chosen ^ (1 << last)], postings[last]))
    return np.array([[len(u), *(len(m) - len(missing(m, u)) for m in marks)] for u in unions])


def union_counts(found: DataFrame, filters: int) -> DataFrame:
    """``part, chosen, documents, failing, good, toxic`` per part and set of filters (``chosen``, as bits)."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:  # one range of ids, or several parts of one
            for part, own in frame.groupby("part", sort=False):
                ids, fails = own["doc_id"].to_numpy(), own["fails"].to_numpy()
                postings = [ids[(fails >> i) & 1 == 1] for i in range(filters)]
                sizes = union_sizes(postings, [ids[own[c].to_numpy(bool)] for c in ("good", "toxic")])
                yield pd.DataFrame({"part": part, "chosen": np.arange(len(sizes)), "documents": len(ids),
                                    "failing": sizes[:, 0], "good": sizes[:, 1], "toxic": sizes[:, 2]})

    ranges = found.repartitionByRange("doc_id").sortWithinPartitions("part", "doc_id")
    counts = ranges.mapInPandas(count, "part string, chosen int, documents long, failing long, good long, toxic long")
    return counts.groupBy("part", "chosen").agg(*[F.sum(c).alias(c) for c in _SIZES])


def audit_orders(counts: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters ``names`` and step, from the sizes of the unions."""
    everything = (1 << len(names)) - 1
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, f in enumerate(order, 1):
            steps.append({"filter_order": "".join(names[i] for i in order), "step": step, "before": before, "own": 1 << f})
            before |= 1 << f

    def size(chosen: Column, of: str = "failing") -> Column:
        return F.get("sizes", chosen)[of]

    parts = counts.groupBy("part").agg(F.max("documents").alias("documents"),
                                       F.sort_array(F.collect_list(F.struct("chosen", "failing", "good", "toxic"))).alias("sizes"))
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,before:int,own:int>>")
    before, own = F.col("before"), F.col("own")
    after = before + own
    result = {
        "kept": F.col("documents") - size(after),
        "removed": size(after) - size(before),
        "redundant": size(own) - size(after) + size(before),
        "unique_fails": size(F.lit(everything)) - size(F.lit(everything) - own),
        "good_lost": size(after, "good") - size(before, "good"),
        "toxic_lost": size(after, "toxic") - size(before, "toxic"),
    }
    rows = parts.select("*", F.inline(listed)).select("part", "filter_order", "step", "own", *[c.alias(name) for name, c in result.items()])
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What each filter removes from each part of the corpus, in every order and step.

    ``kept`` documents are left after the step and ``removed`` go in it; ``redundant`` ones fail its
    filter but had gone before; ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost``
    count labelled documents among the removed. ``shapley`` sums what the filter removes over all orders.
    """
    names = "".join(text_filters(F.lit(""))) + COPY_FILTER
    return audit_orders(union_counts(failures(docs, labels, part), len(names)), names)
