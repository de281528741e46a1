"""Shards of a vector table and blocks of queries, for searches that compare all with all.

Every shard meets every block of queries in one task. Both have a bounded number of vectors, so
memory stays the same at any table size, and each task returns the few best matches per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_EVERY = 20
_FOUND = "query_id long, vec_id long, score {score}"


def usable(vectors: Column, allow_zero: bool = True) -> Column:
    """True for vectors that are not NULL or empty and hold only finite numbers."""
    finite = F.coalesce(F.forall(vectors, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)), F.lit(False))
    some = F.lit(True) if allow_zero else F.exists(vectors, lambda x: x != 0)
    return finite & (F.size(vectors) > 0) & some


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def search_shards(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int, block_rows: int,
                  search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], score: str) -> DataFrame:
    """The ``k`` best of every shard's matches: ``query_id, rank, vec_id, score``.

    ``search(shard, block)`` returns ``query_id, vec_id, score``, at most ``k`` per query.
    Vectors of different lengths have no inner product and never meet. Ties go to the smaller id.
    """
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["__length", "__shard", "__block"]
    here = vectors.withColumn("__length", F.size("embedding")).withColumn("__shard", part(shards)).withColumn("__block", every(blocks))
    asked = queries.withColumn("__length", F.size("embedding")).withColumn("__block", part(blocks)).withColumn("__shard", every(shards))

    def meet(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(shard.sort_values("vec_id", ignore_index=True), block.sort_values("vec_id", ignore_index=True))

    found = here.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(meet, _FOUND.format(score=score))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_rows(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's ``k`` highest scores, ties to the smaller id, grouped by row."""
    order = np.lexsort((ids, -scores, rows))
    ordered = rows[order]
    starts = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - starts < k]
