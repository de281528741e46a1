"""Exact top-k search by inner product: ball-tree branch and bound in every shard.

A ball of centre c and radius r holds no vector whose inner product with a query q exceeds
q.c + |q| r. Each query visits the leaves of a shard's tree in the order of this bound and stops
when it falls below the query's current k-th score. That score starts at the k-th best over one
small pilot set shared by all shards, so every shard prunes from its first leaf.

Defined cases: vectors that are NULL, empty or hold NULL, NaN or infinity take no part. Equal
scores rank by the smaller ``vec_id``. With fewer than k candidates all are returned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.vector_shards import best_rows, matrix, search_shards, usable

LEAF_ROWS = 256
PILOT_ROWS = 1_000
SHARD_ROWS = 8_192
BLOCK_ROWS = 2_048
_EXACT = 2.0 ** 53


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for whole numbers held as floats, exact up to 64-bit integers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < _EXACT:
        return (a @ b.T).astype(np.int64)
    whole = a.astype(object) @ b.astype(object).T
    return np.vectorize(lambda x: max(-2**63, min(2**63 - 1, int(x))), otypes=[np.int64])(whole)


def build_leaves(points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Rows of each leaf; a ball is split at the median between two points far apart."""
    leaves, open_balls = [], [np.arange(len(points))]
    while open_balls:
        rows = open_balls.pop()
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            continue
        own = points[rows]
        one = own[np.argmax(((own - own[0]) ** 2).sum(1))]
        other = own[np.argmax(((own - one) ** 2).sum(1))]
        order = np.argsort(own @ (other - one), kind="stable")
        open_balls += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def search_tree(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``queries``, ids and scores of the best ``k`` points per query that reach ``floor``."""
    leaves = build_leaves(points)
    centres = np.stack([points[rows].mean(0) for rows in leaves])
    radii = np.array([np.sqrt(((points[rows] - c) ** 2).sum(1).max()) for rows, c in zip(leaves, centres)])
    lengths = np.sqrt((queries ** 2).sum(1))
    bounds = queries @ centres.T + lengths[:, None] * radii
    bounds += 1e-9 * (1 + np.abs(bounds))
    visits = np.argsort(-bounds, axis=1)
    kth = floor.astype(np.float64)
    best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for turn in range(len(leaves)):
        leaf = visits[:, turn]
        active = np.flatnonzero(bounds[np.arange(len(queries)), leaf] >= kth)
        if not len(active):
            break
        found = [best]
        for one in np.unique(leaf[active]):
            own = active[leaf[active] == one]
            scores = inner_products(queries[own], points[leaves[one]])
            r, c = np.nonzero((scores >= kth[own][:, None]) & (query_ids[own][:, None] != ids[leaves[one]][None, :]))
            found.append((own[r], ids[leaves[one][c]], scores[r, c]))
        rows, near, scores = (np.concatenate(x) for x in zip(*found))
        kept = best_rows(rows, near, scores, k)
        best = rows[kept], near[kept], scores[kept]
        full = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == k)
        last = np.searchsorted(best[0], full, side="right") - 1
        kth[full] = np.maximum(kth[full], best[2][last])
    return best


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id, embedding`` with whole numbers as components. A query's own row,
    the one with its ``vec_id``, is no candidate.
    """
    vectors, queries = (t.where(usable(F.col("embedding"))).select("vec_id", "embedding") for t in (vectors, queries))
    pilot_rows = vectors.limit(PILOT_ROWS).toPandas()
    pilots = {n: (matrix(own["embedding"]), own["vec_id"].to_numpy())
              for n, own in pilot_rows.groupby(pilot_rows["embedding"].map(len))}

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        points, asked, asked_ids = matrix(shard["embedding"]), matrix(block["embedding"]), block["vec_id"].to_numpy()
        floor = np.full(len(block), -np.inf)
        pilot, pilot_ids = pilots.get(asked.shape[1], (np.zeros((0, asked.shape[1])), np.zeros(0)))
        if len(pilot) > k:
            scores = np.where(asked_ids[:, None] == pilot_ids[None, :], -np.inf, inner_products(asked, pilot))
            floor = np.partition(scores, -k, axis=1)[:, -k]
        rows, near, scores = search_tree(points, shard["vec_id"].to_numpy(), asked, asked_ids, floor, k)
        return pd.DataFrame({"query_id": asked_ids[rows], "vec_id": near, "score": scores})

    return search_shards(vectors, queries, k, SHARD_ROWS, BLOCK_ROWS, search, "long")
