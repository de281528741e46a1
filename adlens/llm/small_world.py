"""Approximate nearest neighbours by inner product: a small-world graph in every shard.

Each shard holds a hierarchical navigable small-world graph as flat arrays of neighbours, one
array per level. Vectors join the graph in batches: a batch is searched for in the graph built so
far and linked with what it finds, and with its own members. Searches go down the levels greedily
and keep a list of the best candidates on the lowest. Whole batches of queries move together, so
the work is array operations.

Inner products are no distance. One more component gives all vectors of a shard the same length,
which makes the nearest neighbour the one with the largest inner product.

A graph holds each distinct vector once. Many copies of one vector would link only to each other,
and a search that ends among them would see nothing else. What a search finds stands for all its
copies.

Defined cases: vectors that are NULL, empty, zero or hold NULL, NaN or infinity take no part.
Equal scores rank by the smaller ``vec_id``; with fewer than k candidates all are returned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.vector_shards import best_rows, matrix, search_shards, usable

LINKS = 16
BUILD_LIST = 64
SEARCH_LIST = 192
BATCH_ROWS = 1_024
SHARD_ROWS = 8_192
BLOCK_ROWS = 16_384  # large, since every block of queries builds the graph again
_WIDTH = 4  # candidates that one step opens at once


class SmallWorld:
    """The graph over the rows of ``points``; rows are numbered as given."""

    def __init__(self, points: np.ndarray, seed: int = 5):
        lengths = (points ** 2).sum(1)
        scale = np.sqrt(lengths.max())
        self.points = np.hstack([points, np.sqrt(np.maximum(lengths.max() - lengths, 0))[:, None]]).astype(np.float32) / np.float32(scale)
        draws = np.random.default_rng(seed).random(len(points))
        levels = np.minimum((-np.log(np.maximum(draws, 1e-12)) / np.log(LINKS)).astype(int), 6)
        self.order = np.lexsort((np.arange(len(points)), -levels))  # the highest levels join first
        self.levels = levels
        self.links = [np.full((len(points), 2 * LINKS if level == 0 else LINKS), -1, np.int32) for level in range(levels.max() + 1)]
        self.entry = int(self.order[0])
        for at in self._batches(len(points)):
            self._join(self.order[at[0]:at[1]], self.order[:at[0]])

    @staticmethod
    def _batches(n: int) -> list[tuple[int, int]]:
        cuts = [0]
        while cuts[-1] < n:
            cuts.append(min(n, cuts[-1] + max(64, min(BATCH_ROWS, cuts[-1]))))
        return list(zip(cuts, cuts[1:]))

    def _join(self, new: np.ndarray, old: np.ndarray) -> None:
        for level in range(len(self.links)):
            own = new[self.levels[new] >= level]
            if not len(own):
                break
            near = own[np.argsort(-(self.points[own] @ self.points[own].T), axis=1)[:, :LINKS + 1]]
            if len(old) and self.levels[old].max() >= level:
                near = np.hstack([near, self.search(self.points[own], BUILD_LIST, level)[0]])
            self._link(own, near, level)
            back, first = np.repeat(own, self.links[level].shape[1]), self.links[level][own].ravel()
            there = first >= 0
            if there.any():
                self._add_back(first[there], back[there], level)

    def _link(self, rows: np.ndarray, near: np.ndarray, level: int) -> None:
        """Give ``rows`` their links: close candidates, those first that are no closer to a link than to the row."""
        width = self.links[level].shape[1]
        near = np.where(near == rows[:, None], -1, near)
        scores = np.where(near >= 0, np.einsum("rd,rcd->rc", self.points[rows], self.points[near]), -np.inf)
        order = np.argsort(-scores, axis=1, kind="stable")
        near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        between = np.einsum("rcd,red->rce", self.points[near], self.points[near])
        chosen = np.zeros(near.shape, bool)
        for c in range(near.shape[1]):
            hidden = (chosen[:, :c] & (between[:, c, :c] > scores[:, c, None])).any(1)
            chosen[:, c] = (near[:, c] >= 0) & ~hidden & (chosen[:, :c].sum(1) < width)
        rank = np.argsort(np.where(near < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :width]
        picked = np.take_along_axis(near, rank, 1)
        self.links[level][rows] = -1
        self.links[level][rows, :picked.shape[1]] = picked

    def _add_back(self, rows: np.ndarray, new: np.ndarray, level: int) -> None:
        """Link back from ``rows`` to ``new``; full rows keep their best links."""
        order = np.lexsort((new, rows))
        rows, new = rows[order], new[order]
        owners, starts, counts = np.unique(rows, return_index=True, return_counts=True)
        most = min(int(counts.max()), 2 * self.links[level].shape[1])
        added = np.full((len(owners), most), -1, np.int32)
        place = np.arange(len(rows)) - np.repeat(starts, counts)
        fits = place < most
        added[np.repeat(np.arange(len(owners)), counts)[fits], place[fits]] = new[fits]
        for at in range(0, len(owners), BATCH_ROWS):
            part = slice(at, at + BATCH_ROWS)
            self._link(owners[part], np.hstack([self.links[level][owners[part]], added[part]]), level)

    def search(self, queries: np.ndarray, size: int, lowest: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``size`` best rows found per query at level ``lowest`` (-1: none), and their scores."""
        at = np.full((len(queries), 1), self.entry, np.int32)
        for level in range(len(self.links) - 1, lowest, -1):
            at = self._walk(queries, at, 1, level)[0]
        return self._walk(queries, at, size, lowest)

    def _walk(self, queries: np.ndarray, start: np.ndarray, size: int, level: int) -> tuple[np.ndarray, np.ndarray]:
        n, links = len(queries), self.links[level]
        rows = np.arange(n)[:, None]
        seen = np.zeros((n, len(self.points) + 1), bool)
        seen[:, -1] = True  # stands for "no neighbour"
        seen[rows, start] = True
        near = np.full((n, size), -1, np.int32)
        scores = np.full((n, size), -np.inf, np.float32)
        near[:, :1], scores[:, :1] = start, np.einsum("nd,nd->n", queries, self.points[start[:, 0]])[:, None]
        todo = near >= 0
        active = np.arange(n)
        width = min(_WIDTH, size)
        while len(active):
            key = np.where(todo[active], scores[active], -np.inf)
            opened = np.argpartition(-key, width - 1, axis=1)[:, :width] if width < size else np.tile(np.arange(size), (len(active), 1))
            real = np.take_along_axis(key, opened, 1) > -np.inf
            todo[active[:, None], opened] = False
            more = np.where(real[:, :, None], links[near[active[:, None], opened]], -1).reshape(len(active), -1)
            more = np.sort(more, axis=1)
            more[:, 1:][more[:, 1:] == more[:, :-1]] = -1
            more[seen[active[:, None], more]] = -1
            r, c = np.nonzero(more >= 0)
            seen[active[r], more[r, c]] = True
            new = np.full(more.shape, -np.inf, np.float32)
            new[r, c] = np.einsum("nd,nd->n", queries[active[r]], self.points[more[r, c]])
            all_scores, all_near = np.hstack([scores[active], new]), np.hstack([near[active], more])
            all_todo = np.hstack([todo[active], more >= 0])
            top = np.argpartition(-all_scores, size - 1, axis=1)[:, :size]
            scores[active], near[active] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_near, top, 1)
            todo[active] = np.take_along_axis(all_todo, top, 1) & (scores[active] > -np.inf)
            near[active] = np.where(scores[active] > -np.inf, near[active], -1)
            active = active[todo[active].any(1)]
        return near, scores


class Copies:
    """The distinct rows of ``points`` in order of appearance, each with the rows equal to it."""

    def __init__(self, points: np.ndarray):
        rows = np.ascontiguousarray(points + 0.0)  # makes -0.0 the same bytes as 0.0
        _, first, which = np.unique(rows.view(f"V{rows.itemsize * rows.shape[1]}").ravel(), return_index=True, return_inverse=True)
        self.first = np.sort(first)
        self.members = np.argsort(first[which], kind="stable")
        self.counts = np.bincount(np.searchsorted(self.first, first[which]))
        self.starts = np.cumsum(self.counts) - self.counts

    def expand(self, distinct: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``distinct`` and, for each, up to ``most`` of the first rows equal to it."""
        counts = np.minimum(self.counts[distinct], most)
        at = np.repeat(np.arange(len(distinct)), counts)
        place = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
        return at, self.members[self.starts[distinct[at]] + place]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, search_list: int = SEARCH_LIST) -> DataFrame:
    """Each query's ``k`` nearest found: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id, embedding``. Scores are inner products of the given vectors in
    double precision. A query's own row, the one with its ``vec_id``, is no candidate.
    """
    vectors, queries = (t.where(usable(F.col("embedding"), allow_zero=False)).select("vec_id", "embedding") for t in (vectors, queries))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        points, asked = matrix(shard["embedding"]), matrix(block["embedding"])
        ids, asked_ids = shard["vec_id"].to_numpy(), block["vec_id"].to_numpy()
        copies = Copies(points)
        distinct, first_ids = points[copies.first], ids[copies.first]
        graph = SmallWorld(distinct)
        unit = np.hstack([asked / np.sqrt((asked ** 2).sum(1))[:, None], np.zeros((len(asked), 1))]).astype(np.float32)
        parts = []
        for at in range(0, len(asked), BATCH_ROWS):
            near = graph.search(unit[at:at + BATCH_ROWS], min(max(search_list, k + 1), len(distinct)))[0]
            r, c = np.nonzero(near >= 0)
            row, col = r + at, near[r, c]
            scores = np.einsum("nd,nd->n", asked[row], distinct[col])
            best = best_rows(row, first_ids[col], scores, k + 1)  # one more, as the query's own row may be among them
            found, member = copies.expand(col[best], k + 1)
            row, near_ids, scores = row[best][found], ids[member], scores[best][found]
            other = asked_ids[row] != near_ids
            row, near_ids, scores = row[other], near_ids[other], scores[other]
            best = best_rows(row, near_ids, scores, k)
            parts.append(pd.DataFrame({"query_id": asked_ids[row[best]], "vec_id": near_ids[best], "score": scores[best]}))
        return pd.concat(parts, ignore_index=True)

    return search_shards(vectors, queries, k, SHARD_ROWS, BLOCK_ROWS, search, "double")
