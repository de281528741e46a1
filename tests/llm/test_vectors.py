"""Vector searches against brute force."""

import numpy as np
import pytest

from adlens.llm import ball_tree, jobs, small_world


@pytest.fixture(scope="module")
def vectors(spark):
    """Whole-numbered vectors with ties, copies, other lengths and unusable rows."""
    draws = np.random.default_rng(4).integers(-9, 10, (900, 8)).astype(float)
    draws[100:200] = draws[0]
    rows = [(i, v.tolist()) for i, v in enumerate(draws)]
    rows += [(1000, None), (1001, []), (1002, [1.0, None]), (1003, [float("nan")] * 8), (1004, [float("inf")] * 8), (1005, [0.0] * 8), (1006, [2.0, 1.0]),
             (1007, [1.0, 1.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def brute_force(vectors, queries, k, zero):
    rows = {r["vec_id"]: r["embedding"] for r in vectors.collect()}
    good = {i: np.array(v) for i, v in rows.items() if v and None not in v and np.isfinite(v).all() and (zero or any(v))}
    return {q: sorted(((-float(good[q] @ v), i) for i, v in good.items() if i != q and len(v) == len(good[q])))[:k] for q in queries if q in good}


def found(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((-float(r["score"]), r["vec_id"]))
    return out


def test_ball_trees_find_exactly_the_best(vectors, monkeypatch):
    monkeypatch.setattr(ball_tree, "SHARD_ROWS", 300)
    queries = vectors.where("vec_id % 20 = 0 or vec_id > 1000")
    ids = [r["vec_id"] for r in queries.collect()]
    expected = {q: best for q, best in brute_force(vectors, ids, 20, True).items() if best}
    assert found(ball_tree.exact_top_k(vectors, queries)) == expected


def test_exact_neighbours_leave_out_vectors_that_are_not_finite(spark, tmp_path):
    draws = np.random.default_rng(8).normal(size=(200, 4))
    draws[[20, 31], 1], draws[[40, 53], 2], draws[[60, 77], 3] = np.inf, -np.inf, np.nan  # made up for the test
    rows = [(i, v.tolist()) for i, v in enumerate(draws)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    steps = [(i, np.floor(v.astype(np.float32).astype(float) * 64).tolist()) for i, v in enumerate(draws)]
    expected = brute_force(spark.createDataFrame(steps, "vec_id long, embedding array<double>"), range(0, 200, 20), 20, True)
    assert found(jobs.exact_neighbours(spark, str(tmp_path))) == expected


def test_small_worlds_reach_the_neighbours(vectors, monkeypatch):
    monkeypatch.setattr(small_world, "SHARD_ROWS", 400)
    queries = vectors.where("vec_id % 20 = 0 or vec_id > 1000")
    ids = [r["vec_id"] for r in queries.collect()]
    got = found(small_world.nearest_neighbours(vectors, queries))
    expected = {q: best for q, best in brute_force(vectors, ids, 20, False).items() if best}
    assert got.keys() == expected.keys() and all(len(got[q]) == len(expected[q]) for q in got)
    reached = sum(score <= expected[q][-1][0] for q in got for score, _ in got[q])
    assert reached >= 0.9 * sum(map(len, expected.values()))


def test_small_worlds_reach_past_many_identical_vectors(spark):
    rng = np.random.default_rng(1)
    draws = rng.normal(size=(2_000, 16))
    draws[rng.random(len(draws)) < 1 / 3] = draws[1]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(draws)], "vec_id long, embedding array<double>")
    got = found(small_world.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")))
    expected = brute_force(vectors, range(0, 2_000, 20), 20, False)
    reached = [len({i for _, i in got[q]} & {i for _, i in expected[q]}) for q in expected]
    assert min(reached) >= 15 and sum(reached) >= 0.99 * 20 * len(expected)


def test_searches_of_empty_tables(vectors):
    none = vectors.limit(0)
    assert ball_tree.exact_top_k(none, none).count() == 0
    assert small_world.nearest_neighbours(none, none).count() == 0
