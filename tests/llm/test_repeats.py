"""Repeated bytes, repeated passages and near duplicates against brute force."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adlens.llm import near_duplicates, repeated_bytes, repeated_passages
from adlens.llm.fm_index import FMIndex
from adlens.llm.text_hashes import Hashed, slices


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.mark.parametrize("group_rows", [50_000, 1])
def test_repeated_bytes_match_a_count_of_all_windows(odd_docs, group_rows):
    n = 400
    texts = {i: t.encode() for i, t in texts_of(odd_docs).items()}
    counts = Counter(t[p:p + n] for t in texts.values() for p in range(len(t) - n + 1))
    got = repeated_bytes.remove_repeated_bytes(odd_docs, group_rows=group_rows).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row["doc_id"]]
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - n + 1):
            if counts[text[p:p + n]] > 1:
                gone[p:p + n] = True
        assert row["kept"] == bytes(b for b, g in zip(text, gone) if not g)
        assert sum(s["end"] - s["start"] for s in row["removed"]) == gone.sum()


def test_sorted_suffixes_tell_texts_of_equal_hash_apart():
    # Made up for the test: the hash is a polynomial modulo 2**64, and this difference is a root of it.
    difference = np.ones(1, np.int64)
    for step in (2, 4, 8, 8, 8, 16, 16, 32, 32, 64, 64):
        difference = np.convolve(difference, np.concatenate([[-1], np.zeros(step - 1, np.int64), [1]]))
    difference = np.pad(difference, (0, 272 - len(difference)))
    gram = np.random.default_rng(2).integers(97, 123, 128)
    one, other = (np.concatenate([33 + np.maximum(d, 0), gram]).astype(np.uint8) for d in (difference, -difference))
    hashes = [Hashed(t).of(np.array([0]), np.array([400]))[0] for t in (one, other)]
    assert one.max() < 127 and other.max() < 127 and hashes[0] == hashes[1]

    def repeats(*texts):
        rows = pd.DataFrame({"doc_id": range(len(texts)), "at": 272, "before": 272, "after": 128, "around_text": [t.tobytes() for t in texts]})
        return sorted(i for part in repeated_bytes._compare_bucket(400, 128)(iter([rows])) for i in part["doc_id"])

    assert repeats(one, other) == []
    assert repeats(one, other, one) == [0, 2]


@pytest.mark.parametrize("group_rows", [50_000, 1])
def test_only_later_passages_go(odd_docs, group_rows):
    n, seen = 20, set()
    got = {r["doc_id"]: r for r in repeated_passages.remove_later_passages(odd_docs, group_rows=group_rows).collect()}
    for doc_id, text in sorted(texts_of(odd_docs).items()):
        words = text.encode().split()
        gone = [False] * len(words)
        for p in range(len(words) - n + 1):
            window = tuple(words[p:p + n])
            if window in seen:
                gone[p:p + n] = [True] * n
            seen.add(window)
        assert (got[doc_id]["n_words"], got[doc_id]["n_removed"]) == (len(words), sum(gone))
        assert got[doc_id]["kept"].encode() == b" ".join(w for w, g in zip(words, gone) if not g)


def test_rows_of_a_very_common_gram_are_split(spark, tmp_path):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
                "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        anchors = spark.range(60_000).selectExpr("if(id % 3 = 0, 7, id) AS gram", "id AS doc_id").repartition(8)
        anchors.write.parquet(f"{tmp_path}/anchors")
        spark.createDataFrame([(7,), (11,)], "gram long").write.parquet(f"{tmp_path}/grams")
        found = repeated_passages.with_grams(spark.read.parquet(f"{tmp_path}/anchors"), spark.read.parquet(f"{tmp_path}/grams"))
        assert len(found.collect()) == 20_002
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_backward_search_counts_every_pattern():
    text = np.append(np.random.default_rng(1).integers(1, 5, 500), 0)
    index = FMIndex(text, 6)
    starts = np.arange(495)
    low, high = np.zeros(495, np.int64), np.full(495, len(text))
    for back in range(5, -1, -1):
        low, high = index.extend(text[starts + back], low, high)
    patterns = Counter(tuple(text[p:p + 6]) for p in starts)
    assert [patterns[tuple(text[p:p + 6])] for p in starts] == (high - low).tolist()


@pytest.mark.parametrize("words", [2, 5])
def test_components_of_near_duplicates_match_all_pairs(odd_docs, words):
    sets, lower = {}, str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for doc_id, text in texts_of(odd_docs).items():
        own = text.translate(lower).encode().split()
        size = min(words, len(own))
        sets[doc_id] = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates.near_duplicates(odd_docs, words=words).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), component[i]) for i, s in sets.items()}


def test_a_large_group_of_near_copies_loses_no_link(spark):
    """Copies differ in a few of 150 words, so that many pairs lie on both sides of the threshold."""
    draws = np.random.default_rng(3)
    rows, sets = [], []
    for i in range(300):
        words = [f"w{j}" for j in range(150)]
        for j in draws.choice(150, int(draws.integers(0, 14)), replace=False):
            words[j] = f"new{i}x{j}"
        rows.append((i, " ".join(words)))
        sets.append(set(zip(words, words[1:])))
    component = list(range(300))
    for _ in range(5):
        for a in range(300):
            for b in range(a):
                if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low, high = sorted((component[a], component[b]))
                    component = [low if c == high else c for c in component]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(component))


def test_only_texts_that_may_go_are_moved(spark, no_broadcast):
    number = F.when(F.col("id") % 10 == 0, F.col("id") + 1).otherwise(F.col("id"))  # every tenth text equals the next one
    words = [F.sha2(F.concat_ws("-", number, F.lit(i)), 256) for i in range(12)]
    docs = spark.range(0, 600, 1, 3).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *words).alias("text"))
    kept = near_duplicates.drop_near_duplicates(docs).withColumn("part", F.spark_partition_id()).toPandas()
    assert sorted(kept["doc_id"]) == [i for i in range(600) if i % 10 != 1]
    assert (kept["part"] == kept["doc_id"] // 200).mean() > 0.9


def test_empty_tables_give_empty_results(no_docs):
    assert repeated_bytes.remove_repeated_bytes(no_docs).count() == 0
    assert repeated_passages.remove_later_passages(no_docs).count() == 0
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_slices_of_texts_stay_small_and_whole():
    texts = ["ab " * 1_000, None, "c" * 700_000, ""] * 50 + ["de " * 1_000] * 400
    parts = list(slices(pa.array(texts)))
    assert [part.data[a:b].tobytes().decode() for part in parts for a, b in zip(part.starts, part.ends)] == [t or "" for t in texts]
    assert all(len(part.data) <= 500_000 or sum(part.ends > part.starts) == 1 for part in parts)
