"""Source mixing against its promises; packing by an exact round trip through the tokenizer."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlens.llm import mixing, packing


def targets_by_resharing(sizes, weights, cap):
    """Share by weight, cut at the cap, and share the excess again until none is left."""
    total, capped = sum(sizes), set()
    while True:
        left = total - sum(cap * sizes[i] for i in capped)
        rest = sum(w for i, w in enumerate(weights) if i not in capped)
        out = [cap * s if i in capped else left * weights[i] / rest for i, s in enumerate(sizes)]
        over = {i for i, s in enumerate(sizes) if i not in capped and out[i] > cap * s}
        if not over:
            return out
        capped |= over


def test_targets_cap_and_reshare(spark):
    sizes, weights = [10, 1000, 400, 0, 90], [5.0, 2.0, 1.0, 5.0, 2.0]
    rows = spark.createDataFrame([(str(i), s, w) for i, (s, w) in enumerate(zip(sizes, weights))], "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert [got[str(i)] for i in range(5)] == pytest.approx(targets_by_resharing(sizes, weights, 3))


@pytest.mark.parametrize("block_rows", [20_000, 7])
def test_mix_meets_its_targets_and_reruns_agree(spark, block_rows):
    docs = spark.createDataFrame([(i, "w " * (i % 40), None if i % 5 == 0 else f"s{i % 3}") for i in range(400)], "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, block_rows=block_rows).toPandas()
    assert len(mix) == 400 and mix["copies"].between(0, 3).all()
    for _, own in mix.groupby("source", dropna=False):
        assert abs((own["copies"] * own["size"]).sum() - own["target"].iloc[0]) <= 40
    again = mixing.mix_sources(docs.repartition(7), block_rows=block_rows).toPandas()
    assert dict(zip(mix["doc_id"], mix["copies"])) == dict(zip(again["doc_id"], again["copies"]))


def test_mixing_odd_and_empty_tables(odd_docs, no_docs):
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count()
    assert mixing.take_mix(odd_docs).columns == odd_docs.columns
    assert mixing.mix_sources(no_docs).count() == 0


def test_only_texts_taken_unusually_often_are_moved(spark, no_broadcast):
    docs = spark.range(0, 600, 1, 3).select(F.col("id").alias("doc_id"), F.lit("ten words " * 5).alias("text"),
                                            F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"))
    docs = docs.union(docs.where("doc_id < 20").withColumn("source", F.lit(None).cast("string")))  # ids that repeat in another source
    weights = (5.5, 4.5, 0.1)
    copies = mixing.mix_sources(docs, weights=weights).groupBy("doc_id").agg(F.max("copies").alias("n")).toPandas()
    taken = mixing.take_mix(docs, weights=weights).withColumn("part", F.spark_partition_id()).toPandas()
    want = {i: n * (2 if i < 20 else 1) for i, n in zip(copies["doc_id"], copies["n"]) if n}
    assert taken.groupby("doc_id").size().to_dict() == want and len(set(copies["n"])) > 1
    assert (taken["part"] == taken["doc_id"] // 200).mean() > 0.6


@given(st.dictionaries(st.integers(1, 60), st.integers(1, 30), min_size=1))
def test_plans_place_every_piece_once_without_gaps(counts):
    capacity, cells = 60, {}
    places = packing.plan_sequences(counts, capacity)
    ranks = {n: [] for n in counts}
    for length, first, n, sequence, offset in places:
        ranks[length] += range(first, first + n)
        for i in range(n):
            cells.setdefault(sequence + i, []).append((offset, length))
    assert all(sorted(r) == list(range(counts[n])) for n, r in ranks.items())
    for own in cells.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        assert sum(n for _, n in own) <= capacity


def test_pieces_give_back_the_tokens(odd_docs, tokenizer):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer)
    packed = packing.pack_pieces(packing.token_pieces(odd_docs, tokenizer)).toPandas()
    for row in odd_docs.collect():
        pieces = packed[packed["doc_id"] == row["doc_id"]].sort_values("piece")
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == own.encode(row["text"] or "", add_special_tokens=False).ids + [0]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == np.cumsum([0, *sequence["length"]])[:-1].tolist()
        assert sequence["length"].sum() <= packing.SEQUENCE_TOKENS


def test_packing_an_empty_table(no_docs, tokenizer):
    assert packing.pack_pieces(packing.token_pieces(no_docs, tokenizer)).count() == 0


def test_closing_marks_are_words_of_their_own(tokenizer):
    encoder = packing.WordEncoder(tokenizer)
    texts = ["One, one. one.", "a.,b a., b, 1, 2. it's, d\u00e9j\u00e0, vu. \u03a3, x\u00a0y,\u00a0z ... , .", "e.g.\n3.14,\n"]
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert b"one" in encoder.known and not {b"one,", b"one."} & set(encoder.known)


def test_tasks_share_the_tokenizer_but_not_its_words(tokenizer):
    first, second = packing.WordEncoder(tokenizer), packing.WordEncoder(tokenizer)
    list(first.encode([b"one two"]))
    assert second.tokenizer is first.tokenizer and first.known and not second.known


def test_plain_words_need_only_the_model(tokenizer):
    encoder = packing.WordEncoder(tokenizer)
    whole, encoder.tokenizer = encoder.tokenizer, None
    text = "Plain words QXZJVW unbelievablenesses a"
    (ids,) = encoder.encode([text.encode()])
    assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
