"""The corpus pipeline: what each stage does to its documents, and odd and empty tables."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adlens.llm import packing, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, path, rows, labels):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def _check_sequences(pieces):
    ends = {}
    for r in sorted(pieces, key=lambda r: r.offset):
        assert ends.get(r.sequence_id, 0) == r.offset and len(r.ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values(), default=0) <= 2048


def test_every_stage_takes_effect(spark, tokenizer, tmp_path):
    # Invented documents: a third holds invented insults, one is copied with a word more, one holds a made-up password.
    rng = random.Random(8)
    texts = {}
    for i in range(90):
        words = [f"w{rng.randrange(5_000)}" for _ in range(60)]
        if i % 3 == 0:
            words[5:8] = ["blorgface", "snizzard", "grumpleton"]
        texts[i] = " ".join(words)
    texts[100] = texts[1] + " more"
    texts[101] = texts[1]
    texts[2] += " password = hunter2hunter2 end"
    rows = [(i, t, "en", "abc"[i % 3 if i % 7 else 0], len(t)) for i, t in texts.items()]
    folder = _write(spark, tmp_path, rows, [(i, 1, int(i % 3 == 0)) for i in range(90)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = docs.collect()
        assert name == "packing" or docs.schema.names == ["doc_id", "text", "lang", "source", "n_chars"]

    clean = {i for i in texts if i >= 90 or i % 3}
    assert {r.doc_id for r in left["toxicity"]} == clean
    once = {r.doc_id for r in left["near duplicates"]}
    assert len(once & {1, 100, 101}) == 1 and once | {1, 100, 101} == clean
    safe = {r.doc_id: r.text for r in left["secrets"]}
    assert safe.keys() == once and "hunter2" not in safe[2] and safe[2].endswith(" end")
    assert all(safe[i] == texts[i] for i in once - {2})
    taken = Counter(r.doc_id for r in left["source mix"])
    assert set(taken) <= once and max(taken.values()) <= 3
    assert Counter(r.doc_id for r in left["packing"]) == taken
    _check_sequences(left["packing"])


@pytest.mark.parametrize("rows", [
    [],
    [(1, None, None, None, None), (2, "", "", "", 0), (3, " \n", "en", "a", 2), (4, "same text", "en", "a", 9), (5, "same text", None, None, 9),
     (6, "long " * 30_000, "en", "b", 150_000)],
])
def test_odd_and_empty_tables(spark, tokenizer, tmp_path, rows):
    pieces = corpus_pipeline.run(spark, _write(spark, tmp_path, rows, [(1, None, None), (4, 1, 0)])).collect()
    assert {r.doc_id for r in pieces} <= {r[0] for r in rows} and bool(pieces) == bool(rows)
    _check_sequences(pieces)


def test_long_texts_reach_python_in_small_batches(spark, monkeypatch, capsys):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    docs = spark.range(3_000).coalesce(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 800).alias("text"))
    monkeypatch.setattr(packing, "token_pieces", lambda docs, **_: docs.select("text").mapInArrow(sizes, "size long"))
    monkeypatch.setattr(packing, "pack_pieces", lambda pieces: [r.size for r in pieces.collect()])
    found = corpus_pipeline.pack_sequences(spark, docs, "")
    assert max(found) < 5_000_000 and sum(found) >= 12_000_000
    assert spark.conf.get(setting, None) == before

    model = toxicity.OrdinalModel(np.zeros(toxicity.SLOTS), np.zeros(1))
    docs.select(toxicity.severity(model)("text")).explain()
    corpus_pipeline.redact_secrets(spark, docs, "").explain()
    plans = capsys.readouterr().out
    assert plans.count("BatchEvalPython") == 2 and "ArrowEvalPython" not in plans
