"""Turn crawled documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns the next
documents; the last returns the pieces of the packed sequences. ``run`` writes every step's
result to the shared checkpoint folder and reads it again, so a lost executor repeats one step at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import mixing, near_duplicates, packing, secret_scan, toxicity
from adlens.session import RoundTables, small_batches

WORD_CACHE_BYTES = 30_000_000  # of encoded words in each task; its worker also holds what earlier steps left


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    labelled = spark.read.parquet(f"{data_dir}/documents.parquet")
    with small_batches(spark):
        model = toxicity.fit_toxicity(labelled, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity.severity(model)("text") <= F.lit(toxicity.LIMIT))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    with small_batches(spark):
        return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    redacted = secret_scan.redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, with a sequence and a place in it for every piece."""
    with small_batches(spark):
        return packing.pack_pieces(packing.token_pieces(docs, cache_bytes=WORD_CACHE_BYTES))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences made from the ``documents`` table in ``data_dir``."""
    tables = RoundTables(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        docs = tables.write(stage(spark, docs, data_dir), f"stage-{n}")
        tables.remove_all_but_last()
    return docs
