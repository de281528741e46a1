"""Named jobs of ``(spark, data_dir)``: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (
    ball_tree, fill_in_middle, filter_audit, mixing, near_duplicates, packing, quality_rules, repeated_bytes, repeated_passages,
    secret_scan, small_world, toxicity, url_filter,
)
from adlens.llm.vector_shards import QUERY_EVERY, usable

# Rules for crawled pages: the longest fitting one decides.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix weighted by source takes from each document."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and the place in it of each piece of each document."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(digests)


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of each document: counts per common kind, all spans, and a digest of the common ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    common = of("assign", "access", "hex")
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return docs.select("doc_id", *counts, F.sha2(_span_list(common), 256).alias("base_sha256"),
                       _span_list(F.col("found")).alias("spans"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, and by which rule."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def _queries_of(vectors: DataFrame) -> DataFrame:
    """The standing query set: every vector whose id is divisible by ``QUERY_EVERY``."""
    return vectors.where(F.col("vec_id") % QUERY_EVERY == 0)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of each query vector, over components in 64ths."""
    # Rounding down gives whole numbers even for NaN and infinity, so such vectors are left out before.
    finite = _table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    whole = finite.select("vec_id", steps.alias("embedding"))
    return ball_tree.exact_top_k(whole, _queries_of(whole))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of each query vector that the graphs find."""
    vectors = _table(spark, data_dir, "embeddings")
    return small_world.nearest_neighbours(vectors, _queries_of(vectors))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near-duplicates of each document, on shingles of two words."""
    found = near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing byte strings that occur elsewhere leaves of each document."""
    kept = repeated_bytes.remove_repeated_bytes(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def without_later_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing passages that started earlier leaves of each document."""
    kept = repeated_passages.remove_later_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected toxicity grade of each document, by a model fitted on the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels"))
    return toxicity.grade_documents(docs.select("doc_id", "text"), model).drop("text")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes per source, in every order in which they could run."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of each document's text, and whether the quality rules keep it."""
    judged = quality_rules.judge_texts(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    base = F.array(*[F.lit(t.rule) for t in quality_rules.BASE_RULES])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         F.arrays_overlap("failed", base).alias("base_failed"), (F.size("failed") == 0).alias("kept"), "failed")


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged to fill in its middle, with digests of the result and of the restored text."""
    docs = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restored_text(F.col("rearranged"), F.col("form"))
    return docs.select("doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("rearranged", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
