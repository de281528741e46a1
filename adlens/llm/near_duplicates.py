"""Find near-duplicate documents with SetSketch registers, confirmed on full shingle sets.

A document is the set of its lower-cased word shingles. Its sketch keeps, per register, the
smallest of the exponentially distributed hash values of the set, rounded down to a power of a
base close to one. Registers of two sets are equal about as often as their Jaccard similarity
says, and the registers of a union are the larger of both.

1. Documents with equal sets form a class, represented by its smallest id.
2. Groups of registers (bands) put similar representatives into common buckets. Each bucket is
   walked in several hashed orders and only neighbours in the walk become candidates, so a bucket
   of n gives about n pairs, not n squared.
3. A likelihood estimate from the registers drops hopeless pairs. The others are confirmed on the
   full sets, and links join documents into components.
4. Buckets that still hold more than one component are compared completely, but only between
   components, in blocks of bounded size, and one link per component is enough. No link that the
   bands can see is missed, and what comes out grows with the members, not with their pairs.

Two sets of similarity 0.8 share no band with probability 6e-5; closer ones far less.

Defined cases: a text with fewer words than a shingle is one shingle of all its words; a NULL or
empty text, or one of white space only, has no shingles and is linked with nothing. Only
``doc_id`` and ``text`` are read. Ids must be unique; rows that repeat an id count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.text_hashes import mix, slices
from adlens.operators.components import connected_components
from adlens.operators.joins import mark_listed
from adlens.session import RoundTables

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 32
BAND_REGISTERS = 6
REGISTERS = BANDS * BAND_REGISTERS
BASE = 1.001
RATE = 20.0
BUCKET_PART = 1_000
WALKS = 4  # different orders in which buckets are walked
MARGIN = 0.17  # five standard errors of the estimate below the threshold
_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_SKETCH = "doc_id long, n_shingles long, low long, high long, registers binary, bands array<long>"


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a text column: the first row, all distinct shingles by row, and their counts."""
    for texts in slices(column):
        _, _, hashes, docs = texts.words(lower=True)
        counts = np.bincount(docs, minlength=len(texts.ends))
        first = np.cumsum(counts) - counts
        sets = []
        for start, n in zip(first.tolist(), counts.tolist()):
            own = hashes[start:start + n]
            size = min(words, n)
            total = own[:n - size + 1]
            for i in range(1, size):
                total = mix(total + own[i:n - size + 1 + i] * np.uint64(2 * i + 1))
            sets.append(np.unique(total) if n else total)
        yield texts.first, np.concatenate(sets), np.array([len(s) for s in sets])


def registers_of(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """SetSketch registers of consecutive non-empty sets, one row per set."""
    first = np.cumsum(counts) - counts
    least = np.stack([np.minimum.reduceat(values * factor, first) for factor in _FACTORS], axis=1)
    minima = -np.log1p(-np.minimum(least.astype(np.float64) * 2.0 ** -64, 1 - 2.0 ** -53))
    return np.clip(np.floor(1 - np.log(np.maximum(minima, 1e-300) / RATE) / np.log(BASE)), 0, 65535).astype("<u2")


def _sketch(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, counts in shingle_sets(batch.column(1), words):
                ids = batch.column(0).slice(first, len(counts))
                full = np.flatnonzero(counts)
                start = (np.cumsum(counts) - counts)[full]
                low, high = np.zeros((2, len(counts)), np.uint64)
                registers = np.zeros((len(counts), REGISTERS), "<u2")
                if len(full):
                    low[full], high[full] = np.add.reduceat(values, start), np.add.reduceat(mix(values), start)
                    registers[full] = registers_of(values, counts[full])
                bands = np.zeros((len(counts), BANDS), np.uint64)
                for i in range(BAND_REGISTERS):
                    bands = mix(bands + registers[:, i::BAND_REGISTERS] + np.uint64(1))
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [ids.cast(pa.int64()), pa.array(counts.astype(np.int64)), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                     pa.array([r.tobytes() for r in registers], pa.binary()), lists],
                    ["doc_id", "n_shingles", "low", "high", "registers", "bands"])
    return sketch


def estimate_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs, from their registers and exact set sizes."""
    more, fewer = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - more - fewer
    share = (n_a / (n_a + n_b))[:, None]
    j = np.linspace(0, 1, 101)[None, :]
    p_more, p_fewer = np.maximum(share - (1 - share) * j, 1e-9), np.maximum(1 - share - share * j, 1e-9)
    chance = more * np.log(p_more) + fewer * np.log(p_fewer) + equal * np.log(np.maximum(1 - p_more - p_fewer, 1e-9))
    possible = j <= np.minimum(n_a / n_b, n_b / n_a)[:, None] + 0.01
    return j[0, np.argmax(np.where(possible, chance, -np.inf), axis=1)]


def _matrix(registers: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(registers), "<u2").reshape(len(registers), REGISTERS)


def _likely(least: float):
    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        return pd.Series(estimate_similarity(_matrix(a), _matrix(b), n_a.to_numpy(float), n_b.to_numpy(float)) >= least)
    return likely


def _full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``id, shingles``: the whole sorted shingle sets of the documents in ``ids``, and of a few more.

    The few more are the price for not shuffling the texts.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, counts in shingle_sets(batch.column(1), words):
                ends = np.cumsum(counts)
                own = [values[e - n:e].tobytes() for e, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(counts)).cast(pa.int64()), pa.array(own, pa.binary())],
                                                 ["id", "shingles"])

    return mark_listed(docs.select("doc_id", "text"), "doc_id", ids, "asked").where("asked").select("doc_id", "text").mapInArrow(
        sets, "id long, shingles binary")


def _similar(a: bytes, b: bytes, limit: int) -> bool:
    """Whether two sets have a similarity of at least ``limit`` ten-thousandths."""
    both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 10_000 * common >= limit * (len(both) - common)


def _confirm(pairs: DataFrame, full: DataFrame, similarity: float, tables: RoundTables) -> DataFrame:
    """The pairs ``src, dst`` whose full sets are similar enough."""
    limit = round(similarity * 10_000)

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_similar(x, y, limit) for x, y in zip(a, b)], dtype=bool)

    left, right = (full.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in ("src", "dst"))
    return tables.write(pairs.join(left, "src").join(right, "dst").where(similar("src_set", "dst_set")).select("src", "dst"), "links")


def _between_components(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of the rows that ask to rows at home, one for each other component at most."""
    home = rows[~rows["asks"]].sort_values("id", ignore_index=True)
    registers, sizes, ids, labels = _matrix(home["registers"]), home["n_shingles"].to_numpy(float), home["id"].to_numpy(), home["label"].to_numpy()
    full, links, limit = home["shingles"].tolist(), [], round(similarity * 10_000)
    for row in rows[rows["asks"]].sort_values("id").itertuples() if len(home) else ():
        own = np.frombuffer(row.registers, "<u2")
        equal = (registers == own).sum(1)
        near = np.flatnonzero((labels != row.label) & (sizes >= similarity * row.n_shingles) & (sizes * similarity <= row.n_shingles)
                              & (equal >= (similarity - MARGIN) * REGISTERS))
        joined = set()
        for i in near[np.argsort(-equal[near], kind="stable")]:
            if labels[i] not in joined and _similar(row.shingles, full[i], limit):
                joined.add(labels[i])
                links.append((min(row.id, ids[i]), max(row.id, ids[i])))
    return pd.DataFrame(links, columns=["src", "dst"])


def _links_between(similarity: float):
    return lambda rows: _between_components(rows, similarity)


def _representatives(filled: DataFrame, classes: DataFrame) -> DataFrame:
    """One sketch for each id in ``classes``. Only those of copies and repeated ids are shuffled."""
    heads = classes.select("id")
    ids = filled.groupBy(F.col("doc_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    doubtful = ids.where(F.col("n") > 1).select("id").union(ids.select("id").join(heads, "id", "left_anti"))
    marked = mark_listed(filled.select(F.col("doc_id").alias("id"), "n_shingles", "registers", "bands"), "id", doubtful, "doubtful")
    checked = marked.where("doubtful").join(heads, "id", "left_semi").dropDuplicates(["id"])
    return marked.where(~F.col("doubtful")).union(checked).drop("doubtful")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    ``component_id`` is the smallest id that can be reached over links of at least ``similarity``.
    """
    spark = docs.sparkSession
    tables = RoundTables(spark, "near-duplicates")
    sketches = tables.write(docs.select("doc_id", "text").mapInArrow(_sketch(words), _SKETCH), "sketches")
    filled = sketches.where(F.col("n_shingles") > 0)
    same = ["n_shingles", "low", "high"]
    classes = tables.write(filled.groupBy(*same).agg(F.min("doc_id").alias("id")), "classes")
    heads = tables.write(_representatives(filled, classes), "heads")

    keys = heads.select("id", F.explode("bands").alias("bucket"))
    sizes = tables.write(keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1), "bucket-sizes")
    shared = mark_listed(keys, "bucket", sizes.select("bucket"), "shared").where("shared").drop("shared")
    members = tables.write(shared.join(sizes, "bucket"), "buckets")
    walk = Window.partitionBy("bucket", "part").orderBy("turn", "id")
    steps = (members.withColumn("turn", F.xxhash64("id", F.pmod("bucket", F.lit(WALKS))))
             .withColumn("part", F.pmod("turn", F.ceil(F.col("n") / BUCKET_PART)))
             .withColumn("before", F.lag("id").over(walk)).where(F.col("before").isNotNull()))
    pairs = steps.select(F.least("id", "before").alias("src"), F.greatest("id", "before").alias("dst")).distinct()
    known = tables.write(mark_listed(heads.select("id", "n_shingles", "registers"), "id", members.select("id"), "asked")
                         .where("asked").drop("asked"), "known")
    left, right = (known.select(F.col("id").alias(c), F.col("n_shingles").alias(f"{c}_n"), F.col("registers").alias(f"{c}_r")) for c in ("src", "dst"))
    likely = _likely(similarity - MARGIN)
    first = pairs.join(left, "src").join(right, "dst").where(likely("src_r", "dst_r", "src_n", "dst_n")).select("src", "dst")
    full = tables.write(_full_sets(docs, members.select("id"), words), "sets")
    links = _confirm(first, full, similarity, tables)

    labels = connected_components(links)
    placed = members.join(labels, "id", "left").withColumn("label", F.coalesce("component", "id")).select("bucket", "n", "id", "label")
    shares = placed.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("share"), F.bit_xor(F.xxhash64("id")).alias("who"))
    mixed = (shares.groupBy("bucket").agg(F.sum("share").alias("n"), F.bit_xor("who").alias("who"), F.max_by("label", F.struct("share", "label")).alias("main"),
                                          F.count(F.lit(1)).alias("kinds"), (F.sum("share") - F.max("share")).alias("strays"))
             .where((F.col("kinds") > 1) & (F.col("n") > 2)))  # the only pair of a bucket of two is settled
    mixed = mixed.join(mixed.groupBy("n", "who").agg(F.min("bucket").alias("bucket")).select("bucket"), "bucket", "left_semi")
    rows = tables.write(placed.drop("n").join(mixed, "bucket").withColumn("stray", F.col("label") != F.col("main")), "mixed-buckets")
    parts, blocks = (F.ceil(F.col(c) / BUCKET_PART) for c in ("n", "strays"))
    ask = rows.where("stray").select("bucket", "id", "label", F.lit(True).alias("asks"), F.pmod(F.xxhash64("id"), blocks).alias("block"),
                                     F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    home = rows.select("bucket", "id", "label", F.lit(False).alias("asks"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"),
                       F.pmod(F.xxhash64("id"), parts).alias("part"))
    more = tables.write(ask.unionByName(home).join(known, "id").join(full, "id").groupBy("bucket", "part", "block").applyInPandas(
        _links_between(similarity), "src long, dst long").distinct(), "late-links")
    final = connected_components(links.union(more)) if more.limit(1).count() else labels
    tables.remove_all_except("sketches", "classes")

    named = classes.join(final, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    return sketches.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One document of each component, the one with the smallest id; all columns stay.

    Only texts that may have to go are shuffled.
    """
    judged = near_duplicates(docs, **settings).groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("kept"))
    gone = RoundTables(docs.sparkSession, "near-duplicates").write(judged.where(~F.col("kept")).select("doc_id"), "gone")
    marked = mark_listed(docs.where(F.col("doc_id").isNotNull()), "doc_id", gone, "__doubtful")
    checked = marked.where("__doubtful").join(gone, "doc_id", "left_anti")
    return marked.where(~F.col("__doubtful")).unionByName(checked).drop("__doubtful")
