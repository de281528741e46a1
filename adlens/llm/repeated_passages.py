"""Remove passages that occurred earlier in the corpus, with an FM-index per shard.

A window is ``length`` consecutive words. It is removed if the same words also start earlier: in a
document with a smaller id, or before it in the same document. The first occurrence stays.

1. Each window is represented by an anchor, its smallest hashed gram of a few words, so equal
   windows have equal anchors. Grams that occur once need no further work. Of anchors with equal
   surroundings, all but the first are covered whole.
2. The remaining surroundings are dealt into shards by gram. A shard builds an FM-index of its
   texts and streams them through it: backward search over the wavelet matrix extends every
   window word by word to its interval of occurrences, and the earliest of these decides.
3. A gram with more distinct surroundings than a shard should hold has the first occurrence of its
   windows found by a distributed aggregate instead.

Defined cases: NULL is a text without words; texts shorter than a window lose nothing. Words are
compared as 64-bit hashes. Only ``doc_id`` and ``text`` are read; ids are unique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.fm_index import FMIndex
from adlens.llm.repeated_bytes import merge_spans
from adlens.llm.text_hashes import Hashed, anchors, slices
from adlens.session import RoundTables

LENGTH = 20
GRAM = 6
GROUP_ROWS = 50_000
SHARD_ROWS = 15_000
_CUT = "doc_id long, gram long, at int, before int, words binary"


def _find_anchors(length: int, gram: int) -> Callable:
    side = length - gram

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                _, _, words, docs = texts.words()
                if len(words) < length:
                    continue
                ends = np.searchsorted(docs, np.arange(len(texts.ends)), side="right")
                starts = np.concatenate([[0], ends[:-1]])
                hashed = Hashed(words)
                at = anchors(hashed.windows(gram), side + 1, np.arange(len(words)) + length <= ends[docs])
                doc = docs[at]
                low, high = np.maximum(at - side, starts[doc]), np.minimum(at + length, ends[doc])
                around = hashed.of(low, high) ^ ((at - low).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashed.of(at, at + gram).view(np.int64)), pa.array(around.view(np.int64)),
                     batch.column(0).cast(pa.int64()).take(pa.array(doc + texts.first)), pa.array((at - starts[doc]).astype(np.int32)),
                     pa.array((at - low).astype(np.int16)), pa.array((high - at).astype(np.int16))],
                    ["gram", "around", "doc_id", "at", "before", "after"])
    return find


def _cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes around every place asked for."""
    for batch in batches:
        for texts in slices(batch.column(1)):
            _, _, words, docs = texts.words()
            first = np.searchsorted(docs, np.arange(len(texts.ends)))
            places = batch.column(2).slice(texts.first, len(texts.ends))
            owner = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
            flat = places.flatten()
            gram, at, before, after = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(4))
            middle = first[owner] + at
            own = [words[a:b].tobytes() for a, b in zip((middle - before).tolist(), (middle + after).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()).take(pa.array(owner + texts.first)), pa.array(gram), pa.array(at.astype(np.int32)),
                 pa.array(before.astype(np.int32)), pa.array(own, pa.binary())], ["doc_id", "gram", "at", "before", "words"])


def _join_texts(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ids of all rows, each row ended by a 0; the row of every word, and its place in the row."""
    sizes = rows["words"].map(len).to_numpy() // 8 + 1
    words = np.frombuffer(b"".join(w + bytes(8) for w in rows["words"]), np.uint64)
    last = np.cumsum(sizes) - 1
    inside = np.ones(len(words), bool)
    inside[last] = False
    ids = np.zeros(len(words), np.int64)
    ids[inside] = np.unique(words[inside], return_inverse=True)[1] + 1
    row = np.repeat(np.arange(len(rows)), sizes)
    return ids, row, np.arange(len(words)) - np.repeat(last + 1 - sizes, sizes)


def _search_shard(length: int) -> Callable:
    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [p for p in parts if len(p)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        text, row, column = _join_texts(rows)
        start = rows["at"].to_numpy() - rows["before"].to_numpy()
        place = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)[1][row] * (1 << 32) + start[row] + column
        size = np.bincount(row)[row] - 1
        windows = np.flatnonzero(column + length <= size)
        index = FMIndex(text, length)
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(text))
        for back in range(length - 1, -1, -1):
            low, high = index.extend(text[windows + back], low, high)
        first, where = np.unique(low, return_index=True)
        bounds = np.stack([first, high[where]], axis=1).ravel()
        earliest = np.minimum.reduceat(np.append(place[index.order], np.iinfo(np.int64).max), bounds)[::2]
        later = windows[earliest[np.searchsorted(first, low)] < place[windows]]
        spans = pd.DataFrame({"row": row[later], "start": start[row[later]] + column[later]}).groupby("row")["start"].agg(["min", "max"])
        yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[spans.index], "start": spans["min"].to_numpy(), "end": spans["max"].to_numpy() + length})
    return search


def _explode_windows(length: int) -> Callable:
    def explode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                words = np.frombuffer(b"".join(part["words"]), np.uint64)
                sizes = part["words"].map(len).to_numpy() // 8
                row = np.repeat(np.arange(len(part)), sizes)
                column = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                own = np.flatnonzero(column + length <= sizes[row])
                start = (part["at"] - part["before"]).to_numpy()[row[own]] + column[own]
                yield pd.DataFrame({"hash": Hashed(words).of(own, own + length).view(np.int64), "doc_id": part["doc_id"].to_numpy()[row[own]],
                                    "start": start})
    return explode


def with_grams(rows: DataFrame, grams: DataFrame) -> DataFrame:
    """The rows whose ``gram`` is listed.

    ``grams`` should be a stored table rather than an aggregate: then both sides are shuffled for this
    join alone, and adaptive execution can split the rows of a very common gram over several tasks.
    """
    return rows.join(grams.select("gram"), "gram", "left_semi")


def later_passages(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``doc_id, start, end`` of word intervals covered by passages that started earlier."""
    tables = RoundTables(docs.sparkSession, "repeated-passages")
    docs = docs.select("doc_id", "text")
    every = tables.write(docs.mapInArrow(_find_anchors(length, gram), "gram long, around long, doc_id long, at int, before short, after short"), "anchors")
    again = tables.write(every.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("gram"), "repeated-grams")
    found = tables.write(with_grams(every, again), "repeated-anchors")
    tables.remove_all_except("repeated-anchors")
    place = F.struct("doc_id", "at")
    distinct = tables.write(found.groupBy("gram", "around").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"),
                                                               F.first("before").alias("before"), F.first("after").alias("after")), "surroundings")
    whole = found.join(distinct.where(F.col("n") > 1).select("gram", "around", "first"), ["gram", "around"]).where(place > F.col("first")).select(
        "doc_id", (F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("end"))
    shared = tables.write(distinct.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > 1), "shared-grams")
    large = tables.write(shared.where(F.col("kinds") > group_rows).select("gram"), "large-groups")
    by_doc = with_grams(distinct, shared).groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("gram", F.col("first.at").alias("at"), "before", "after")).alias("places"))
    texts = tables.write(docs.join(by_doc, "doc_id").mapInArrow(_cut_surroundings, _CUT), "texts")
    shards = max(1, texts.count() // SHARD_ROWS)
    columns = "doc_id long, start int, end int"
    searched = texts.join(large, "gram", "left_anti").repartition(shards, "gram").mapInPandas(_search_shard(length), columns)
    windows = texts.join(large, "gram", "left_semi").mapInPandas(_explode_windows(length), "hash long, doc_id long, start int")
    here = F.struct("doc_id", "start")
    earliest = tables.write(windows.groupBy("hash").agg(F.min(here).alias("first")), "earliest-windows")
    counted = windows.join(earliest, "hash").where(here > F.col("first")).select(
        "doc_id", "start", (F.col("start") + length).alias("end")).distinct()
    return whole.unionByName(searched).unionByName(counted)


def remove_later_passages(docs: DataFrame, length: int = LENGTH, **settings) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: the remaining words, joined by single spaces."""
    spans = later_passages(docs, length, **settings).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def remove(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for doc_id, text, spans in zip(part["doc_id"], part["text"], part["spans"]):
                words = (text or "").encode().split()
                kept = words
                if spans is not None:
                    starts, ends = merge_spans(np.array([s["start"] for s in spans]), np.array([s["end"] for s in spans]))
                    kept, at = [], 0
                    for start, end in zip(starts, ends):
                        kept += words[at:start]
                        at = end
                    kept += words[at:]
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInPandas(
        remove, "doc_id long, n_words long, n_removed long, kept string")
