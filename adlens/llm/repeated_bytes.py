"""Remove byte strings that occur more than once in a corpus, with sorted suffixes.

Sorting the suffixes at every byte would multiply the corpus by the length compared. Instead each
window of ``length`` bytes is represented by one *anchor*, the place of its smallest hashed gram,
and only the suffixes at anchors are sorted: about one in 140 bytes. Equal windows have their
anchor at the same place, so no repeat is missed.

1. Anchors whose gram occurs once are done: no window through them repeats. Anchors whose whole
   surroundings occur again are done too: every window through them repeats.
2. The suffixes at all other anchors, one per distinct surroundings, are range-partitioned by
   their leading bytes with sampled splitters and sorted in every bucket by multikey quicksort.
   Equal leading grams never fall into two buckets, and neighbours in the sorted order with a
   common gram form a group. Moving the starts back byte by byte keeps each group sorted, and
   neighbours with a common prefix of ``length`` bytes are repeats.
3. A gram with more distinct surroundings than one task should hold has its windows counted by a
   distributed aggregate instead.

Steps 1 and 3 take stretches with equal 64-bit hashes as equal; step 2 compares the bytes.

All windows through an anchor overlap, so what they cover is one interval. The union of these
intervals is removed from each text.

Defined cases: NULL is an empty text; texts shorter than ``length`` lose nothing; repeats within
one document count, overlapping ones too. Only ``doc_id`` and ``text`` are read; ids are unique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.text_hashes import Hashed, anchors, mix, slices
from adlens.session import RoundTables

LENGTH = 400
GRAM = 128
GROUP_ROWS = 50_000
BUCKET_ROWS = 20_000
_BLOCK = 2_000


def _find_anchors(length: int, gram: int) -> Callable:
    side = length - gram

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                if len(texts.data) < length:
                    continue
                hashed = Hashed(texts.data)
                grams = hashed.windows(gram)
                inner = np.zeros(len(texts.data) + 1, np.int32)
                long = texts.ends - texts.starts >= length
                np.add.at(inner, texts.starts[long], 1)
                np.add.at(inner, texts.ends[long] - length + 1, -1)
                at = anchors(grams, side + 1, np.cumsum(inner)[:-1] > 0)
                doc = np.searchsorted(texts.ends, at, side="right")
                low, high = np.maximum(at - side, texts.starts[doc]), np.minimum(at + length, texts.ends[doc])
                around = hashed.of(low, high) ^ ((at - low).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                ids = batch.column(0).cast(pa.int64()).take(pa.array(doc + texts.first))
                start = texts.starts[doc]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[at].view(np.int64)), pa.array(around.view(np.int64)), ids, pa.array((at - start).astype(np.int32)),
                     pa.array((at - low).astype(np.int16)), pa.array((high - at).astype(np.int16))],
                    ["gram", "around", "doc_id", "at", "before", "after"])
    return find


def multikey_order(keys: np.ndarray) -> np.ndarray:
    """Order of fixed-length byte rows: sort by eight bytes, then only what is still equal by the next."""
    words = np.ascontiguousarray(keys).view(">u8").astype(np.uint64)
    order = np.argsort(words[:, 0], kind="stable")
    run = np.concatenate([[0], np.cumsum(words[order[1:], 0] != words[order[:-1], 0])]) if len(order) else order
    for column in range(1, words.shape[1]):
        size = np.bincount(run)
        tied = np.flatnonzero(size[run] > 1)
        if not len(tied):
            break
        own = words[order[tied], column]
        inner = np.lexsort((own, run[tied]))
        order[tied] = order[tied[inner]]
        split = np.zeros(len(order), np.int64)
        value, group = own[inner], run[tied][inner]
        split[tied[1:]] = (value[1:] != value[:-1]) & (group[1:] == group[:-1])
        run = run + np.cumsum(split)
    return order


def _windows(texts: np.ndarray, before: np.ndarray, after: np.ndarray, length: int, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bytes before the anchor and hash of every window in rows of surroundings.

    The hash includes the bytes before the anchor. A window may hold two anchors, and without this
    it would meet itself.
    """
    width = texts.shape[1]
    hashed = Hashed(texts.ravel())
    rows, back = np.nonzero((np.arange(side + 1)[None, :] <= before[:, None]) & (length - np.arange(side + 1)[None, :] <= after[:, None]))
    start = rows * width + side - back
    return rows, back, mix(hashed.of(start, start + length) + back.astype(np.uint64))


def _surroundings(rows: pd.DataFrame, length: int, side: int) -> np.ndarray:
    """Each row's text around its anchor, the anchor always at column ``side``."""
    padded = [bytes(side - b) + t + bytes(length - a) for t, b, a in zip(rows["around_text"], rows["before"], rows["after"])]
    return np.frombuffer(b"".join(padded), np.uint8).reshape(len(rows), side + length)


def repeats_of_sorted(texts: np.ndarray, before: np.ndarray, after: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Most and fewest bytes before the anchor in each row's repeated windows; -1 and more than fit if none repeats.

    Rows are sorted from the anchor on. Suffixes that start one byte earlier are sorted by that byte
    and then as before, and two of them share one byte more than the least that lay between them.
    """
    n, side = len(texts), texts.shape[1] - length
    most, least = np.full(n, -1), np.full(n, side + 1)
    common = np.zeros(n + 1, np.int64)  # bytes shared with the row before
    for at in range(1, n, _BLOCK):
        differs = texts[at:at + _BLOCK, side:] != texts[at - 1:min(at + _BLOCK, n) - 1, side:]
        common[at:at + len(differs)] = np.where(differs.any(1), differs.argmax(1), length)
    common[common < gram] = 0
    group = np.cumsum(common[:n] == 0) * 256
    heads = np.ascontiguousarray(texts[:, :side].T)
    rows = np.arange(n)
    for back in range(side + 1):
        if back:
            keys = group + heads[side - back][rows]
            order = np.argsort(keys, kind="stable")
            same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]]) + 1
            between = np.stack([order[same - 1] + 1, order[same] + 1], 1).ravel()
            shared = np.minimum.reduceat(common, between)[::2] if len(same) else common[:0]
            common = np.zeros(n + 1, np.int64)
            common[same] = np.minimum(shared + 1, length)
            rows = rows[order]
        if (common >= length).any():
            run = np.cumsum(common[:n] < length)
            real = (before[rows] >= back) & (after[rows] >= length - back)  # others reach into the padding
            again = rows[real & (np.bincount(run[real], minlength=run[-1] + 1)[run] > 1)]
            most[again] = back
            least[again] = np.minimum(least[again], back)
    return most, least


def _compare_bucket(length: int, gram: int) -> Callable:
    side = length - gram

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [p for p in parts if len(p)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        texts = _surroundings(rows, length, side)
        order = multikey_order(texts[:, side:])
        rows, texts = rows.iloc[order].reset_index(drop=True), texts[order]
        before, after = rows["before"].to_numpy(), rows["after"].to_numpy()
        most, least = repeats_of_sorted(texts, before, after, length, gram)
        hit = np.flatnonzero(most >= 0)
        start = rows["at"].to_numpy()[hit]
        yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[hit], "start": start - most[hit], "end": start - least[hit] + length})
    return compare


def _cut_surroundings(length: int, gram: int) -> Callable:
    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for doc_id, text, places in zip(part["doc_id"], part["text"], part["places"]):
                data = text.encode()
                rows += [(doc_id, p["gram"], p["at"], p["before"], p["after"], data[p["at"]:p["at"] + gram], data[p["at"] - p["before"]:p["at"] + p["after"]])
                         for p in places]
            yield pd.DataFrame(rows, columns=["doc_id", "gram", "at", "before", "after", "lead", "around_text"])
    return cut


def _explode_windows(length: int, gram: int) -> Callable:
    side = length - gram

    def explode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for i in range(0, len(part), _BLOCK):
                own = part.iloc[i:i + _BLOCK]
                row, back, hashes = _windows(_surroundings(own, length, side), own["before"].to_numpy(), own["after"].to_numpy(), length, side)
                yield pd.DataFrame({"hash": hashes.view(np.int64), "doc_id": own["doc_id"].to_numpy()[row], "at": own["at"].to_numpy()[row], "back": back})
    return explode


def repeated_intervals(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``doc_id, start, end`` of byte intervals covered by repeated strings; they may overlap."""
    tables = RoundTables(docs.sparkSession, "repeated-bytes")
    docs = docs.select("doc_id", "text")
    found = tables.write(docs.mapInArrow(_find_anchors(length, gram), "gram long, around long, doc_id long, at int, before short, after short"), "anchors")
    place = F.struct("doc_id", "at", "before", "after")
    distinct = tables.write(found.groupBy("gram", "around").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place"))
                            .withColumn("alone", (F.col("n") == 1).cast("int")), "surroundings")
    whole = found.join(distinct.where(F.col("n") > 1).select("gram", "around"), ["gram", "around"], "left_semi").select(
        "doc_id", (F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("end"))
    shared = distinct.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.sum("alone").alias("alone")).where(
        (F.col("kinds") > 1) & (F.col("alone") > 0))
    open_places = distinct.join(shared.select("gram", "kinds"), "gram").select("gram", "kinds", "place.*")
    by_doc = open_places.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "at", "before", "after")).alias("places"))
    suffixes = tables.write(docs.join(by_doc, "doc_id").mapInPandas(
        _cut_surroundings(length, gram), "doc_id long, gram long, at int, before int, after int, lead binary, around_text binary"), "suffixes")
    large = tables.write(shared.where(F.col("kinds") > group_rows).select("gram"), "large-groups")
    buckets = max(1, suffixes.count() // BUCKET_ROWS)
    columns = "doc_id long, start int, end int"
    sorted_part = (suffixes.join(large, "gram", "left_anti").drop("gram").repartitionByRange(buckets, "lead")
                   .drop("lead").mapInPandas(_compare_bucket(length, gram), columns))
    windows = suffixes.join(large, "gram", "left_semi").mapInPandas(_explode_windows(length, gram), "hash long, doc_id long, at int, back int")
    again = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("hash")
    counted_part = windows.join(again, "hash", "left_semi").groupBy("doc_id", "at").agg(
        F.max("back").alias("most"), F.min("back").alias("least")).select(
        "doc_id", (F.col("at") - F.col("most")).alias("start"), (F.col("at") - F.col("least") + length).alias("end"))
    return whole.unionByName(sorted_part).unionByName(counted_part)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by intervals."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]]) if len(starts) else np.zeros(0, bool)
    return starts[new], reach[np.concatenate([new[1:], [True]])] if len(starts) else reach


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, **settings) -> DataFrame:
    """``doc_id, n_bytes, removed, kept``: removed runs as ``start, end``, and the remaining bytes."""
    spans = repeated_intervals(docs, length, **settings).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))

    def remove(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for doc_id, text, spans in zip(part["doc_id"], part["text"], part["spans"]):
                data, runs, kept, at = (text or "").encode(), [], [], 0
                if spans is not None:
                    starts, ends = merge_spans(np.array([s["start"] for s in spans]), np.array([s["end"] for s in spans]))
                    runs = [{"start": int(s), "end": int(e)} for s, e in zip(starts, ends)]
                for run in runs:
                    kept.append(data[at:run["start"]])
                    at = run["end"]
                rows.append((doc_id, len(data), runs, b"".join(kept) + data[at:]))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"])

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInPandas(
        remove, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
