"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix between tokens (a word with the white space before it,
or white space at the end). Where to cut is drawn from a hash of the document id, so reruns agree.

To find the cuts, a rolling hash divides the text into chunks whose ends depend on the bytes before
them only, so texts that share passages share chunks. Each worker keeps a summary of every chunk by
its full content: words, characters, and whether it begins and ends inside a word. Summaries of
neighbours add up to the text's number of tokens and show which chunk holds a cut; only that chunk
is read again.

Defined cases: a NULL text is like an empty one, which stays plain; a text that contains a mark stays
plain, so every text can be restored; rows with the same id are cut by the same draw, a NULL id like
an empty one; columns named like a result are replaced; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from adlens.llm.text_hashes import mix, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
CHANGED_PERCENT = 50  # texts that are rearranged
SUFFIX_FIRST_PERCENT = 80  # of those, texts whose suffix comes first
CHUNK_BITS = 8  # a chunk ends after 2**8 bytes on average
MEMO_BYTES = 32_000_000  # summaries that a worker keeps
_ROLLED_BYTES = 1 << 22
_ENTRY_BYTES = 250  # what a summary takes beside the chunk itself
_BYTE_HASHES = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_WORD = re.compile(rb"[^ \t-\r]+")
_WHITE = b" \t\n\x0b\x0c\r"
_INNER_BYTES = bytes(range(128, 192))  # bytes after the first of a character

Summary = tuple[int, int, bool, bool]  # words, characters, begins in a word, ends in a word


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where chunks end: after every byte whose rolling hash of the last 32 bytes starts with zeros."""
    found = []
    for at in range(0, len(data), _ROLLED_BYTES):
        before = min(at, 31)
        rolled = _BYTE_HASHES[data[at - before:at + _ROLLED_BYTES]]
        for step in (1, 2, 4, 8, 16):
            rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint32(step))
        ends = np.flatnonzero(rolled < np.uint32(1 << (32 - CHUNK_BITS))) + 1 - before
        found.append(ends[ends > 0] + at)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def summarize(chunk: bytes) -> Summary:
    return (len(chunk.split()), len(chunk.translate(None, _INNER_BYTES)), chunk[0] not in _WHITE, chunk[-1] not in _WHITE)


class ChunkMemo:
    """Chunk summaries by content, dropped together when they outgrow ``most`` bytes."""

    def __init__(self, most: int = MEMO_BYTES):
        self.known: dict[bytes, Summary] = {}
        self.most, self.held = most, 0

    def summary(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            found = summarize(chunk)
            self.held += len(chunk) + _ENTRY_BYTES
            if self.held > self.most:
                self.known, self.held = {}, len(chunk) + _ENTRY_BYTES
            self.known[chunk] = found
        return found


def cut_text(chunks: list[bytes], memo: ChunkMemo, first: int, second: int) -> tuple[int, int, int]:
    """Number of tokens, and characters before and inside the middle.

    The cuts come after ``first % (n + 1)`` and ``second % (n + 1)`` of ``n`` tokens, the smaller first.
    """
    own = [memo.summary(chunk) for chunk in chunks]
    words, inside = 0, False
    for chunk_words, _, begins, ends in own:
        words += chunk_words - (inside and begins)
        inside = ends
    n = words + (not inside and bool(own))
    low, high = sorted((first % (n + 1), second % (n + 1)))
    before = _characters_before(chunks, own, low, n)
    return n, before, _characters_before(chunks, own, high, n) - before


def _characters_before(chunks: list[bytes], own: list[Summary], tokens: int, n: int) -> int:
    """Characters of the first ``tokens`` of a text's ``n`` tokens."""
    if tokens == 0:
        return 0
    characters, words, inside = 0, 0, False
    for chunk, (chunk_words, chunk_characters, begins, ends) in zip(chunks, own):
        if tokens < n:
            joined = inside and begins
            if words == tokens and not joined:
                return characters  # the word ended with the chunk before
            place = tokens - words + joined  # the wanted word among those of this chunk
            if place < chunk_words or (place == chunk_words and not ends):
                for _, word in zip(range(place), _WORD.finditer(chunk)):
                    end = word.end()
                return characters + len(chunk[:end].translate(None, _INNER_BYTES))
            words += chunk_words - joined
        characters, inside = characters + chunk_characters, ends
    return characters


_memo = ChunkMemo()
_CUTS = ["n_tokens", "prefix_chars", "middle_chars"]


@F.arrow_udf(StructType([StructField(name, LongType()) for name in _CUTS]))
def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    rows: list[tuple[int, int, int]] = []
    draws = zip(first.to_pylist(), second.to_pylist())
    for part in slices(texts):
        data, ends = part.data.tobytes(), chunk_ends(part.data)
        for start, end in zip(part.starts.tolist(), part.ends.tolist()):
            inner = ends[np.searchsorted(ends, start, side="right"):np.searchsorted(ends, end)].tolist()
            edges = [start, *inner, end] if end > start else []
            rows.append(cut_text([data[a:b] for a, b in zip(edges, edges[1:])], _memo, *next(draws)))
    columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3
    return pa.StructArray.from_arrays(columns, _CUTS)


def _draws(doc_id: Column, seed: int) -> Iterator[Column]:
    """Four whole numbers below 2**32 drawn for a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return (F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))


def fill_in_middle(docs: DataFrame, seed: int = SEED, changed: int = CHANGED_PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Add ``n_tokens, form, prefix_chars, middle_chars, rearranged`` to documents with ``doc_id, text``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``, where
    ``rearranged`` is the text itself and the two lengths are NULL.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    first, second, change, order = _draws(F.col("doc_id"), seed)
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (change % 100 >= changed), "plain")
            .when(order % 100 < suffix_first, "spm").otherwise("psm"))
    results = ["n_tokens", "form", "prefix_chars", "middle_chars", "rearranged"]
    kept = [c for c in docs.columns if c not in results]
    cut = docs.select(*kept, form.alias("form"), _cuts(text, first, second).alias("__cut"))
    before, inside = F.col("__cut.prefix_chars"), F.col("__cut.middle_chars")
    prefix = F.substring(text, F.lit(1), before.cast("int"))
    middle = F.substring(text, (before + 1).cast("int"), inside.cast("int"))
    suffix = F.substring(text, (before + inside + 1).cast("int"), F.length(text))
    rearranged = (F.when(F.col("form") == "plain", text)
                  .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
                  .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    changes = F.col("form") != "plain"
    return cut.select(*kept, F.col("__cut.n_tokens").alias("n_tokens"), "form", F.when(changes, before).alias("prefix_chars"),
                      F.when(changes, inside).alias("middle_chars"), rearranged.alias("rearranged"))


def restored_text(rearranged: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(rearranged, "|".join((PREFIX, SUFFIX, MIDDLE)), 4)
    return (F.when(form == "plain", rearranged).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
