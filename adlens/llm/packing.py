"""Pack tokenized documents into as few fixed-length sequences as possible.

Only documents longer than a sequence are cut. The packing itself is decided on the counts of
pieces per length, at most one count per token position, so it is global and exact however many
documents there are:

1. Large pieces, above a third of the capacity, fit at most twice into one sequence. From the
   longest down, each is matched with the longest other large piece that still fits.
2. Smaller pieces, from the longest down, go into the fullest sequence with room for them, or
   open a new one.

Equal sequences are planned together as one pattern with a multiplicity. Every piece then finds
its place by its rank among the pieces of its length.

Defined cases: a NULL or empty text is one piece that holds only the end token; repeated rows
are packed as separate documents; an empty table gives an empty result.
"""

from __future__ import annotations

import bisect
import os
import re
import string
from array import array
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.text_hashes import slices
from adlens.session import RoundTables

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
RANK_GROUP_ROWS = 50_000
CACHE_BYTES = 90_000_000  # of encoded words, in each task
_ENTRY_BYTES = 180  # what a word and its ids take beside the word's own bytes
_CLOSING_MARK = re.compile(rb"[.,](?<=[a-z0-9][.,])(?!\S)")  # a single mark that ends a word
_BATCH_WORDS = 100  # given to the tokenizer at once
_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=1)
def load_tokenizer(path: str):
    """The tokenizer, which a worker keeps for all its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    For a tokenizer that ignores case and never joins across white space, so each word is encoded once
    and kept. If it never joins a word and a mark either, a full stop or comma after a word is taken as a
    word of its own. If it leaves plain letters as they are, words of such letters go straight to its
    model, which takes a third of the time. Once the kept words take half of ``most`` bytes they step back; those that occur
    again are taken over, the rest go when the next half is full.
    """

    def __init__(self, path: str, most: int = CACHE_BYTES):
        self.tokenizer = load_tokenizer(path)
        splitter = self.tokenizer.pre_tokenizer
        self.parts_marks = splitter is not None and all(len(splitter.pre_tokenize_str(w)) == 2 for w in ("a.", "a,", "1.", "1,"))
        letters = string.ascii_lowercase
        normal = letters if self.tokenizer.normalizer is None else self.tokenizer.normalizer.normalize_str(letters)
        plain = normal == letters and splitter is not None and [w for w, _ in splitter.pre_tokenize_str(letters)] == [letters]
        self.model = self.tokenizer.model if plain else None
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        self.most, self.held = most, 0

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text. Their words are looked up together, each once."""
        lowered = [_CLOSING_MARK.sub(rb" \g<0>", t.lower()) if self.parts_marks else t.lower() for t in texts]
        split = [t.split() for t in lowered]
        if self.held > self.most // 2:
            self.earlier, self.known, self.held = self.known, {}, 0
        new = set().union(*split).difference(self.known)
        again = set(filter(self.earlier.__contains__, new))
        self._keep(again, map(self.earlier.__getitem__, again))
        new -= again
        if self.model:
            plain = list(filter(bytes.isalpha, new))  # true for ASCII letters only
            self._keep(plain, (array("I", [t.id for t in self.model.tokenize(w.decode())]).tobytes() for w in plain))
            new.difference_update(plain)
        new = list(new)
        for at in range(0, len(new), _BATCH_WORDS):
            own = new[at:at + _BATCH_WORDS]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in own], add_special_tokens=False)
            self._keep(own, (array("I", e.ids).tobytes() for e in found))
        return (b"".join(map(self.known.__getitem__, words)) for words in split)

    def _keep(self, words: Collection[bytes], ids: Iterable[bytes]) -> None:
        self.known.update(zip(words, ids))
        self.held += sum(map(len, words)) + _ENTRY_BYTES * len(words)


def encode_texts(column: pa.Array, encoder: WordEncoder) -> Iterator[bytes]:
    """The token ids of each text of a string column, NULL as empty."""
    for part in slices(column):
        yield from encoder.encode([part.data[start:end].tobytes() for start, end in zip(part.starts, part.ends)])


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS,
                 cache_bytes: int = CACHE_BYTES) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's tokens and the end token, cut to fit.

    ``ids`` holds little-endian unsigned 32-bit token ids. Each task keeps encoded words in
    ``cache_bytes``; less of it takes more time.
    """
    path = tokenizer or default_tokenizer()
    end = END_TOKEN.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path, cache_bytes)  # its words go with the task, so later steps in this worker have the memory
        names = ["doc_id", "piece", "start", "length", "ids"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            rows, held = [], 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_texts(batch.column(1), encoder)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, own))
                held += len(ids)
                if held > 8_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces: ``length, first rank, pieces, first sequence, offset``.

    A row covers consecutive ranks of one length, which go to consecutive sequences.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    used: dict[int, int] = defaultdict(int)
    places: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> runs of (first sequence, sequences)
    sizes: list[int] = []  # gaps that have runs, ascending
    sequences = 0

    def put(length: int, first: int, n: int, offset: int) -> None:
        places.append((length, used[length], n, first, offset))
        used[length] += n

    def leave(gap: int, first: int, n: int) -> None:
        if gap > 0 and n > 0:
            if not gaps[gap]:
                bisect.insort(sizes, gap)
            gaps[gap].append((first, n))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        k = bisect.bisect_right(large, capacity - a) - 1
        b = large[k] if k >= 0 else 0
        if b == a and left[a] == 1:
            b = large[k - 1] if k > 0 else 0
        n = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
        put(a, sequences, n, 0)
        left[a] -= n
        if b:
            put(b, sequences, n, a)
            left[b] -= n
        leave(capacity - a - b, sequences, n)
        sequences += n
        large = [x for x in large if left[x]] if not left[a] or (b and not left[b]) else large

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        todo = left[length]
        while todo:
            k = bisect.bisect_left(sizes, length)
            if k < len(sizes):
                gap = sizes[k]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(k)
            else:
                gap, first = capacity, sequences
                n = -(-todo // (capacity // length))
                sequences += n
            each = min(gap // length, todo)
            full = min(n, todo // each)
            for i in range(each):
                put(length, first, full, capacity - gap + i * length)
            leave(gap - each * length, first, full)
            todo -= each * full
            if full < n and todo and todo < each:
                for i in range(todo):
                    put(length, first + full, 1, capacity - gap + i * length)
                leave(gap - todo * length, first + full, 1)
                todo, full = 0, full + 1
            leave(gap, first + full, n - full)
    return places


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``.

    Collected are the counts per length, ``capacity`` rows at most; the plan made from them is
    broadcast. Ranks are counted within hashed parts of a length, so a length that very many
    pieces share is spread over many tasks.
    """
    spark = pieces.sparkSession
    stored = RoundTables(spark, "packing").write(pieces, "pieces")
    parts = max(1, stored.count() // RANK_GROUP_ROWS)
    keyed = stored.withColumn("__part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    counted = keyed.groupBy("length", "__part").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("length", "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    counts = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("__n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity) or [(0, 0, 0, 0, 0)],
                                 "__length long, __first long, __count long, __sequence long, __offset long")
    within = Window.partitionBy("length", "__part").orderBy("doc_id", "piece")
    ranked = (keyed.withColumn("__rank", F.row_number().over(within) - 1).join(before, ["length", "__part"])
              .withColumn("__rank", F.col("__rank") + F.col("__before")))
    placed = ranked.join(F.broadcast(plan), (F.col("length") == F.col("__length")) & (F.col("__rank") >= F.col("__first"))
                         & (F.col("__rank") < F.col("__first") + F.col("__count")))
    return placed.select(*pieces.columns, (F.col("__sequence") + F.col("__rank") - F.col("__first")).alias("sequence_id"),
                         F.col("__offset").alias("offset"))
