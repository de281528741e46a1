"""Lookup joins whose strategy follows a checked size.

A side table is broadcast only after checking that it has at most ``max_broadcast_rows`` rows
and ``max_broadcast_bytes`` bytes (the check stops early, via ``limit``). A larger side is joined with a shuffle, in one
of two ways that keep a hot key (one app or one map cell can carry a large share of all rows)
out of a single task:

- ``"salt"``: the large side is salted and the side table replicated once per salt value. The
  salt is a hash of the row, so a repeated task deals its rows out as before.
  Right for dictionaries, which stay far smaller than the data even when replicated.
- ``"shuffle"``: a plain shuffle join; adaptive execution splits skewed partitions at
  runtime and copies only the matching slice of the side table. Right for side tables that
  grow with the data (an id-to-component map), where replicating the whole table would cost
  more than the skew.

Rows that carry long texts are costly to shuffle. ``mark_listed`` finds most rows that a list of
keys does not concern without moving them, so that only the others need a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
DEFAULT_MAX_BROADCAST_BYTES = 200_000_000
DEFAULT_SALT_BUCKETS = 32
_SALT = "__salt"
_FILTER_WORDS = 1 << 19  # of 64 bits each


def has_at_most(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows and, written as JSON, ``max_bytes`` bytes.

    Reads at most ``max_rows + 1`` rows per partition and shuffles only their sizes.
    """
    sizes = df.select(F.octet_length(F.to_json(F.struct(*df.columns))).alias("size"))
    found = sizes.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes")).first()
    return found["n"] <= max_rows and (found["bytes"] or 0) <= max_bytes


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    fallback: str = "salt",
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Equi-join ``big`` to a lookup table ``small`` that is unique on ``on``."""
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported lookup join type: {how}")
    if fallback not in ("salt", "shuffle"):
        raise ValueError(f"unknown fallback: {fallback}")
    if has_at_most(small, max_broadcast_rows, max_broadcast_bytes):
        return big.join(F.broadcast(small), on, how)
    if fallback == "shuffle":
        return big.join(small, on, how)
    hashed = [c for c, kind in big.dtypes if "map<" not in kind]
    salted_big = big.withColumn(_SALT, F.pmod(F.xxhash64(*hashed), F.lit(salt_buckets)).cast("int"))
    replicated = small.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(replicated, on + [_SALT], how).drop(_SALT)


def mark_listed(rows: DataFrame, key: str, listed: DataFrame, flag: str) -> DataFrame:
    """Add ``flag`` to ``rows``: false only where ``key`` is not in the one column of ``listed``.

    Some keys that are not listed are flagged too, more of them the longer the list. The broadcast
    filter has one bit per hashed key and a bounded size, so ``rows`` are not shuffled.
    """
    name, kind = listed.dtypes[0]

    def places(df: DataFrame, column: str) -> DataFrame:
        place = F.xxhash64(F.col(column).cast(kind))
        return df.withColumns({"__word": F.pmod(F.shiftright(place, 6), F.lit(_FILTER_WORDS)),
                               "__bit": F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))})

    words = places(listed, name).groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    marked = places(rows, key).join(F.broadcast(words), "__word", "left")
    return marked.select(*rows.columns, F.coalesce(F.col("__bits").bitwiseAND(F.col("__bit")) != 0, F.lit(False)).alias(flag))
