"""Judge URLs by a list of host and path rules, kept as a sorted array of digests.

The list is written as one file: the sorted 64-bit xxhash keys of all rules, then their verdicts
and full texts. Workers receive a copy of the file and map it into memory, so a list of many
millions of rules costs no heap and is shared by all workers of a machine. Every URL gives one
key per host suffix and rule path length; all keys of a batch are looked up by one binary search,
and a hit counts only if the stored text is the same, so colliding digests do no harm.

A rule ``(allow, "example.com/en/")`` fits its host and all subdomains, where the URL's path
starts with the rule's. The longest fitting rule wins. URLs that no rule fits are allowed.

Defined cases: for a URL that is NULL or has no ``://``, host and path are empty, no rule fits and
it is allowed. Repeated rules count once, the last verdict holding. Only the URL column is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import scratch_path

_URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_opened: dict[str, DigestList] = {}


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _URL_PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, 2), F.lit(""))


def pack_rules(rules: Iterable[tuple[str, str]]) -> bytes:
    """The digest file of ``(verdict, rule)`` pairs; a verdict is ``allow`` or ``block``."""
    last = {rule: verdict for verdict, rule in rules}
    keyed = sorted((xxhash.xxh64_intdigest(rule), rule, verdict) for rule, verdict in last.items())
    texts = [rule.encode() for _, rule, _ in keyed]
    lengths = sorted({len(rule) - rule.index("/") for _, rule, _ in keyed})
    parts = [np.array([len(keyed), len(lengths)], "<u8"), np.array(lengths, "<u8"), np.array([k for k, _, _ in keyed], "<u8"),
             np.cumsum([0, *map(len, texts)]).astype("<u8"), np.array([v == "allow" for _, _, v in keyed], "<u8")]
    return b"".join([*(p.tobytes() for p in parts), *texts])


class DigestList:
    """A digest file mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n, paths = (int(x) for x in data[:16].view("<u8"))
        cells = data[16:16 + 8 * (paths + 3 * n + 1)].view("<u8")
        self.path_lengths = [int(x) for x in cells[:paths]]
        self.keys, self.ends, self.allows = cells[paths:paths + n], cells[paths + n:paths + 2 * n + 1], cells[paths + 2 * n + 1:]
        self.texts = data[16 + 8 * len(cells):]

    def judge(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[bool]]:
        """The winning rule of each URL, if any, and whether it allows the URL."""
        rows, probes = [], []
        for row, (host, path) in enumerate(zip(hosts, paths)):
            while host:
                own = [host + path[:n] for n in self.path_lengths if n <= len(path)]
                probes += own
                rows += [row] * len(own)
                host = host.partition(".")[2]
        keys = np.fromiter(map(xxhash.xxh64_intdigest, probes), np.uint64, len(probes))
        at = np.searchsorted(self.keys, keys)
        best: list[str | None] = [None] * len(hosts)
        allows = [True] * len(hosts)
        for i in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == keys) if len(self.keys) else ():
            k = int(at[i])
            while k < len(self.keys) and self.keys[k] == keys[i]:
                row, probe = rows[i], probes[i]
                if bytes(self.texts[int(self.ends[k]):int(self.ends[k + 1])]) == probe.encode() and len(probe) > len(best[row] or ""):
                    best[row], allows[row] = probe, bool(self.allows[k])
                k += 1
        return best, allows


def share_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Write the digest file to the shared checkpoint folder and send it to every worker."""
    name = f"url-rules-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{scratch_path(spark, 'url-rules')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(bytearray(pack_rules(rules)))
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to ``pages``, replacing columns of these names."""
    name = share_rules(pages.sparkSession, rules)

    @F.pandas_udf("rule string, allowed boolean")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        if name not in _opened:
            _opened[name] = DigestList(SparkFiles.get(name))
        best, allows = _opened[name].judge(list(hosts), list(paths))
        return pd.DataFrame({"rule": pd.Series(best, dtype=object), "allowed": allows})

    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.withColumns({"__host": url_host(F.col(url)), "__path": url_path(F.col(url))})
            .withColumn("__judged", judged("__host", "__path"))
            .select(*own, F.col("__host").alias("host"), F.col("__path").alias("path"), F.col("__judged.rule").alias("rule"),
                    F.when(F.col("__judged.allowed"), "allow").otherwise("block").alias("verdict")))
