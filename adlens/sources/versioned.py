"""A result table kept current from update-mode micro-batches.

Each micro-batch carries the new totals of the keys it changed. ``merge`` writes version
``batch_id`` as the previous version with those keys replaced (keys compare null-safely, so
a NULL group is a key like any other). Versions are immutable folders ``v=<batch_id>``, and a
version counts only once its ``_SUCCESS`` marker exists. A batch that Spark replays after a
failure rewrites its own version from the one before it, so it can never be counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "v="


class KeyedResultTable:
    """Versions of a keyed result table; see the module docstring.

    ``keep_versions`` bounds the versions kept from this object's own writes: after each
    merge, older versions written by this object in this run are removed, always keeping at
    least the newest two so a replayed batch still finds its predecessor. Versions written
    by earlier runs are never touched. ``None``, the default, keeps everything, so no reader
    loses the version it is reading.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], keep_versions: int | None = None):
        if keep_versions is not None and keep_versions < 2:
            raise ValueError("keep_versions must be at least 2")
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.keep_versions = keep_versions
        self._written: list[int] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        jvm, root, fs = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith(_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[len(_PREFIX):]))
        return sorted(found)

    def version_path(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:020d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        """The latest (or the given) committed version, or None before the first batch."""
        versions = self.versions()
        if version is None:
            if not versions:
                return None
            version = versions[-1]
        return self.spark.read.parquet(self.version_path(version))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Write version ``batch_id``: the previous version with the batch's keys replaced."""
        earlier = [v for v in self.versions() if v < batch_id]
        batch = batch.persist()
        try:
            if earlier:
                previous = self.spark.read.parquet(self.version_path(earlier[-1]))
                changed = batch.select(*[F.col(k).alias(f"__k_{k}") for k in self.keys])
                cond = [previous[k].eqNullSafe(changed[f"__k_{k}"]) for k in self.keys]
                merged = previous.join(changed, cond, "left_anti").unionByName(batch.select(*previous.columns))
            else:
                merged = batch
            merged.write.mode("overwrite").parquet(self.version_path(batch_id))
        finally:
            batch.unpersist()
        if batch_id not in self._written:
            self._written.append(batch_id)
        self._prune()

    def _prune(self) -> None:
        if self.keep_versions is None:
            return
        newest = sorted(self._written)
        for version in newest[:-self.keep_versions]:
            jvm, _, fs = self._fs()
            fs.delete(jvm.org.apache.hadoop.fs.Path(self.version_path(version)), True)
            self._written.remove(version)


class KeyedChangeLog:
    """A keyed table kept as an append-only log of new values, for large tables.

    Each micro-batch appends only the rows of the keys it changed, into its own partition
    ``batch_id=<n>``; a batch that Spark replays overwrites exactly that partition, so nothing
    is counted twice. Reading takes, per key, the row of the latest batch (keys compare as
    groups, so a NULL key is a key like any other). Writes cost the size of the change, not of
    the table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys

    def _partition(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self._partition(batch_id))

    def read(self) -> DataFrame | None:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return None
        log = self.spark.read.parquet(self.path)
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
        return latest.select(*self.keys, *[F.col("__v")[c].alias(c) for c in values])
