"""Session settings and the shared checkpoint folder.

Iterative jobs (identity components) and the streaming jobs cut lineage or keep state in
the folder that the cluster names in ``spark.checkpoint.dir``. That setting is read from the
session; only a local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Settings a production session should carry; local sessions use the same ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(app_name: str = "adlens", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session for tests and timing runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, making sure the context uses it.

    A cluster must name it (``spark.checkpoint.dir``); a local session without one gets a
    fresh folder under the system temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="adlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What runs meanwhile sends rows to Python workers in batches of a few MB, so long texts take little memory.

    A session that sets a size of its own keeps it.
    """
    if spark.conf.get(_BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES, "4m")
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run's state."""
    root = checkpoint_root(spark)
    return root.rstrip("/") + "/" + f"{purpose}-{uuid.uuid4().hex}"


class RoundTables:
    """Intermediate tables of an iterative job, written under the shared checkpoint folder.

    Writing a round as Parquet and reading it back cuts the lineage with a single write job
    (a plain ``checkpoint`` computes its input twice unless it is also cached). Only folders
    created by this object are ever removed.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_path(spark, purpose)
        self._made: list[str] = []

    def write(self, df, name: str):
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        self._made.append(path)
        return self.spark.read.parquet(path)

    def remove_all_but_last(self) -> None:
        for path in self._made[:-1]:
            self._delete(path)
        self._made = self._made[-1:]

    def remove_all_except(self, *names: str) -> None:
        """Remove every table this object wrote except the named ones."""
        keep = {f"{self.root}/{n}" for n in names}
        for path in [p for p in self._made if p not in keep]:
            self._delete(path)
        self._made = [p for p in self._made if p in keep]

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
