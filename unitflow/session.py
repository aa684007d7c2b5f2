"""Session helpers: where intermediate tables go and how they are written.

Multi-stage jobs (the replay runs one allocation stage per tree level) cut their
lineage by writing intermediate results as Parquet under the session's
checkpoint folder and reading them back.  A written table survives the loss of
the executors that computed it, and later stages read it column-pruned.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder; a
    cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="unitflow-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


class Scratch:
    """A run-scoped folder of intermediate tables under the checkpoint root."""

    def __init__(self, spark: SparkSession, label: str = "run"):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/unitflow-{label}-{uuid.uuid4().hex[:12]}"
        self._n = 0

    def path(self, name: str) -> str:
        self._n += 1
        return f"{self.root}/{self._n:03d}-{name}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame reading it back."""
        target = self.path(name)
        df.write.mode("error").parquet(target)
        return self.spark.read.parquet(target)


def write_units(df: DataFrame, target: str, mode: str = "error") -> None:
    """Write rows of single units, in which each serial is stored as its difference from the one before."""
    df.write.mode(mode).option("parquet.writer.version", "v2").option("parquet.enable.dictionary#serial", "false").parquet(target)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]
