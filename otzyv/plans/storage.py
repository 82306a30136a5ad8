"""Where jobs keep what they write: a shared folder named by the cluster.

Jobs write their outputs and cut long lineages under the folder configured as
``spark.checkpoint.dir``, which on a cluster is shared storage every executor
can reach. Each run takes a fresh sub-folder, so reruns never overwrite or
delete anything they did not create.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder; fails loudly when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root and sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        # A local session has one machine, so a fresh local folder is shared
        # by all its tasks; clusters must name shared storage themselves.
        root = tempfile.mkdtemp(prefix="otzyv-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job``."""
    return f"{shared_root(spark)}/otzyv/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of the executors that computed them.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside remove their shuffle files as soon as they end; the session gets its own setting back."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as compressed Parquet at ``path`` and return the table read back."""
    spark = df.sparkSession
    with shuffles_removed(spark):
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame) -> DataFrame:
    """As :func:`materialize`, but compressed: for tables that grow with the input."""
    return write_table(df, run_folder(df.sparkSession, "stored"))


class NewestTable:
    """A table that is made anew again and again, each time from the one before.

    Only the newest form stays: once it is stored, the folder of the one before, made here as well, is removed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.forms = spark, run_folder(spark, job), 0

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        table = write_table(df, f"{self.folder}/{self.forms}", partition_by)
        self.remove()
        self.forms += 1
        return table

    def remove(self) -> None:
        """Remove the newest form, once nothing reads it any more."""
        if self.forms:
            newest = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{self.forms - 1}")
            newest.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(newest, True)
