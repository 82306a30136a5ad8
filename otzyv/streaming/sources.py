"""Streaming readers of the raw line tables, always with declared schemas, and where streams keep their state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from otzyv.sources.tables import SCHEMAS

# Files taken into one micro-batch unless the caller says otherwise.
DEFAULT_FILES_PER_TRIGGER = 64

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS = "spark.sql.shuffle.partitions"
BATCH_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Parts of a stream's state on clusters with fewer cores than that: a stream keeps its number for good.
LEAST_STATE_PARTS = 16


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB instead of executor memory, in a part for each core.

    Every micro-batch opens and saves each part, however few rows it brings, and a part
    on disk may hold many millions of keys. Other shuffles of a micro-batch stay as
    fine as the session has them. A stream takes its settings when it starts, so the
    session gets its own back afterwards. A restarted stream stays with the store and
    the number of parts that its checkpoint names.
    """
    usual = spark.conf.get(PARTITIONS)
    parts = min(int(usual), max(LEAST_STATE_PARTS, spark.sparkContext.defaultParallelism))
    settings = {STATE_STORE: ROCKSDB, PARTITIONS: str(parts), BATCH_PARTITIONS: spark.conf.get(BATCH_PARTITIONS, None) or usual}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Parquet files of ``table`` arriving anywhere below ``source_dir``.

    New files are picked up in arrival order; the query's checkpoint records
    which files were taken, so a restart neither skips nor repeats one.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
