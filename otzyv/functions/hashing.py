"""Deterministic, partition-independent hashing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed and training share of the train/test split.
SPLIT_SEED = 100500
TRAIN_PERCENT = 60


def split_percentile(key: Column, seed: int = SPLIT_SEED) -> Column:
    """0..99 from the first 8 hex digits of md5('<seed>:<key>') read as unsigned."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(100))


def train_side(key: Column, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' or 'test' for a key, independent of partitioning and row order."""
    return F.when(split_percentile(key, seed) < train_percent, F.lit("train")).otherwise(
        F.lit("test")
    )


def hash_bucket(key: Column, buckets: int) -> Column:
    """A stable bucket number in 0..buckets-1 for spreading or salting keys."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
