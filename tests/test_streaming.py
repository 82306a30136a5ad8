"""Stream jobs end equal to their batch jobs after late lines and a restart."""

from __future__ import annotations

import datetime as dt
import pathlib

from otzyv.operators import  labels, tokens, vocabulary
from otzyv.sources import ingest
from otzyv.sources.tables import  REVIEW_LINES
from otzyv.streaming import dictionaries

EXPORT = dt.datetime(2016, 6, 1, 0, 0)
EARLY = dt.datetime(2016, 1, 5, 10, 30)


def _rows():
    # made-up export lines: two files, a header, blank lines and a redelivered copy
    late_part = [
        (13, "f1", 3, 1, EXPORT, EXPORT, "кот дом"),
        (14, "f1", 4, 1, EARLY, EXPORT, "  "),
        (21, "f2", 0, 2, None, EXPORT, "content"),
        (22, "f2", 1, 2, EARLY, EXPORT, "дом"),
    ]
    early_part = [
        (10, "f1", 0, 1, None, EXPORT, "content"),
        (11, "f1", 1, 1, EARLY, EXPORT, "кот"),
        (12, "f1", 2, 1, EARLY, EXPORT, None),
        (22, "f2", 1, 2, EARLY, EXPORT, "дом"),
        (13, "f1", 3, 1, EXPORT, EXPORT, "кот дом"),
    ]
    return late_part, early_part


def _two_runs(spark, root, start):
    late_part, early_part = _rows()
    source = f"{root}/arrivals"
    state = f"{root}/state"
    spark.createDataFrame(late_part, REVIEW_LINES).write.parquet(f"{source}/chunk_0")
    start(source, state).awaitTermination()
    spark.createDataFrame(early_part, REVIEW_LINES).write.parquet(f"{source}/chunk_1")
    start(source, state).awaitTermination()
    return state, spark.createDataFrame(late_part + early_part, REVIEW_LINES)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_hourly_counts_count_each_review_once_in_its_own_hour(spark, scratch_dir):
    state, _ = _two_runs(
        spark,
        scratch_dir,
        lambda src, st: dictionaries.start_hourly_review_counts(spark, src, st, max_files_per_trigger=1),
    )
    got = {(r["shop_id"], r["hour_start"]): r["reviews"] for r in dictionaries.hourly_review_counts_table(spark, state).collect()}
    hour = EARLY.replace(minute=0)
    assert got == {(1, hour): 1, (1, EXPORT): 1, (2, hour): 1}


def _drain_in_two_runs(root, parts, start):
    """Let each part arrive and be drained by a new run on the same state."""
    for number, part in enumerate(parts):
        part.write.parquet(f"{root}/arrivals/chunk_{number}")
        start(f"{root}/arrivals", f"{root}/state").awaitTermination()
    return f"{root}/state", parts[0].unionByName(parts[1])


def test_token_counts_equal_the_batch_vocabulary_with_state_on_disk(spark, scratch_dir):
    lexicon = spark.createDataFrame([("дом", "домик", 0)], "form string, lemma string, rank int")
    state, lines = _two_runs(
        spark,
        scratch_dir,
        lambda src, st: dictionaries.start_token_counts(spark, src, lexicon, st, max_files_per_trigger=1),
    )
    docs = ingest.ingest_review_lines(lines).select("line_id", "text")
    streamed = dictionaries.token_counts_table(spark, state)
    assert _sorted(streamed) == [("домик", 2, 2), ("кот", 2, 2)]
    assert _sorted(streamed) == _sorted(vocabulary.review_vocabulary(tokens.prepare_tokens(docs, lexicon)))
    assert "RocksDB" in spark.read.text(f"{state}/checkpoint/offsets/0", wholetext=True).first()[0]


def test_a_stream_keeps_its_state_in_few_parts_whatever_the_number_of_shuffle_partitions(spark, scratch_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        spark.createDataFrame(_rows()[0], REVIEW_LINES).write.parquet(f"{scratch_dir}/arrivals/chunk_0")
        dictionaries.start_hourly_review_counts(spark, f"{scratch_dir}/arrivals", f"{scratch_dir}/state").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [path for path in pathlib.Path(f"{scratch_dir}/state/checkpoint/state/0").iterdir() if path.name.isdigit()]
    assert len(parts) == max(16, spark.sparkContext.defaultParallelism)
    assert [row.reviews for row in dictionaries.hourly_review_counts_table(spark, f"{scratch_dir}/state").collect()] == [1, 1]
