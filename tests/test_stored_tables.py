"""Stored dictionaries and classifiers, and what a stream reads back from its store."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from otzyv.operators import  labels
from otzyv.operators.joins import replace_tokens
from otzyv.operators.ordinal import with_ordinal
from otzyv.operators.tokens import alphabet_tokens
from otzyv.plans import model_jobs, storage
from otzyv.streaming import dictionaries


def _words(spark, rows):
    return spark.createDataFrame(rows, "word string, freq double")


def test_scores_of_stored_classifier(spark, scratch_dir):
    texts = [(i, ["good", "shop"] if i % 2 else ["bad", "shop", "slow"]) for i in range(40)]
    docs = spark.createDataFrame(texts, "line_id long, tokens array<string>")
    aligned = docs.select("line_id", F.lit("f").alias("batch"), F.col("line_id").alias("doc_no"), F.array(F.when(F.col("line_id") % 3 == 0, 0).otherwise((F.col("line_id") % 2).cast("int"))).alias("labels"))
    vectors, fitted = model_jobs.store_classifier(docs, aligned, scratch_dir)
    new = spark.createDataFrame([(1, ["shop", "good"]), (2, []), (3, ["never", "seen"]), (4, ["good", "shop"])], docs.schema)
    got = {r.line_id: r for r in model_jobs.score_documents(new, vectors, fitted).collect()}
    assert len(got) == 4 and got[2].probability == got[3].probability == 0.5 and got[2].prediction == 0.0
    assert got[1].probability == pytest.approx(got[4].probability) and got[1].probability != 0.5


def test_tokens_are_replaced_without_moving_a_row_for_each(spark):
    rows = [(1, "x", ["a", "b", None, "a"]), (2, "y", []), (3, None, None), (4, "z", ["c"])]
    docs = spark.createDataFrame(rows, "line_id long, shop string, tokens array<string>")
    mapping = spark.createDataFrame([("a", "A"), ("c", None), (None, "never")], "key string, value string")
    for block_tokens in (1, 100):
        replaced = replace_tokens(docs, mapping, block_tokens=block_tokens)
        got = {r.line_id: (r.shop, r.tokens) for r in replaced.collect()}
        assert got == {1: ("x", ["A", "b", None, "A"]), 2: ("y", []), 3: (None, []), 4: ("z", ["c"])}
    assert "posexplode" not in replaced._jdf.queryExecution().toString()


def test_only_the_newest_form_of_a_table_stays_stored(spark):
    newest = storage.NewestTable(spark, "counts")
    table = newest.write(spark.range(5).toDF("n"))
    for _ in range(3):
        table = newest.write(table.groupBy((F.col("n") + 1).alias("n")).count().select("n"))
    assert sorted(r.n for r in table.collect()) == [3, 4, 5, 6, 7]
    assert [path.name for path in Path(newest.folder.removeprefix("file:")).glob("[!.]*")] == ["3"]


def test_ordinals_are_gap_free_across_blocks(spark):
    rows = [("a", n * 3, n) for n in range(50)] + [("b", 7, 0), ("b", 900, 1)]
    table = spark.createDataFrame(rows, "g string, at int, expected long").repartition(4)
    numbered = with_ordinal(table, ["g"], "at", "n", block_size=7)
    assert numbered.where("n <> expected").isEmpty() and numbered.count() == 52


def test_train_side_is_fixed(spark):
    # First 8 hex digits of md5('100500:<id>') modulo 100, worked out with hashlib.
    import hashlib

    rows = spark.createDataFrame([(i, "x", 1.0) for i in range(200)], "line_id long, aspect string, label double")
    for r in labels.split_train_test(rows).collect():
        part = int(hashlib.md5(f"100500:{r.line_id}".encode()).hexdigest()[:8], 16) % 100
        assert r.side == ("train" if part < 60 else "test")
