"""Jobs over the smallest table folder: laws that hold whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from otzyv.plans import  label_jobs


def test_split_is_the_same_for_every_aspect_of_a_document(spark, small_dir):
    sides = label_jobs.split_train_test(spark, small_dir)
    assert sides.groupBy("line_id").agg(F.countDistinct("side").alias("s")).where("s > 1").count() == 0
