"""Label alignment, unpivoting into per-aspect examples, and label reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otzyv.functions.hashing import SPLIT_SEED, TRAIN_PERCENT, train_side

# Aspect names by label position, in label-file order.
ASPECTS = ("speed", "quality", "price", "gift", "service", "pack")


def align_reviews_labels(docs: DataFrame, labels: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Inner join of documents and valid label rows on (batch, doc_no).

    Surplus rows on either side drop out; lengths are not checked. The columns
    ``carry`` of the documents are kept.
    """
    return docs.select("line_id", "batch", "doc_no", *carry).join(
        labels.select("batch", "doc_no", "labels"), ["batch", "doc_no"], "inner"
    ).select("line_id", "batch", "doc_no", "labels", *carry)


def aspect_name(aspect_id: F.Column, names: Sequence[str] = ASPECTS) -> F.Column:
    """Name of a label position; positions beyond ``names`` become 'aspect_<i>'."""
    return F.coalesce(
        F.try_element_at(F.array(*[F.lit(n) for n in names]), aspect_id + 1),
        F.concat(F.lit("aspect_"), aspect_id.cast("string")),
    )


def aspect_examples(
    aligned: DataFrame, names: Sequence[str] = ASPECTS, carry: Sequence[str] = ()
) -> DataFrame:
    """One example per matched document and label position, with the columns ``carry``."""
    exploded = aligned.select("line_id", *carry, F.posexplode("labels").alias("aspect_id", "value"))
    return exploded.select(
        "line_id",
        F.col("aspect_id").cast("int").alias("aspect_id"),
        aspect_name(F.col("aspect_id"), names).alias("aspect"),
        F.col("value").cast("double").alias("label"),
        *carry,
    )


def aspect_label_counts(examples: DataFrame) -> DataFrame:
    """Examples, positives and negatives per aspect present."""
    return examples.groupBy("aspect").agg(
        F.count(F.lit(1)).alias("examples"),
        F.count(F.when(F.col("label") == 1.0, 1)).alias("positives"),
        F.count(F.when(F.col("label") == 0.0, 1)).alias("negatives"),
    )


def split_train_test(
    examples: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Tag every example 'train' or 'test' by a hash of its document id."""
    return examples.withColumn("side", train_side(F.col("line_id"), seed, train_percent))


def label_coverage_report(docs: DataFrame, numbered_labels: DataFrame) -> DataFrame:
    """Per file: documents, label lines, valid ones, matches and surplus labels.

    ``numbered_labels`` holds every label line with ``batch, doc_no, valid``.
    Documents are numbered gap-free from 0, so a label line is surplus (at or
    beyond the document count) exactly when no document has its position.
    Everything comes from one outer join on (batch, doc_no) and one aggregate.
    """
    d = docs.select("batch", "doc_no", F.lit(True).alias("is_doc"))
    lab = numbered_labels.select("batch", "doc_no", F.lit(True).alias("is_label"), "valid")
    both = d.join(lab, ["batch", "doc_no"], "full_outer")
    is_doc = F.coalesce(F.col("is_doc"), F.lit(False))
    is_label = F.coalesce(F.col("is_label"), F.lit(False))
    valid = F.coalesce(F.col("valid"), F.lit(False))
    return both.groupBy("batch").agg(
        F.count(F.when(is_doc, 1)).alias("documents"),
        F.count(F.when(is_label, 1)).alias("label_lines"),
        F.count(F.when(is_label & valid, 1)).alias("valid_labels"),
        F.count(F.when(is_doc & valid, 1)).alias("matched"),
        F.count(F.when(is_label & ~is_doc, 1)).alias("surplus_labels"),
    )


def aspect_rates_by_shop(examples: DataFrame) -> DataFrame:
    """Per shop and aspect: examples, positives and the positive share."""
    return (
        examples.groupBy("shop_id", "aspect")
        .agg(
            F.count(F.lit(1)).alias("examples"),
            F.count(F.when(F.col("label") == 1.0, 1)).alias("positives"),
        )
        .withColumn("positive_rate", F.col("positives") / F.col("examples"))
    )


def aspect_words(examples: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Per aspect and token: in which shares of the positive and negative examples it occurs.

    ``examples`` has ``aspect, label`` and the document's tokens; other labels than 0
    and 1 are left out. A share without examples is 0.
    """
    judged = examples.where(F.col("label").isin(0.0, 1.0))
    positive = F.count(F.when(F.col("label") == 1.0, 1))
    negative = F.count(F.when(F.col("label") == 0.0, 1))
    totals = judged.groupBy("aspect").agg(positive.alias("_pos"), negative.alias("_neg"))
    held = judged.select("aspect", "label", F.explode(F.array_distinct(tokens_col)).alias("token"))
    counts = held.groupBy("aspect", "token").agg(
        positive.alias("pos_documents"), negative.alias("neg_documents")
    )

    def share(part: str, whole: str) -> F.Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))

    # One row per aspect, as many as a label line has fields.
    return counts.join(F.broadcast(totals), "aspect").select(
        "aspect",
        "token",
        "pos_documents",
        "neg_documents",
        (share("pos_documents", "_pos") - share("neg_documents", "_neg")).alias("difference"),
    )
