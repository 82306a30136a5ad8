"""Label jobs: alignment, examples, splits, coverage and the evaluation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from otzyv.operators import evaluation, labels, tokens
from otzyv.plans import inputs
from otzyv.plans.storage import run_folder, store, write_table
from otzyv.sources import ingest
from otzyv.sources.tables import read_table


def align_reviews_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the label vector at its position in the file's label file."""
    return labels.align_reviews_labels(inputs.documents(spark, data_dir), inputs.labels(spark, data_dir))


def aspect_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled example per matched document and aspect."""
    return labels.aspect_examples(align_reviews_labels(spark, data_dir))


def aspect_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples, positives and negatives per aspect."""
    return labels.aspect_label_counts(aspect_examples(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every example with its side of the fixed 60/40 split."""
    return labels.split_train_test(aspect_examples(spark, data_dir)).select(
        "line_id", "aspect", "label", "side"
    )


def label_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: documents against label lines, valid, matched and surplus."""
    numbered = ingest.number_label_lines(read_table(spark, data_dir, "label_lines"))
    return labels.label_coverage_report(inputs.documents(spark, data_dir), numbered)


def aspect_rates_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled reviews marked positive per shop and aspect."""
    carry = ["shop_id"]
    aligned = labels.align_reviews_labels(inputs.documents(spark, data_dir), inputs.labels(spark, data_dir), carry)
    return labels.aspect_rates_by_shop(labels.aspect_examples(aligned, carry=carry))


def aspect_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmas that positively and negatively labelled reviews hold, with both shares' difference."""
    aligned = labels.align_reviews_labels(
        inputs.documents(spark, data_dir), inputs.labels(spark, data_dir), ["text"]
    )
    prepared = tokens.prepare_tokens(aligned.select("line_id", "labels", "text"), inputs.lexicon(spark, data_dir))
    return labels.aspect_words(labels.aspect_examples(store(prepared), carry=["tokens"]))


def _confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(evaluation.confusion_by_threshold(inputs.scored_examples(spark, data_dir)))


def confusion_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp and fp per aspect at every distinct score of the length-based scorer."""
    return _confusion(spark, data_dir).select("aspect", "threshold", "tp", "fp", "pos", "neg")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per aspect in order of falling threshold."""
    return evaluation.pr_curve(_confusion(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per aspect from (0, 0) to (1, 1)."""
    return evaluation.roc_curve(_confusion(spark, data_dir))


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas under the PR and ROC curves per aspect."""
    return evaluation.curve_areas(_confusion(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per aspect and threshold metrics with curve areas, stored as a table."""
    out = out_dir or run_folder(spark, "evaluation_report")
    report = evaluation.evaluation_report(_confusion(spark, data_dir))
    return write_table(report, f"{out}/report")


# Common table expressions of the reference SQL (DuckDB, raw tables as views):
# documents and valid label vectors numbered by position, and their matches.
_ALIGNED_CTES = """
lines AS (
    SELECT DISTINCT line_id, batch, line_no, value FROM review_lines
    WHERE value IS DISTINCT FROM 'content'
), docs AS (
    SELECT line_id, batch,
           row_number() OVER (PARTITION BY batch ORDER BY line_no, line_id) - 1 AS doc_no
    FROM lines
), numbered AS (
    SELECT batch,
           row_number() OVER (PARTITION BY batch ORDER BY line_no, line_id) - 1 AS doc_no,
           regexp_replace(coalesce(value, ''), ';+$', '') AS stripped
    FROM label_lines
), labels AS (
    SELECT batch, doc_no, CAST(string_split(stripped, ';') AS INTEGER[]) AS labels
    FROM numbered
    WHERE stripped <> '' AND regexp_full_match(stripped, '[0-9]+(;[0-9]+)*')
), aligned AS (
    SELECT d.line_id, d.batch, CAST(d.doc_no AS BIGINT) AS doc_no, l.labels
    FROM docs d JOIN labels l ON d.batch = l.batch AND d.doc_no = l.doc_no
), examples AS (
    SELECT line_id, aspect_id,
           coalesce(['speed', 'quality', 'price', 'gift', 'service', 'pack'][aspect_id + 1],
                    'aspect_' || aspect_id) AS aspect,
           CAST(value AS DOUBLE) AS label
    FROM (
        SELECT line_id, CAST(generate_subscripts(labels, 1) - 1 AS INTEGER) AS aspect_id,
               unnest(labels) AS value
        FROM aligned
    )
)
"""

# Reference SQL for the matched label vectors of each document.
ALIGN_REVIEWS_LABELS_SQL = "WITH" + _ALIGNED_CTES + "SELECT line_id, batch, doc_no, labels FROM aligned"

# Reference SQL for the per-aspect examples.
ASPECT_EXAMPLES_SQL = "WITH" + _ALIGNED_CTES + "SELECT line_id, aspect_id, aspect, label FROM examples"

# Reference SQL for the example counts per aspect.
ASPECT_LABEL_COUNTS_SQL = "WITH" + _ALIGNED_CTES + """
SELECT aspect, count(*) AS examples,
       count(*) FILTER (WHERE label = 1.0) AS positives,
       count(*) FILTER (WHERE label = 0.0) AS negatives
FROM examples GROUP BY aspect
"""

# Reference SQL for the train/test side of every example.
SPLIT_TRAIN_TEST_SQL = "WITH" + _ALIGNED_CTES + """
SELECT line_id, aspect, label,
       CASE WHEN ('0x' || substr(md5('100500:' || CAST(line_id AS VARCHAR)), 1, 8))::UBIGINT % 100 < 60
            THEN 'train' ELSE 'test' END AS side
FROM examples
"""

# Reference SQL for the per-file coverage of documents by label lines.
LABEL_COVERAGE_REPORT_SQL = "WITH" + _ALIGNED_CTES + """
, lab AS (
    SELECT batch, doc_no,
           stripped <> '' AND regexp_full_match(stripped, '[0-9]+(;[0-9]+)*') AS valid
    FROM numbered
), both_sides AS (
    SELECT coalesce(d.batch, l.batch) AS batch,
           d.doc_no IS NOT NULL AS is_doc,
           l.doc_no IS NOT NULL AS is_label,
           coalesce(l.valid, false) AS valid
    FROM docs d FULL OUTER JOIN lab l ON d.batch = l.batch AND d.doc_no = l.doc_no
)
SELECT batch,
       count(*) FILTER (WHERE is_doc) AS documents,
       count(*) FILTER (WHERE is_label) AS label_lines,
       count(*) FILTER (WHERE is_label AND valid) AS valid_labels,
       count(*) FILTER (WHERE is_doc AND valid) AS matched,
       count(*) FILTER (WHERE is_label AND NOT is_doc) AS surplus_labels
FROM both_sides GROUP BY batch
"""
