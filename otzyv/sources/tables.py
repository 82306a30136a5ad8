"""Declared schemas of the raw input tables and a reader that enforces them.

Inputs are never schema-inferred: a reader that silently widened a column
would change the parsing rules downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEW_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("batch", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

LABEL_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("batch", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

FREQ_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

SPELL_LINES = FREQ_LINES

LEXICON = T.StructType(
    [
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

DICT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SEARCHES = T.StructType([T.StructField("search_id", T.LongType()), T.StructField("value", T.StringType())])

SCHEMAS = {
    "review_lines": REVIEW_LINES,
    "label_lines": LABEL_LINES,
    "freq_lines": FREQ_LINES,
    "spell_lines": SPELL_LINES,
    "lexicon": LEXICON,
    "dict_pages": DICT_PAGES,
    "searches": SEARCHES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
