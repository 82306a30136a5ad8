"""Run a Python function over the Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_columns(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df``; no rows are shuffled.

    ``function`` is made once per task by calling the factory passed here, so
    costly set-up runs once; it takes the batch's columns as Python lists and
    returns the output columns, in the order of ``schema``.
    """
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches):
        per_batch = function()
        for batch in batches:
            columns = per_batch(*(column.to_pylist() for column in batch.columns))
            arrays = [pa.array(c, field.type) for c, field in zip(columns, arrow)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, schema)


def edit_batches(df: DataFrame, function: Callable) -> DataFrame:
    """Filter or edit whole Arrow batches; every column of ``df`` stays.

    ``function`` is a factory as in ``map_columns``; what it makes takes and
    returns a record batch of the same schema.
    """

    def run(batches):
        per_batch = function()
        for batch in batches:
            yield per_batch(batch)

    return df.mapInArrow(run, df.schema)


def with_texts(batch: pa.RecordBatch, texts: list, text_col: str = "text", length_col: str = "n_chars"):
    """The batch with its texts replaced and, where it has one, the length column renewed."""
    names = batch.schema.names
    batch = batch.set_column(names.index(text_col), batch.schema.field(text_col), pa.array(texts, batch.schema.field(text_col).type))
    if length_col in names:
        field = batch.schema.field(length_col)
        lengths = pa.array([None if t is None else len(t) for t in texts], field.type)
        batch = batch.set_column(names.index(length_col), field, lengths)
    return batch
