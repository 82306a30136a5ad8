"""Token replacement by lookup table."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Tokens of the documents that a task replaces at once: they bound its memory.
BLOCK_TOKENS = 1_000_000


def _replace_block(columns: list[str], tokens_col: str):
    """A function that replaces the tokens of a block's documents by the values fetched for them."""

    def run(docs, fetched):
        lists = docs[tokens_col].combine_chunks()
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        tokens = lists.flatten()
        if fetched.num_rows:
            place = pc.index_in(tokens, value_set=fetched["_key"].combine_chunks(), skip_nulls=True)
            tokens = pc.coalesce(fetched["_value"].combine_chunks().take(place), tokens)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        replaced = pa.ListArray.from_arrays(offsets, tokens)
        return pa.table([replaced if name == tokens_col else docs[name] for name in columns], columns)

    return run


def replace_tokens(
    docs: DataFrame,
    mapping: DataFrame,
    id_col: str = "line_id",
    tokens_col: str = "tokens",
    key_col: str = "key",
    value_col: str = "value",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Replace every token found in ``mapping`` (unique on ``key_col``) by its value.

    Tokens keep their positions; unknown tokens pass through and empty lists
    stay empty. Other columns of ``docs`` are carried along. Documents are dealt
    to blocks, and each block fetches the values of its different tokens once,
    so no row per token is moved. ``docs`` is read three times, so it should be stored.
    """
    columns = [*(c for c in docs.columns if c != tokens_col), tokens_col]
    size = F.greatest(F.size(tokens_col), F.lit(1))
    blocks = max(1, math.ceil((docs.agg(F.sum(size)).first()[0] or 0) / block_tokens))
    placed = docs.select(*columns, F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias("_block"))
    different = placed.select(F.col("_block").alias("_of"), F.explode(F.array_distinct(tokens_col)).alias("_key")).distinct()
    lookup = mapping.select(F.col(key_col).alias("_key"), F.col(value_col).alias("_value")).where("_value is not null")
    kept = [field for field in docs.schema if field.name != tokens_col]
    return (
        placed.groupBy("_block")
        .cogroup(different.join(lookup, "_key").groupBy("_of"))
        .applyInArrow(_replace_block(columns, tokens_col), StructType([*kept, StructField(tokens_col, ArrayType(StringType()))]))
    )
