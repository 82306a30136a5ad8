"""Streaming jobs that keep keyed tables current: dictionaries and counts.

Each keeps a merged table (see :mod:`otzyv.streaming.tables`): version *n*
holds what micro-batch *n* brings, so a batch costs what it changes, a replayed
batch writes the same version again and nothing is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from otzyv.operators import frequency, html_tables, tokens, vocabulary
from otzyv.sources.ingest import (
    REVIEW_HEADER,
    drop_header_lines,
    ingest_dictionary_pages,
    ingest_frequency_table,
)
from otzyv.streaming.documents import adaptive, is_review, start_foreach_batch
from otzyv.streaming.sources import DEFAULT_FILES_PER_TRIGGER, read_stream, state_on_disk
from otzyv.streaming.tables import merge_version, read_merged, write_snapshot

WORD_FREQ = T.StructType([T.StructField("word", T.StringType()), T.StructField("freq", T.DoubleType())])

PAGE_WORDS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("freq", T.DoubleType()),
        T.StructField("page_id", T.LongType()),
    ]
)

TOKEN_COUNTS = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("occurrences", T.LongType()),
        T.StructField("documents", T.LongType()),
    ]
)

HOURLY_COUNTS = T.StructType(
    [
        T.StructField("shop_id", T.LongType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("reviews", T.LongType()),
    ]
)


def latest_page_wins(rows: DataFrame) -> DataFrame:
    """One row per word, from its highest page."""
    best = rows.groupBy("word").agg(F.max_by(F.struct("freq", "page_id"), "page_id").alias("_b"))
    return best.select("word", "_b.freq", "_b.page_id")


def add_frequencies(rows: DataFrame) -> DataFrame:
    """One row per word with the sum of its frequencies."""
    return rows.groupBy("word").agg(F.sum("freq").alias("freq"))


def add_counts(rows: DataFrame) -> DataFrame:
    """One row per token with its occurrences and documents added up."""
    return rows.groupBy("token").agg(*(F.sum(c).cast("long").alias(c) for c in ("occurrences", "documents")))


def highest_counts(rows: DataFrame) -> DataFrame:
    """One row per shop and hour with its latest count; counts only grow."""
    return rows.groupBy("shop_id", "hour_start").agg(F.max("reviews").alias("reviews"))


# ---------------------------------------------------------------- HTML dictionary


def start_html_dictionary(
    spark: SparkSession,
    page_source: str,
    state_dir: str,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert each arriving page's words; per word the highest page_id wins.

    The table keeps the winning page id of every word, so a page that
    arrives late never overwrites a word from a higher page.
    """
    table = f"{state_dir}/dictionary"

    def process(batch: DataFrame, batch_id: int) -> None:
        pages = ingest_dictionary_pages(batch)
        rows = html_tables.row_frequency(html_tables.extract_table_rows(pages))
        page_words = html_tables.page_dictionary(rows).select("word", "freq", "page_id")

        merge_version(page_words, table, batch_id, PAGE_WORDS, latest_page_wins)

    stream = read_stream(spark, page_source, "dict_pages", max_files_per_trigger)
    return start_foreach_batch(stream, process, f"{state_dir}/checkpoint", "html_dictionary", available_now)


def html_dictionary_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_merged(spark, f"{state_dir}/dictionary", PAGE_WORDS, latest_page_wins).select("word", "freq")


# ---------------------------------------------------------------- frequency dictionary


def start_frequency_dictionary(
    spark: SparkSession,
    line_source: str,
    state_dir: str,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Add arriving frequency-list lines into the per-lemma dictionary.

    Header lines are dropped, unparsable lines go to a quarantine log, stop
    words are left out and each lemma's frequencies are summed.
    """
    table = f"{state_dir}/dictionary"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows, quarantine = ingest_frequency_table(batch)
        write_snapshot(quarantine, quarantine.select("source"), f"{state_dir}/quarantine", batch_id)
        sums = frequency.collapse_frequencies(frequency.drop_stop_word_rows(rows), how="sum")

        merge_version(sums.select("word", "freq"), table, batch_id, WORD_FREQ, add_frequencies)

    stream = read_stream(spark, line_source, "freq_lines", max_files_per_trigger)
    return start_foreach_batch(stream, process, f"{state_dir}/checkpoint", "frequency_dictionary", available_now)


def frequency_dictionary_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_merged(spark, f"{state_dir}/dictionary", WORD_FREQ, add_frequencies)


# ---------------------------------------------------------------- token counts


def start_token_counts(
    spark: SparkSession,
    review_source: str,
    lexicon: DataFrame,
    state_dir: str,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep lemma occurrence and document counts over all arriving documents.

    Redelivered copies are dropped by the stream's own state (every line id
    seen, kept on disk and in the checkpoint), so a document counts once
    however late a copy arrives.
    """
    table = f"{state_dir}/counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        docs = drop_header_lines(batch, REVIEW_HEADER).select(
            "line_id", F.coalesce(F.col("value"), F.lit("")).alias("text")
        )
        counts = vocabulary.review_vocabulary(tokens.prepare_tokens(docs, lexicon))

        merge_version(counts.select(*TOKEN_COUNTS.names), table, batch_id, TOKEN_COUNTS, add_counts)

    stream = read_stream(spark, review_source, "review_lines", max_files_per_trigger).dropDuplicates(["line_id"])
    with state_on_disk(spark):
        return start_foreach_batch(stream, process, f"{state_dir}/checkpoint", "token_counts", available_now)


def token_counts_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_merged(spark, f"{state_dir}/counts", TOKEN_COUNTS, add_counts)


# ---------------------------------------------------------------- hourly review counts


def start_hourly_review_counts(
    spark: SparkSession,
    review_source: str,
    state_dir: str,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Count reviews per shop and UTC posting hour, however late they arrive.

    Copies are dropped and hours counted by the stream's own state. No
    watermark is set, so a review posted months before its export still
    lands in its hour; state, kept on disk, holds every line id and one row
    per shop and hour. Each batch upserts the hours it changed.
    """
    table = f"{state_dir}/counts"
    lines = read_stream(spark, review_source, "review_lines", max_files_per_trigger).dropDuplicates(["line_id"])
    reviews = drop_header_lines(lines, REVIEW_HEADER).where(is_review(F.col("value"), F.col("posted_at")))
    hourly = reviews.groupBy("shop_id", F.window("posted_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    changed_hours = hourly.select("shop_id", F.col("w.start").alias("hour_start"), "reviews")

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_version(batch.select(*HOURLY_COUNTS.names), table, batch_id, HOURLY_COUNTS, highest_counts)

    writer = (
        changed_hours.writeStream.outputMode("update")
        .foreachBatch(adaptive(process))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .queryName("hourly_review_counts")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_on_disk(spark):
        return writer.start()


def hourly_review_counts_table(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_merged(spark, f"{state_dir}/counts", HOURLY_COUNTS, highest_counts)
