"""Corpus jobs over a folder of Parquet tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from otzyv.llm import (
    byte_bpe,
    mixing,
    near_copies,
    packing,
    quality,
    ranked_search,
    search,
    secrets,
    sharding,
    simhash,
    source_divergence,
    surrogates,
    warc,
)
from otzyv.sources.tables import table_path

# Rank file of the vocabulary, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.tiktoken"
SHARDS = 16


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def vocabulary() -> dict[bytes, int]:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the three basic kinds, and all spans as text."""
    found = secrets.find_secrets(documents(spark, data_dir))
    kinds = ("assign", "access", "hex")

    def of(*wanted: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*wanted))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(written(of(*kinds)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 shards of nearly equal bytes, neighbours in source, language and length together."""
    docs = documents(spark, data_dir)
    placed = sharding.kd_shards(
        docs,
        dimensions={"source": F.col("source"), "lang": F.col("lang"), "length": F.log1p("n_chars")},
        weight=F.coalesce(F.octet_length("text"), F.lit(0)) + 1,
        shards=SHARDS,
        keep={"text_crc32": F.crc32(F.col("text").cast("binary"))},
    )
    return placed.select(
        "doc_id",
        F.col("weight").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and list what the archives hold."""
    return warc.read_archives(warc.write_archives(spark.read.parquet(table_path(data_dir, "pages"))))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix_sources(documents(spark, data_dir)).drop("source")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality.judge(documents(spark, data_dir), measures)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *measures, base_failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by byte-level BPE and decode it again; digests of ids and of the decoded text."""
    ranks = vocabulary()
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(documents(spark, data_dir), ranks), ranks)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document and the number of documents linked to it."""
    return near_copies.similar_documents(documents(spark, data_dir))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents into packed rows of equal length; lists what each row holds."""
    return packing.pack_tokens(documents(spark, data_dir), vocabulary())


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every twentieth document taken as a query."""
    docs = documents(spark, data_dir)
    return search.search(docs, docs.where("doc_id % 20 = 0"))


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with keyed surrogates for personal data; the key is SURROGATE_KEY or a fixed one for trials."""
    return surrogates.replace_personal_data(documents(spark, data_dir), os.environ.get("SURROGATE_KEY", "trial"))


def group_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group that close fingerprints put it in."""
    return simhash.near_duplicates(documents(spark, data_dir))


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each item of the benchmark."""
    return ranked_search.rank_documents(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of each source is from the others of its language, and its most overused terms."""
    return source_divergence.source_divergence(documents(spark, data_dir))
