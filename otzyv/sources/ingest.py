"""Parsing of the raw line tables into typed tables.

Every reader keeps bad input visible: lines that fail validation are returned
as a quarantine table (file, line number, raw value) instead of failing the
job or vanishing. Positions are assigned before any line is dropped as
invalid, so a malformed label line never shifts the labels after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otzyv.functions.validate import DIGITS_PATTERN, is_decimal, is_integer
from otzyv.operators.ordinal import with_ordinal

# Header line of every review export file (exact, case-sensitive).
REVIEW_HEADER = "content"
# Header line of the frequency lists: the six column names joined by tabs.
FREQUENCY_HEADER = "\t".join(["Lemma", "PoS", "Freq(ipm)", "R", "D", "Doc"])
# Header line of the spelling dictionary files.
SPELLING_HEADER = "\t".join(["Lemma", "Freq"])


def drop_header_lines(df: DataFrame, header: str, column: str = "value") -> DataFrame:
    """Drop every line equal to ``header`` wherever it stands; null lines stay."""
    return df.where(~F.col(column).eqNullSafe(F.lit(header)))


def ingest_review_lines(lines: DataFrame) -> DataFrame:
    """Documents of the review exports, numbered by position inside each file.

    Redelivered copies (same ``line_id``) collapse to one row, header lines go,
    every other line -- blank, null or 'Content' -- is a document. ``doc_no``
    is the gap-free rank of ``line_no`` among the documents of the file.
    """
    docs = drop_header_lines(lines, REVIEW_HEADER)
    docs = with_ordinal(
        docs, ["batch"], "line_no", "doc_no", tie_cols=["line_id"], dedupe_on=["line_id"]
    )
    return docs.select(
        "line_id",
        "batch",
        "doc_no",
        "shop_id",
        "posted_at",
        "exported_at",
        F.coalesce(F.col("value"), F.lit("")).alias("text"),
    )


def label_fields(value: F.Column) -> F.Column:
    """A label line without its trailing ';' characters."""
    return F.regexp_replace(F.coalesce(value, F.lit("")), r";+\z", "")


def label_line_is_valid(value: F.Column) -> F.Column:
    """Non-empty after trailing ';' are removed, and every field is ASCII digits."""
    stripped = label_fields(value)
    return (stripped != "") & F.forall(
        F.split(stripped, ";"),
        lambda f: f.rlike(DIGITS_PATTERN) & f.try_cast("int").isNotNull(),
    )


def number_label_lines(label_lines: DataFrame) -> DataFrame:
    """All label lines with ``doc_no`` (rank of ``line_no`` in the file) and validity."""
    numbered = with_ordinal(
        label_lines, ["batch"], "line_no", "doc_no", tie_cols=["line_id"], dedupe_on=["line_id"]
    )
    return numbered.withColumn("valid", label_line_is_valid(F.col("value")))


def ingest_label_matrix(label_lines: DataFrame, carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Per-document label vectors by line position, plus the quarantined lines.

    Returns ``(labels, quarantine)``: ``labels`` has ``batch, doc_no, labels`` and the columns ``carry``,
    and ``quarantine`` has ``line_id, batch, line_no, value``.
    """
    numbered = number_label_lines(label_lines)
    labels = numbered.where("valid").select(
        "batch",
        "doc_no",
        F.transform(F.split(label_fields(F.col("value")), ";"), lambda f: f.cast("int")).alias(
            "labels"
        ),
        *carry,
    )
    quarantine = numbered.where(~F.col("valid")).select("line_id", "batch", "line_no", "value")
    return labels, quarantine


def frequency_fields(value: F.Column) -> F.Column:
    return F.split(F.coalesce(value, F.lit("")), "\t", -1)


def frequency_line_is_valid(value: F.Column) -> F.Column:
    """At least six tab-separated fields; a decimal third and integer 4th-6th fields."""
    f = frequency_fields(value)
    valid = (F.size(f) >= 6) & is_decimal(F.get(f, 2)) & is_integer(F.get(f, 3)) & is_integer(F.get(f, 4)) & is_integer(F.get(f, 5))
    return F.coalesce(valid, F.lit(False))


def _frequency_checked(freq_lines: DataFrame) -> DataFrame:
    body = drop_header_lines(freq_lines, FREQUENCY_HEADER)
    return body.withColumn("_f", frequency_fields(F.col("value"))).withColumn(
        "valid", frequency_line_is_valid(F.col("value"))
    )


def ingest_frequency_table(freq_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed frequency rows and the quarantined lines.

    Returns ``(rows, quarantine)``; ``rows`` has ``source, line_no, lemma, pos,
    freq_ipm, r, d, doc`` with the lemma lower-cased; repeated lines all stay.
    """
    checked = _frequency_checked(freq_lines)
    f = F.col("_f")
    rows = checked.where("valid").select(
        "source",
        "line_no",
        F.lower(F.get(f, 0)).alias("lemma"),
        F.get(f, 1).alias("pos"),
        F.get(f, 2).cast("double").alias("freq_ipm"),
        F.get(f, 3).cast("int").alias("r"),
        F.get(f, 4).cast("int").alias("d"),
        F.get(f, 5).cast("int").alias("doc"),
    )
    quarantine = checked.where(~F.col("valid")).select("source", "line_no", "value")
    return rows, quarantine


def spelling_fields(value: F.Column) -> F.Column:
    return F.split(F.coalesce(value, F.lit("")), "\t", -1)


def spelling_line_is_valid(value: F.Column) -> F.Column:
    """At least two tab-separated fields, the second a decimal number."""
    f = spelling_fields(value)
    return F.coalesce((F.size(f) >= 2) & is_decimal(F.get(f, 1)), F.lit(False))


def _spelling_checked(spell_lines: DataFrame) -> DataFrame:
    body = drop_header_lines(spell_lines, SPELLING_HEADER)
    return body.withColumn("_f", spelling_fields(F.col("value"))).withColumn(
        "valid", spelling_line_is_valid(F.col("value"))
    )


def ingest_spelling_dictionary(spell_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One frequency per word, the last valid line in (source, line_no) order winning.

    Returns ``(dictionary, quarantine)``; words keep their case and white space.
    """
    checked = _spelling_checked(spell_lines)
    f = F.col("_f")
    entries = checked.where("valid").select(
        F.get(f, 0).alias("word"),
        F.get(f, 1).cast("double").alias("freq"),
        F.struct("source", "line_no").alias("_order"),
    )
    dictionary = entries.groupBy("word").agg(F.max_by("freq", "_order").alias("freq"))
    quarantine = checked.where(~F.col("valid")).select("source", "line_no", "value")
    return dictionary, quarantine


def _windows_1251_table() -> tuple[str, str]:
    """Latin-1 stand-ins for the bytes 0x80..0xFF and their windows-1251 characters.

    Built from the standard codec; the one undefined byte, 0x98, becomes U+FFFD.
    """
    upper = bytes(range(0x80, 0x100))
    return upper.decode("latin-1"), upper.decode("cp1251", errors="replace")


def decode_windows_1251(content: F.Column) -> F.Column:
    """Decode bytes as windows-1251, one character per byte.

    Decoding as ISO-8859-1 keeps one character per byte; ``translate`` then
    maps the upper half onto the windows-1251 characters. No session setting
    for legacy charsets is needed.
    """
    latin, cyrillic = _windows_1251_table()
    return F.translate(F.decode(content, "ISO-8859-1"), latin, cyrillic)


def ingest_dictionary_pages(pages: DataFrame, extension: str = ".html") -> DataFrame:
    """Pages whose path ends exactly in ``extension``, decoded from windows-1251."""
    return pages.where(F.col("path").endswith(extension)).select(
        "page_id", "path", decode_windows_1251(F.col("content")).alias("html")
    )
