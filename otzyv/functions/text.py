"""Tokenising and token-list clean-up as native Spark Column expressions.

Everything here stays inside the JVM: regular expressions, ``split``,
``transform`` and ``filter`` with Column lambdas. No Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight characters review text is split on: space . , ! : ; tab newline.
REVIEW_DELIMITERS = " .,!:;\t\n"

# Letters kept by the review cleaner: the lower-case Cyrillic range а..я
# (U+0430..U+044F). 'ё' lies outside it and is deleted like any other symbol.
CYRILLIC_LOWER = "а-я"


def char_class(chars: Iterable[str]) -> str:
    """Body of a regex character class matching exactly ``chars``.

    Each character is written as ``\\x{HEX}``, so no character needs escaping.
    Neighbours are joined to ranges, which are matched much faster than single letters.
    """
    ranges: list[list[int]] = []
    for code in sorted({ord(c) for c in chars}):
        if ranges and code == ranges[-1][1] + 1:
            ranges[-1][1] = code
        else:
            ranges.append([code, code])
    return "".join(f"\\x{{{first:X}}}" + (f"-\\x{{{last:X}}}" if last > first else "") for first, last in ranges)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_empty(tokens: Column | str) -> Column:
    """Remove empty strings from a token array, keeping order and repeats."""
    return F.array_remove(_col(tokens), "")


def lower_tokens(tokens: Column | str) -> Column:
    """Lower-case every token of an array (Unicode rules of the JVM)."""
    return F.transform(_col(tokens), lambda t: F.lower(t))


def remove_words(tokens: Column | str, words: Iterable[str]) -> Column:
    """Drop tokens equal to one of ``words``; order and repeats of the rest stay.

    ``isin`` with many literals becomes a hash-set lookup in the optimiser.
    """
    words = sorted(set(words))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def clean_tokens(
    text: Column | str,
    delimiters: str = REVIEW_DELIMITERS,
    letters: str = CYRILLIC_LOWER,
) -> Column:
    """Split text at single delimiter characters, lower-case, keep only ``letters``.

    Equivalent to splitting at every delimiter, lower-casing each piece,
    deleting the characters outside ``letters`` and dropping empty pieces.
    Deleting first and splitting at runs of delimiters gives the same list and
    needs no per-token lambda. ``letters`` is the body of a regex character
    class; null text is an empty document.
    """
    delims = char_class(delimiters)
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    kept = F.regexp_replace(lowered, f"[^{letters}{delims}]", "")
    return drop_empty(F.split(kept, f"[{delims}]+"))


def space_tokens(text: Column | str, alphabet: Iterable[str]) -> Column:
    """Split at the space character only, lower-case every piece and delete characters not in ``alphabet``.

    Tabs, newlines and no-break spaces do not split. The whole text is cleaned at
    once, spaces excepted, which gives the same pieces as cleaning each of them.
    """
    kept = F.regexp_replace(F.lower(F.coalesce(_col(text), F.lit(""))), f"[^{char_class([' ', *alphabet])}]+", "")
    return F.split(kept, " ")


# A token is a maximal run of letters, a maximal run of decimal digits, or any
# other single character that is not white space (emoji included).
WORD_NUMBER_SYMBOL = r"\p{L}+|\p{Nd}+|[^\p{IsWhite_Space}\p{L}\p{Nd}]"


def word_number_symbol_tokens(text: Column | str) -> Column:
    """Words, numbers and single punctuation marks of a text, in order, lower-cased."""
    raw = F.regexp_extract_all(
        F.coalesce(_col(text), F.lit("")), F.lit(WORD_NUMBER_SYMBOL), 0
    )
    return lower_tokens(raw)
