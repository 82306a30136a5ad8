"""Column-level building blocks: every function here returns a ``Column``."""

from otzyv.functions.text import (
    CYRILLIC_LOWER,
    REVIEW_DELIMITERS,
    clean_tokens,
    drop_empty,
    lower_tokens,
    remove_words,
    space_tokens,
    word_number_symbol_tokens,
)
from otzyv.functions.stopwords import russian_stop_words
from otzyv.functions.validate import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_decimal,
    is_integer,
)
from otzyv.functions.hashing import hash_bucket, train_side

__all__ = [
    "CYRILLIC_LOWER",
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "REVIEW_DELIMITERS",
    "clean_tokens",
    "drop_empty",
    "hash_bucket",
    "is_decimal",
    "is_integer",
    "lower_tokens",
    "remove_words",
    "russian_stop_words",
    "space_tokens",
    "train_side",
    "word_number_symbol_tokens",
]
