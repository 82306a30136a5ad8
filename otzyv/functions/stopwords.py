"""Stop-word lists.

The Russian list is the Snowball list bundled with Spark ML (151 words, from
'и' to 'между'); it is loaded from Spark itself rather than restated here.
"""

from __future__ import annotations

from functools import lru_cache


@lru_cache(maxsize=None)
def _load(language: str) -> tuple[str, ...]:
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def stop_words(language: str = "russian") -> list[str]:
    """Spark's default stop words for ``language`` (needs an active session)."""
    return list(_load(language))


def russian_stop_words() -> list[str]:
    """The Snowball Russian stop-word list as shipped with Spark."""
    return stop_words("russian")
