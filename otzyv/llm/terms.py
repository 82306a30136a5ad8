"""Fast splitting of UTF-8 texts where only ASCII characters separate."""

from __future__ import annotations

import string
from collections.abc import Callable

LETTERS = string.ascii_letters
LETTERS_AND_DIGITS = string.ascii_letters + string.digits


def term_splitter(kept: str) -> Callable[[bytes | None], list[bytes]]:
    """A function that lists a text's runs of ``kept`` ASCII and of all other characters.

    It takes UTF-8 bytes; only A-Z are lower-cased. None has no terms.
    """
    table = bytes(c if c >= 0x80 or chr(c) in kept else 0x20 for c in range(256)).lower()
    return lambda text: text.translate(table).split() if text else []
