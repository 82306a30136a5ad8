"""Quality rules applied as a short-circuit cascade.

A document is rejected by the first rule it breaks, so cheap rules that reject
much should run first. Each rule's cost and rejection rate are measured on a
sample and the rules are ordered by rejections per second. The order changes
only how fast a verdict is reached, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otzyv.llm.batches import edit_batches, map_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Documents on which costs and rejection rates are estimated (expected number).
SAMPLE_ROWS = 2_000


class TextMeasures:
    """Measures of one whole text, each computed when first asked for. A null text is empty."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[str]:
        return WORD.findall(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return sum(map(len, self.words))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words covered by three-word windows that the text holds at least twice."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        counts = Counter(windows)
        covered = bytearray(self.n_words)
        for at, window in enumerate(windows):
            if counts[window] > 1:
                covered[at : at + 3] = b"\1\1\1"
        return sum(covered)


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells from a text's measures whether the text is unfit."""

    name: str
    rejects: Callable[[TextMeasures], bool]


# The first two bounds define a usable text; the others follow common web-corpus practice:
# at most one symbol per ten words, no more than half of the lines repeated, words of 3 to 10 characters on average.
RULES = (
    Rule("too_few_words", lambda m: m.n_words < 50),
    Rule("repeated_words", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > len(m.lines)),
    Rule("word_length", lambda m: not 3 * m.n_words <= m.word_chars <= 10 * m.n_words),
)


def first_broken(rules: Sequence[Rule], measures: TextMeasures) -> str | None:
    """The first rule that rejects the text, or None. Later rules do not run."""
    return next((rule.name for rule in rules if rule.rejects(measures)), None)


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """``rules`` by falling rejections per second, measured on about ``sample_rows`` documents.

    Rules that reject nothing in the sample come last, the cheapest first. Only
    one row of sums per rule reaches the driver. An empty table keeps the given order.
    """
    total = docs.count()
    if not total:
        return list(rules)

    def factory():
        def measure(texts):
            names, rejected, nanoseconds = [], [], []
            for rule in rules:
                start = time.perf_counter_ns()
                rejected.append(sum(rule.rejects(TextMeasures(text)) for text in texts))
                nanoseconds.append(time.perf_counter_ns() - start)
                names.append(rule.name)
            return names, rejected, nanoseconds

        return measure

    sample = docs.select(text_col).sample(fraction=min(1.0, sample_rows / total), seed=7)
    sums = map_columns(sample, factory, "name string, rejected long, ns long").groupBy("name")
    found = {r["name"]: r for r in sums.agg(F.sum("rejected").alias("rejected"), F.sum("ns").alias("ns")).collect()}
    if not found:
        return list(rules)
    return sorted(rules, key=lambda r: (-found[r.name]["rejected"] / max(1, found[r.name]["ns"]), found[r.name]["ns"]))


def judge(
    docs: DataFrame,
    measures: Sequence[str] = (),
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its id, the named ``measures`` and ``rejected_by``.

    ``rejected_by`` is null for documents that pass; which of several broken
    rules it names depends on the measured order. Null and empty texts have no
    words. Repeated rows and null ids are judged like any others; columns other
    than id and text are not read, so their names cannot clash.
    """
    ordered = order_rules(docs, rules, text_col)

    def factory():
        def run(ids, texts):
            seen = [TextMeasures(text) for text in texts]
            verdicts = [first_broken(ordered, m) for m in seen]
            columns = [ids, *([] for _ in measures), verdicts]
            for at, m in enumerate(seen):
                for column, name in zip(columns[1:-1], measures):
                    column.append(getattr(m, name))
                seen[at] = None  # frees the words before the next text is split
            return columns

        return run

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"{id_col} {id_type}", *(f"{m} long" for m in measures), "rejected_by string"])
    return map_columns(docs.select(id_col, text_col), factory, schema)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    ordered = order_rules(docs, rules, text_col)

    def factory():
        def run(batch):
            texts = batch.column(batch.schema.names.index(text_col)).to_pylist()
            return batch.filter([first_broken(ordered, TextMeasures(t)) is None for t in texts])

        return run

    return edit_batches(docs, factory)
