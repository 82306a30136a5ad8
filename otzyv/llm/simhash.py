"""SimHash near-duplicates by a hierarchical index in Gray order.

Fingerprints sorted by their rank in the Gray code have neighbours that differ in
few bits. Runs of neighbours form nodes that keep the bits all of them share, runs
of nodes form higher nodes, and a node keeps only bits that its parent does not.
On the way down a search adds up the bits that differ, and leaves out whole nodes
as soon as there are too many.

Tasks share the work by masked bit patterns. With the bits cut into one part more
than bits may differ, close fingerprints agree on a whole part, so they meet in the
bucket of that pattern. A bucket that is too large is cut again by its other bits.
As every cut fixes more bits, few different fingerprints are left in the end.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otzyv.llm.batches import map_columns
from otzyv.llm.near_copies import components
from otzyv.llm.running import join_skewed
from otzyv.plans.storage import materialize

SHINGLE = 3
DISTANCE = 2
HASH_SEED = 42
# Fingerprints that a task indexes, on average, and most fingerprints of a bucket that is not cut again.
INDEXED = 16_384
BUCKET = 65_536
# Children of a node, queries that descend at once, and shingles whose bits are counted at once.
FANOUT = 8
DESCENDING = 1_024
COUNTED = 65_536
ALL_BITS = np.uint64(2**64 - 1)


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text's word shingles, repeats included: bits set in over half of their hashes.

    A-Z are lower-cased. A text of fewer words is one shingle, and one without words gives 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), grams), np.uint64, len(words) - size + 1)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED):
        part = hashes[at : at + COUNTED].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes), bitorder="little").tobytes(), "little")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Tree over fingerprints; each node has a bit pattern and the bits that it adds to its parent."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes), kind="stable")
        patterns, known = codes[self.order], np.full(len(codes), ALL_BITS)
        self.levels = [(patterns, known)]  # from the leaves up
        while len(patterns) > FANOUT:
            starts = np.arange(0, len(patterns), FANOUT)
            ones = np.bitwise_and.reduceat(patterns, starts)
            shared = np.bitwise_and.reduceat(known, starts) & ~(ones ^ np.bitwise_or.reduceat(patterns, starts))
            # Children keep what their parent does not say already.
            self.levels[-1] = patterns, known & ~np.repeat(shared, FANOUT)[: len(patterns)]
            patterns, known = ones, shared
            self.levels.append((patterns, known))

    def search(self, queries: np.ndarray, distance: int = DISTANCE):
        """Yield arrays (query, item): pairs that differ in at most ``distance`` bits."""
        for start in range(0, len(queries), DESCENDING):
            codes = queries[start : start + DESCENDING]
            top = len(self.levels[-1][0])
            query, node = np.repeat(np.arange(len(codes)), top), np.tile(np.arange(top), len(codes))
            differing = np.zeros(len(query), np.uint8)
            for level in reversed(range(len(self.levels))):
                patterns, kept = self.levels[level]
                differing = differing + np.bitwise_count((codes[query] ^ patterns[node]) & kept[node])
                near = differing <= distance
                query, node, differing = query[near], node[near], differing[near]
                if level:
                    below = node[:, None] * FANOUT + np.arange(FANOUT)
                    real = below < len(self.levels[level - 1][0])
                    node = below[real]
                    query, differing = (np.broadcast_to(x[:, None], real.shape)[real] for x in (query, differing))
            yield start + query, self.order[node]


def connect(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups of linked items; ``group`` names an item of each item's group, at first itself."""
    while True:
        low, high = np.minimum(group[left], group[right]), np.maximum(group[left], group[right])
        apart = low != high
        if not apart.any():
            return group
        left, right = left[apart], right[apart]
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group = group[group]


def parts_of(fixed: int, parts: int) -> list[int]:
    """The bits that ``fixed`` leaves free in so many nearly equal parts, each joined with ``fixed``."""
    free = [bit for bit in range(64) if not fixed >> bit & 1]
    return [fixed | sum(1 << bit for bit in free[part::parts]) for part in range(parts)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def meeting_places(codes: DataFrame, distance: int) -> DataFrame:
    """``codes`` (fingerprint, first_id) once for each bucket they are in, with ``fixed`` and ``shared``.

    A bucket holds the fingerprints that have the bits ``shared`` where ``fixed`` has ones.
    """
    masks = parts_of(0, distance + 1)

    def dealt(rows: DataFrame, fixed) -> DataFrame:
        placed = rows.select("fingerprint", "first_id", F.explode(fixed).alias("fixed"))
        return placed.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("fixed")))

    rows = dealt(codes, F.array(*(F.lit(_signed(m)) for m in masks)))
    ready = []
    # At most 2**free fingerprints differ in ``free`` bits, so cutting ends.
    while masks and 1 << (64 - min(m.bit_count() for m in masks)) > BUCKET:
        large = materialize(rows.groupBy("fixed", "shared").count().where(F.col("count") > BUCKET).drop("count"))
        if large.isEmpty():
            break
        ready.append(rows.join(large, ["fixed", "shared"], "left_anti"))
        finer = {m: parts_of(m, distance + 1) for m in masks}
        table = F.create_map(*(x for m, cut in finer.items() for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(c)) for c in cut)))))
        rows = dealt(rows.join(large, ["fixed", "shared"], "left_semi"), table[F.col("fixed")])
        masks = sorted({c for cut in finer.values() for c in cut})
    for part in ready:
        rows = rows.unionByName(part)
    return rows


def _link(distance: int):
    """A function that links each of the given fingerprints to the smallest id of its group."""

    def run(table):
        codes, ids = table["fingerprint"].to_numpy().view(np.uint64), table["first_id"].to_numpy()
        group = np.arange(len(codes))
        for query, item in GrayIndex(codes).search(codes, distance):
            group = connect(group, query, item)
        least = np.full(len(codes), np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids)
        root = least[group]
        return pa.table({"a": ids[root != ids], "b": root[root != ids]})

    return run


def near_duplicates(
    docs: DataFrame, distance: int = DISTANCE, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links lead to. Null, empty and blank
    texts have fingerprint 0 and link like others. Repeated rows are each returned.
    Ids must be whole numbers; rows without one have a fingerprint but no component.
    An empty table gives no rows. Other columns are not read.
    """

    def sign():
        return lambda ids, texts: (ids, [_signed(fingerprint(text, shingle)) for text in texts])

    read = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
    signed = materialize(map_columns(read, sign, "doc_id long, fingerprint long"))
    different = materialize(
        signed.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    )
    tasks = max(1, math.ceil(different.count() * (distance + 1) / INDEXED))
    task = F.pmod(F.xxhash64("fixed", "shared"), F.lit(tasks))
    found = materialize(
        meeting_places(different.drop("copies"), distance).groupBy(task.alias("task")).applyInArrow(_link(distance), "a long, b long")
    )
    roots = components(found)
    described = different.join(roots, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", "copies", F.coalesce("root", "first_id").alias("component_id")
    )
    return join_skewed(signed, described, "fingerprint", "copies").select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )

