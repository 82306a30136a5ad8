"""Jaccard join of documents on their word n-grams.

MinHash signatures are cut into bands; documents that agree on a whole band
meet in a bucket, and every pair that meets is verified on its full n-gram sets.
Equal texts are joined as one. Large buckets are split into parts and the pairs
of parts spread over tasks, which return counts of links and one spanning edge
per document, never the pairs. So a group of many copies costs no pair rows.

Counting links takes every pair of a bucket. Where only the groups are wanted,
documents are compared with one representative first and only those not yet
joined to it with others, so the work grows about in line with a group's size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otzyv.llm.batches import map_columns
from otzyv.llm.quality import WORD
from otzyv.plans.storage import materialize

N_GRAM = 5
THRESHOLD = 0.8
# Share of the pairs at exactly THRESHOLD that must meet in a bucket; more similar pairs meet more surely.
RECALL = 0.999
MAX_HASHES = 128
# N-grams that one part of a bucket holds on average: bounds what a task compares at once.
PART_N_GRAMS = 400_000
SEED = 3


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective banding that reaches ``recall`` with at most ``max_hashes`` hashes."""
    best = None
    for rows in range(1, max_hashes + 1):
        share = threshold**rows  # of pairs at the threshold that agree on one band
        if not share:
            break
        bands = 1 if share >= 1 else math.ceil(math.log1p(-recall) / math.log1p(-share))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("max_hashes is too small for this threshold and recall")
    return best


_STEP = np.uint64(0x9E3779B97F4A7C15)


def _chain(columns) -> np.ndarray:
    """One 64-bit hash per row of several hashed columns, in their order."""
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = (total ^ column) * _STEP
        total ^= total >> np.uint64(29)
    return total


def n_grams(text: str | None, n: int = N_GRAM) -> np.ndarray:
    """The set of a text's word n-grams as sorted 64-bit hashes; a shorter text is one n-gram."""
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, WORD.findall(text or "")), np.uint64)
    if not len(words):
        return words
    n = min(n, len(words))
    return np.unique(_chain([words[i : len(words) - n + 1 + i] for i in range(n)]))


class Signer:
    """MinHash band keys of n-gram sets."""

    def __init__(self, bands: int, rows: int):
        self.bands = bands
        draw = np.random.default_rng(SEED)
        self.factors = draw.integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        self.rows = rows

    def keys(self, grams: np.ndarray) -> np.ndarray:
        lowest = np.full(len(self.factors), np.iinfo(np.uint64).max)
        for at in range(0, len(grams), 4096):
            part = grams[at : at + 4096, None] * self.factors
            lowest = np.minimum(lowest, (part ^ (part >> np.uint64(32))).min(axis=0))
        return _chain(lowest.reshape(self.bands, self.rows).T).view(np.int64)


def _link_unit(threshold: float):
    """A function that finds the links of one pair of bucket parts."""

    def run(key, table):
        band, _, low, high = (k.as_py() for k in key)
        ids, copies, part = (table[c].to_numpy() for c in ("class", "copies", "part"))
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64).reshape(len(ids), -1)
        sets = [np.frombuffer(s, np.uint64) for s in table["grams"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        member = np.zeros(codes.max() + 1, bool)
        links = np.zeros(len(ids), np.int64)
        group = np.arange(len(ids))
        for i in range(len(ids) - 1):
            # A pair counts in the first band on which it agrees, and parts are compared once.
            new = (keys[i + 1 :] == keys[i]).argmax(axis=1) == band
            if low != high:
                new &= part[i + 1 :] != part[i]
            if not new.any():
                continue
            own = codes[starts[i] : starts[i + 1]]
            member[own] = True
            common = np.add.reduceat(member[codes[starts[i + 1] :]], starts[i + 1 : -1] - starts[i + 1], dtype=np.int64)
            member[own] = False
            linked = i + 1 + np.flatnonzero(new & (common >= threshold * (sizes[i] + sizes[i + 1 :] - common) - 1e-9))
            if len(linked):
                links[i] += copies[linked].sum()
                links[linked] += copies[i]
                joined = np.unique(group[np.append(linked, i)])
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
        has = np.flatnonzero(links)
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, ids)
        return pa.table({"class": ids[has], "links": links[has], "root": smallest[group[has]]})

    return run


def _group_unit(threshold: float):
    """A function that joins the members of one bucket part to groups, each named by its smallest member."""
    reach = 1 - threshold + 1e-9

    def run(table):
        table = table.sort_by("class")
        ids = table["class"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["grams"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        member = np.zeros(codes.max() + 1, bool)
        sets = np.split(codes, np.cumsum(sizes)[:-1])

        def distances(one, others):
            """Jaccard distances of a document to others."""
            if not len(others):
                return np.zeros(0)
            member[sets[one]] = True
            starts = np.cumsum(sizes[others]) - sizes[others]
            common = np.add.reduceat(member[np.concatenate([sets[i] for i in others])], starts, dtype=np.int64)
            member[sets[one]] = False
            return 1 - common / (sizes[one] + sizes[others] - common)

        root = ids.copy()
        far = np.zeros(len(ids))  # distance to the first member of the present group
        rest = np.arange(len(ids))
        while len(rest) > 1:
            first, rest = rest[0], rest[1:]
            far[rest] = distances(first, rest)
            near = far[rest] <= reach
            waiting, rest = list(rest[near]), rest[~near]
            root[waiting] = ids[first]
            while waiting and len(rest):
                one = waiting.pop()
                # Jaccard distance is a metric: others are too far away to be linked.
                possible = rest[np.abs(far[rest] - far[one]) <= reach]
                new = possible[distances(one, possible) <= reach]
                if len(new):
                    root[new] = ids[first]
                    waiting.extend(new)
                    rest = np.setdiff1d(rest, new, assume_unique=True)
        joined = np.flatnonzero(root != ids)
        return pa.table({"class": ids[joined], "root": root[joined]})

    return run


def components(edges: DataFrame) -> DataFrame:
    """(node, root): every node of ``edges`` (a, b) with the smallest node it is connected to.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then do the same for the smaller ones. The
    edges stay distributed and are stored after every round.
    """
    links = materialize(edges.where("a <> b").select("a", "b").distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(moved.union(least).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _meet(docs: DataFrame, threshold: float, n: int, recall: float, id_col: str, text_col: str):
    """What both forms of the join start from: (read, signed, classes, placed).

    The documents as read; their text digests; one row per different text; and
    the texts that share a bucket with others, with the part of it they are in.
    """
    bands, rows = choose_bands(threshold, recall)
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def signatures():
        signer = Signer(bands, rows)

        def run(ids, texts):
            sets = [n_grams(text, n) for text in texts]
            keys = [signer.keys(s).tolist() if len(s) else [] for s in sets]
            return ids, [xxhash.xxh3_128_digest(t or "") for t in texts], [len(s) for s in sets], keys

        return run

    signed = materialize(map_columns(read, signatures, "doc_id long, digest binary, size int, keys array<long>"))
    classes = materialize(
        signed.where("size > 0 and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("keys").alias("keys"))
    )
    banded = classes.select("class", "copies", "size", F.posexplode("keys").alias("band", "key"))
    buckets = (
        banded.groupBy("band", "key")
        .agg(
            F.count("*").alias("members"),
            F.min("class").alias("first"),
            F.sum("size").alias("grams"),
            F.sum(F.xxhash64("class").cast("decimal(38,0)")).alias("who"),
        )
        .where("members > 1")
        # Buckets with the same members: the first band is enough.
        .groupBy("members", "grams", "who", "first")
        .agg(F.min(F.struct("band", "key")).alias("bucket"))
        .select("bucket.*", "first", F.ceil(F.col("grams") / PART_N_GRAMS).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    placed = materialize(
        banded.join(buckets, ["band", "key"]).select(
            "class", "copies", "size", "band", "key", "first", "parts", part.alias("part")
        )
    )
    return read, signed, classes, placed


def _full_sets(read: DataFrame, wanted: DataFrame, function, schema: str) -> DataFrame:
    """``function`` applied to the ids and texts of the classes in ``wanted``."""
    wanted = wanted.select(F.col("class").alias("doc_id")).distinct()
    return map_columns(read.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), function, schema)


def similar_documents(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    n: int = N_GRAM,
    recall: float = RECALL,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``class_id`` and ``n_links``.

    Two documents are linked if their sets of word n-grams have a Jaccard
    similarity of at least ``threshold``; ``n_links`` counts a document's links,
    equal texts included. ``class_id`` is the smallest id that links lead to.
    Texts of fewer than ``n`` words are one n-gram. Null, empty and blank texts
    link to nothing. Repeated rows are copies of each other; an empty table gives
    no rows. Ids must be whole numbers; rows without one link to nothing and have
    no class. Other columns are not read.
    """
    read, signed, classes, placed = _meet(docs, threshold, n, recall, id_col, text_col)

    def signed_sets():
        signer = Signer(*choose_bands(threshold, recall))

        def run(ids, texts):
            sets = [n_grams(text, n) for text in texts]
            return ids, [signer.keys(s).tobytes() for s in sets], [s.tobytes() for s in sets]

        return run

    sets = _full_sets(read, placed, signed_sets, "class long, keys binary, grams binary")
    units = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "class", "copies", "band", "key", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    found = materialize(
        units.join(sets, "class")
        .groupBy("band", "key", "low", "high")
        .applyInArrow(_link_unit(threshold), "class long, links long, root long")
    )
    roots = components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("class").agg(F.sum("links").alias("links")).join(roots, F.col("class") == F.col("node"), "left")
    described = classes.select("digest", "class", "copies").join(links.drop("node"), "class", "left")
    return signed.select("doc_id", "digest").join(described, "digest", "left").select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "class", "doc_id")).alias("class_id"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1)
        .otherwise(0)
        .alias("n_links"),
    )


def near_copy_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    n: int = N_GRAM,
    recall: float = RECALL,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The doc_id and ``class_id`` of :func:`similar_documents`, without counting links.

    Every part of a bucket is grouped together with the bucket's first member.
    Where that leaves members of a large bucket outside the first one's group,
    these also meet the other parts.
    """
    read, signed, classes, placed = _meet(docs, threshold, n, recall, id_col, text_col)

    def plain_sets():
        return lambda ids, texts: (ids, [n_grams(text, n).tobytes() for text in texts])

    def grouped(units, *keys):
        sets = _full_sets(read, units, plain_sets, "class long, grams binary")
        found = units.join(sets, "class").groupBy("band", "key", *keys).applyInArrow(_group_unit(threshold), "class long, root long")
        return found.select(F.col("class").alias("a"), F.col("root").alias("b"))

    def numbers(count):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    own = placed.select("class", "band", "key", "part")
    firsts = placed.where("class = first and parts > 1").select("class", "band", "key", numbers("parts").alias("part"))
    roots = components(grouped(own.union(firsts).distinct(), "part"))

    split = placed.where("parts > 1").join(roots, F.col("class") == F.col("node"), "left")
    split = materialize(split.withColumn("root", F.coalesce("root", "class")).drop("node"))
    main = split.where("class = first").select("band", "key", F.col("root").alias("main"))
    apart = split.join(main, ["band", "key"]).where("root <> main")
    rest = apart.groupBy("band", "key").agg(F.ceil(F.sum("size") / PART_N_GRAMS).cast("int").alias("slices"))
    split = split.join(rest, ["band", "key"])
    slice_of = F.pmod(F.xxhash64("class", F.lit(SEED)), F.col("slices")).cast("int")
    moving = apart.join(rest, ["band", "key"]).select("class", "band", "key", numbers("parts").alias("part"), slice_of.alias("slice"))
    staying = split.select("class", "band", "key", "part", numbers("slices").alias("slice"))
    late = materialize(moving.union(staying).distinct())
    if not late.isEmpty():
        known = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
        roots = components(grouped(late, "part", "slice").union(known))

    described = classes.select("digest", "class").join(roots, F.col("class") == F.col("node"), "left")
    return signed.select("doc_id", "digest").join(described, "digest", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "class", "doc_id")).alias("class_id")
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that have a near copy of smaller class id; all columns stay.

    Rows with equal ids count as one document and stay together; rows without an id stay.
    """
    extra = near_copy_groups(docs, id_col=id_col, **options).where("doc_id <> class_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(extra, F.col(id_col) == F.col("_copy"), "left_anti")
