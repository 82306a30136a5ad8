"""The best documents for every item of a query table, by dense matrix products.

Items are taken in blocks. A block's items form tiles, each with a compact
vocabulary of the terms its own items use. Tasks turn documents into tiles of term
impacts and multiply the two. Weights and impacts are whole numbers and a product
spans so few terms that no partial sum reaches 2**53, so 64-bit floats add up
exactly and equal scores stay equal.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from otzyv.llm.batches import map_columns
from otzyv.llm.terms import LETTERS_AND_DIGITS, term_splitter
from otzyv.plans.storage import materialize

TOP = 10
# Terms of all items of a block, and of one tile: they bound what a task holds of the items.
BLOCK_TERMS = 400_000
TILE_TERMS = 16_384
TILE_ITEMS = 256
# Terms and documents of one product.
PRODUCT_TERMS = 4_096
PRODUCT_DOCUMENTS = 256
EXACT = 2**53
# Impacts lie below this scale; a document's length sets how fast repeats of a term stop to count.
IMPACT_SCALE = 1_000_000
LENGTH_SHARE = 90

split = term_splitter(LETTERS_AND_DIGITS)


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` with a term have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class ItemTile:
    """A few items as a dense matrix of term weights over the terms that they use."""

    def __init__(self, items: list[int], terms: list[np.ndarray], weights: np.ndarray):
        self.items = np.array(items, np.int64)
        self.terms = np.unique(np.concatenate(terms))
        self.place = np.full(len(weights), -1, np.int32)
        self.place[self.terms] = np.arange(len(self.terms))
        self.held = [self.place[t] for t in terms]
        self.weights = weights[self.terms].astype(np.float64)

    def matrix(self) -> np.ndarray:
        dense = np.zeros((len(self.items), len(self.terms)))
        for row, held in enumerate(self.held):
            dense[row, held] = self.weights[held]
        return dense


def make_tiles(items: list[tuple[int, list[int]]], weights: np.ndarray) -> list[ItemTile]:
    """Deal items (id, term numbers) to tiles of at most TILE_ITEMS items and, unless one item has more, TILE_TERMS terms."""
    tiles, ids, terms, size = [], [], [], 0
    for item, found in items:
        if ids and (len(ids) == TILE_ITEMS or size + len(found) > TILE_TERMS):
            tiles.append(ItemTile(ids, terms, weights))
            ids, terms, size = [], [], 0
        ids.append(item)
        terms.append(np.array(found, np.int32))
        size += len(found)
    return tiles + [ItemTile(ids, terms, weights)] if ids else tiles


class Best:
    """The k best documents of each item so far, equal scores by smaller id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.least = np.ones(items, np.int64)  # a score has to reach this to count
        self.item = self.doc = self.score = np.empty(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores (item by document) of more documents."""
        item, at = np.nonzero(scores >= self.least[:, None])
        if not len(item):
            return
        item, doc, score = (
            np.concatenate(both)
            for both in ((self.item, item), (self.doc, docs[at]), (self.score, scores[item, at]))
        )
        order = np.lexsort((doc, -score, item))
        item = item[order]
        first = np.searchsorted(item, item)
        kept = np.arange(len(item)) - first < self.k
        self.item, self.doc, self.score = item[kept], doc[order][kept], score[order][kept]
        full = np.arange(len(item)) - first == self.k - 1
        self.least[item[full]] = score[order][full]


def score_tile(tile: ItemTile, dense: np.ndarray, term: np.ndarray, doc: np.ndarray, slowing: np.ndarray, width: int) -> np.ndarray:
    """Scores (item by document) of the documents with these term occurrences; ``slowing`` is 8 m of each document."""
    scores = np.zeros((len(tile.items), len(slowing)), np.int64)
    place = tile.place[term]
    for start in range(0, len(tile.terms), width):
        here = (place >= start) & (place < start + width)
        counts = np.bincount(doc[here] * width + place[here] - start, minlength=len(slowing) * width)
        at = np.flatnonzero(counts)
        impacts = np.zeros(len(counts))
        impacts[at] = 1000 * IMPACT_SCALE * counts[at] // (1000 * counts[at] + slowing[at // width])
        part = dense[:, start : start + width]
        scores += (part @ impacts.reshape(len(slowing), width)[:, : part.shape[1]].T).astype(np.int64)
    return scores


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = TOP,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(item_id, rank, doc_id, score): for each item its ``k`` best documents with a score above 0.

    Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII;
    only A-Z are lower-cased. Equal scores go by smaller id. Null, empty and blank
    texts have no terms: such documents are never found and such items have no
    rows. Repeated documents are ranked each; items with equal ids are one item with
    the terms of all. Ids must be whole numbers; documents without one count in the
    statistics but are not found, items without one are left out. Empty tables give
    no rows. Other columns are not read.
    """

    def item_terms():
        return lambda ids, texts: (ids, [sorted(set(split(text))) for text in texts])

    wanted = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("binary"))
    asked = materialize(
        map_columns(wanted.where("item_id is not null"), item_terms, "item_id long, terms array<binary>")
        .select("item_id", F.explode("terms").alias("term"))
        .distinct()
    )
    blocks = max(1, math.ceil(asked.count() / BLOCK_TERMS))
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    found = None
    for block in range(blocks):
        # A block is bounded, whatever the number of items.
        rows = (
            asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
            .groupBy("item_id")
            .agg(F.collect_list("term").alias("terms"))
            .orderBy("item_id")
            .collect()
        )
        best = _rank_block(read, [(r["item_id"], [bytes(t) for t in r["terms"]]) for r in rows], k)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _coded(texts: list[bytes | None], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term number, document) of every occurrence of a known term, and the length of each text in terms."""
    split_texts = [split(text) for text in texts]
    lengths = np.array([len(terms) for terms in split_texts], np.int64)
    each = (number for terms in split_texts for number in map(numbers.get, terms, repeat(-1)))
    term = np.fromiter(each, np.int64, lengths.sum())
    known = term >= 0
    return term[known], np.repeat(np.arange(len(texts)), lengths)[known], lengths


def _tiles_of_texts(batches, numbers: dict[bytes, int]):
    """(ids, term, document, lengths) for a few documents at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, PRODUCT_DOCUMENTS):
            part = batch.slice(start, PRODUCT_DOCUMENTS)
            yield part["doc_id"], *_coded(part["text"].to_pylist(), numbers)


def _rank_block(read: DataFrame, items: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """The best documents of each task for each of these items."""
    numbers = {term: number for number, term in enumerate(sorted({t for _, terms in items for t in terms}))}

    def count(batches):
        holding, documents, length = np.zeros(len(numbers), np.int64), 0, 0
        for _, term, doc, lengths in _tiles_of_texts(batches, numbers):
            pairs = np.unique(doc * len(numbers) + term)
            holding += np.bincount(pairs % max(1, len(numbers)), minlength=len(numbers))
            documents += int((lengths > 0).sum())
            length += int(lengths.sum())
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*seen, -1, -2], pa.int64()), pa.array([*holding[seen], documents, length], pa.int64())], ["term", "n"]
        )

    counted = read.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    totals = {r["term"]: r["n"] for r in counted}  # a row per term of the block
    documents, length = totals.get(-1, 0), totals.get(-2, 0)
    weights = np.array([term_weight(documents, totals.get(number, 0)) for number in range(len(numbers))], np.int64)
    tiles = make_tiles([(item, [numbers[t] for t in terms]) for item, terms in items], weights)
    width = min(PRODUCT_TERMS, EXACT // (IMPACT_SCALE * max(1, int(weights.max(initial=0)))))

    def rank(batches):
        best = [Best(len(tile.items), k) for tile in tiles]
        dense = tiles[0].matrix() if len(tiles) == 1 else None
        for ids, term, doc, lengths in _tiles_of_texts(batches, numbers):
            has_id = np.flatnonzero(ids.is_valid().to_numpy(zero_copy_only=False))
            known_ids = ids.fill_null(0).to_numpy()[has_id]
            slowing = np.array(
                [8 * (100 - LENGTH_SHARE + LENGTH_SHARE * int(n) * documents // max(1, length)) for n in lengths], np.int64
            )
            for tile, top in zip(tiles, best):
                scores = score_tile(tile, tile.matrix() if dense is None else dense, term, doc, slowing, width)
                top.add(known_ids, scores[:, has_id])
        for tile, top in zip(tiles, best):
            yield pa.RecordBatch.from_arrays([tile.items[top.item], top.doc, top.score], ["item_id", "doc_id", "score"])

    return read.mapInArrow(rank, "item_id long, doc_id long, score long")
