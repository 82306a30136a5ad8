"""Exact BM25 top-k search with block-max pruning, shard by shard.

Every task indexes its documents in shards of a bounded number of words and stores
them. The postings of a shard are cut into blocks of neighbouring documents; every
block keeps the largest score that each of its terms can add. A query adds up those
bounds per block, scores blocks by falling bound, and stops at the first bound that
does not reach the k-th best score found so far. Term weights come from counts over
all documents, so the shards' best results merge into the exact overall ones.
"""

from __future__ import annotations

import math
import re
import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from otzyv.llm.batches import map_columns
from otzyv.llm.files import create_file, read_file
from otzyv.plans.storage import materialize, run_folder

TERM = re.compile(r"\w+")
K1, B = 1.2, 0.75
# Words of a shard, and terms of the queries that meet it at once: they bound a task's memory.
SHARD_WORDS = 4_000_000
QUERY_TERMS = 2_000_000
BLOCK_DOCUMENTS = 32
# Blocks that a query scores first; each further step takes twice as many.
FIRST_BLOCKS = 4
# Tasks that share the pairs of a shard and a block of queries.
MOST_TASKS = 100_000


def terms(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """(distinct lower-cased words as 64-bit hashes, their counts, number of words)."""
    words = TERM.findall((text or "").lower())
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
    return *np.unique(hashed, return_counts=True), len(words)


class ShardIndex:
    """Inverted index of some documents; ``mean`` is the average length of all documents.

    Only counts are stored, as they are small; scores and bounds follow from them.
    """

    def __init__(self, ids, lengths, terms, holding, doc, count, mean: float):
        self.ids, self.terms, self.doc = ids, terms, doc
        self.stored = {"ids": ids, "lengths": lengths, "terms": terms, "holding": holding, "doc": doc, "count": count}
        self.score = count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[doc] / mean))
        block = doc // BLOCK_DOCUMENTS
        firsts = np.cumsum(holding) - holding  # where the postings of each term begin
        new = np.ones(len(doc), bool)
        new[1:] = block[1:] != block[:-1]
        new[firsts] = True
        self.start = np.append(np.flatnonzero(new), len(doc))
        self.block = block[self.start[:-1]]
        self.most = np.maximum.reduceat(self.score, self.start[:-1]) if len(doc) else self.score
        self.entry = np.append(np.searchsorted(self.start[:-1], firsts), len(self.block))

    @classmethod
    def build(cls, ids: np.ndarray, found: list[tuple[np.ndarray, np.ndarray, int]], mean: float) -> ShardIndex:
        """The index of documents given as ``terms`` results."""
        # Documents that share their most frequent word stand together, which keeps bounds of blocks low.
        main = np.array([t[c.argmax()] if n else 0 for t, c, n in found])
        order = np.argsort(main, kind="stable")
        found = [found[i] for i in order]
        sizes = [len(t) for t, _, _ in found]
        by_term = np.argsort(term := np.concatenate([t for t, _, _ in found]), kind="stable")
        doc = np.repeat(np.arange(len(found), dtype=np.int32), sizes)[by_term]
        count = np.concatenate([c for _, c, _ in found])[by_term]
        terms, holding = np.unique(term[by_term], return_counts=True)
        # Most counts fit into one byte.
        small = np.min_scalar_type(int(count.max(initial=0)))
        return cls(ids[order], np.array([n for _, _, n in found]), terms, holding.astype(np.int32), doc, count.astype(small), mean)

    def save(self, folder: str) -> str:
        """Store the index in a new file and return its URI."""
        stream, uri = create_file(folder, uuid.uuid4().hex)
        with stream, pa.CompressedOutputStream(stream, "zstd") as packed:
            for array in self.stored.values():
                np.lib.format.write_array(packed, array)
        return uri

    @classmethod
    def load(cls, uri: str, mean: float) -> ShardIndex:
        with read_file(uri) as stream, pa.CompressedInputStream(stream, "zstd") as packed:
            return cls(*(np.lib.format.read_array(packed) for _ in range(6)), mean)

    def top(self, query: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents, best first, ties by id; only scores above 0 count."""
        at = np.searchsorted(self.terms, query)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == query[here]
        at, weights = at[here], weights[here]
        entries, repeats = _ranges(self.entry[at], self.entry[at + 1])
        weight = np.repeat(weights, repeats)
        bound = np.bincount(self.block[entries], weight * self.most[entries])
        order = np.argsort(-bound, kind="stable")[: np.count_nonzero(bound)]
        place = np.zeros(len(bound), np.int64)
        place[order] = np.arange(len(order))  # blocks without a term of the query have no entries
        entry_place = place[self.block[entries]]
        by_bound = np.argsort(entry_place, kind="stable")
        entries, weight, entry_place = entries[by_bound], weight[by_bound], entry_place[by_bound]
        ids, scores, least, done, width = np.empty(0, np.int64), np.empty(0), 0.0, 0, FIRST_BLOCKS
        while done < len(order) and bound[order[done]] >= least * (1 - 1e-12):
            first, last = np.searchsorted(entry_place, [done, done + width])
            postings, lengths = _ranges(self.start[entries[first:last]], self.start[entries[first:last] + 1])
            doc = self.doc[postings]
            local = np.repeat(entry_place[first:last] - done, lengths) * BLOCK_DOCUMENTS + doc % BLOCK_DOCUMENTS
            found = np.bincount(local, np.repeat(weight[first:last], lengths) * self.score[postings])
            hits = np.flatnonzero(found > 0)
            hits = hits[found[hits] >= least]
            ids = np.append(ids, self.ids[order[done + hits // BLOCK_DOCUMENTS] * BLOCK_DOCUMENTS + hits % BLOCK_DOCUMENTS])
            scores = np.append(scores, found[hits])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            least = scores[-1] if len(scores) == k else 0.0
            done, width = done + width, 2 * width
        return ids, scores


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges one after another, and the ranges' lengths."""
    lengths = ends - starts
    shift = np.repeat(starts - np.append(0, np.cumsum(lengths)[:-1]), lengths) if len(lengths) else starts
    return np.arange(len(shift)) + shift, lengths


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(query_id, rank, doc_id, score): for each row of ``queries`` its k best rows of ``docs``.

    Both tables have ``id_col`` and ``text_col``; a query is the set of words of
    its whole text. Ties go to the smaller id. Null and empty texts match
    nothing, so such queries have no rows, and a query may have fewer than k.
    Repeated documents are ranked each; repeated query ids must have equal texts
    and count once. Ids must be whole numbers; rows without one are neither asked
    nor found, though their words count. Empty tables give no rows. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    queries = queries.select(F.col(id_col).cast("long").alias("query_id"), F.col(text_col).alias("text"))

    def count_terms():
        def run(texts):
            found = [terms(text) for text in texts]
            each, counts = np.unique(np.concatenate([t for t, _, _ in found]), return_counts=True) if found else ([], [])
            # The sums of the batch travel as one more row without a term.
            return [*each, None], [*counts, len(found)], [*(0 for _ in each), sum(n for _, _, n in found)]

        return run

    counted = materialize(
        map_columns(docs.select("text"), count_terms, "term long, n long, words long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    )
    total = counted.where("term is null").first()
    rows, mean = (total["n"], max(1.0, total["words"] / total["n"])) if total and total["n"] else (0, 1.0)

    def query_terms():
        def run(ids, texts):
            found = [terms(text)[0].tolist() for text in texts]
            return ids, found

        return run

    weight = F.log(1 + (F.lit(rows) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = materialize(
        map_columns(queries.where("query_id is not null"), query_terms, "query_id long, terms array<long>")
        .select("query_id", F.explode("terms").alias("term"))
        .distinct()
        .join(counted, "term")
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_list(F.struct("term", weight.alias("weight")))).alias("terms"))
        .select("query_id", "terms.term", "terms.weight")
    )
    folder = run_folder(docs.sparkSession, "search")
    length = weighted.agg(F.sum(F.size("term"))).first()[0] or 0
    blocks = max(1, math.ceil(length / QUERY_TERMS))
    of_block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")

    def index(batches):
        held, ids, words = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids.append(doc_id)
                held.append(terms(text))
                words += held[-1][2] + 1
                if words > SHARD_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array([ShardIndex.build(np.array(ids), held, mean).save(folder)])], ["shard"])
                    held, ids, words = [], [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([ShardIndex.build(np.array(ids), held, mean).save(folder)])], ["shard"])

    def store_queries(table):
        stream, uri = create_file(folder, uuid.uuid4().hex)
        with stream, pa.ipc.new_stream(stream, table.schema) as writer:
            writer.write_table(table)
        return pa.table({"block": table["block"][:1], "queries": [uri]})

    def rank_all(batches):
        name = shard = None
        for batch in batches:
            for wanted, queries in zip(batch["shard"].to_pylist(), batch["queries"].to_pylist()):
                if wanted != name:
                    name, shard = wanted, ShardIndex.load(wanted, mean)
                with read_file(queries) as stream, pa.ipc.open_stream(stream) as asked:
                    for part in asked:
                        yield from _answer(shard, part, k)

    shards = materialize(docs.where("doc_id is not null").mapInArrow(index, "shard string"))
    asked = materialize(
        weighted.withColumn("block", of_block).groupBy("block").applyInArrow(store_queries, "block int, queries string")
    )
    # Each shard answers all blocks of queries; both are read from their files.
    units = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(asked, "block")
    tasks = max(1, shards.count() * blocks)
    found = units.repartition(min(tasks, MOST_TASKS), "shard", "block").sortWithinPartitions("shard").mapInArrow(
        rank_all, "query_id long, doc_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _answer(shard: ShardIndex, queries: pa.RecordBatch, k: int):
    """The k best documents of a shard for each query, a few queries at a time."""
    term, weight = (queries[c] for c in ("term", "weight"))
    for start in range(0, queries.num_rows, 1_000):
        ids = queries["query_id"][start : start + 1_000].to_numpy()
        best = [shard.top(term[start + i].values.to_numpy(), weight[start + i].values.to_numpy(), k) for i in range(len(ids))]
        columns = np.repeat(ids, [len(docs) for docs, _ in best]), *(np.concatenate(side) for side in zip(*best))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query_id", "doc_id", "score"])
