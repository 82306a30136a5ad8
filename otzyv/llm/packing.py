"""Pack tokenised documents into rows of equal length for training.

Segments are placed by best-fit decreasing: longest first, each into the open
row with the least room that still holds it, found in a segment tree over the
amounts of room. Documents longer than a row are split without loss. Each task
writes its rows to files of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from otzyv.llm.byte_bpe import SPLIT_PATTERN
from otzyv.llm.files import create_file, read_file
from otzyv.plans.storage import materialize, run_folder

ROW_TOKENS = 2048
# Tokens gathered before they are packed: bounds a task's memory; rows do not mix windows.
WINDOW_TOKENS = 4 << 20


class RoomTree:
    """Open rows by their room, with a search for the least sufficient one."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (row, room) with the least room of at least ``need``."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], row_tokens: int) -> list[list[int]]:
    """Positions of the segments in each row; no length may exceed ``row_tokens``."""
    tree, rows = RoomTree(row_tokens), []
    for at in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        row, room = tree.take(lengths[at]) or (len(rows), row_tokens)
        if row == len(rows):
            rows.append([])
        rows[row].append(at)
        if room > lengths[at]:
            tree.put(row, room - lengths[at])
    return rows


PACKED = pa.schema(
    [
        ("file", pa.string()),
        ("row", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("parts", pa.list_(pa.int32())),
        ("cu_seqlens", pa.list_(pa.int32())),
    ]
)


def pack_tokens(
    docs: DataFrame,
    ranks: dict[bytes, int],
    row_tokens: int = ROW_TOKENS,
    folder: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write all documents as packed rows; one result row per packed row.

    Columns: ``file`` and ``row`` say where it is; ``doc_ids`` and ``parts`` name
    its segments in order; ``cu_seqlens`` holds the cumulative segment lengths
    from 0. For each file F the folder holds F.ids, the matrix of ids (16-bit, or
    32-bit for vocabularies over 65,536; little-endian; padded with 0), F.lengths,
    all cumulative lengths (32-bit), and F.resets, the places in the flat matrix
    where positions start again from 0 (64-bit), padding included. Null and empty
    texts have no tokens and no segment. Repeated rows are packed each. An empty
    table gives no rows. Other columns are not read. A task that is run again
    writes new files; only those in the result count.
    """
    folder = folder or run_folder(docs.sparkSession, "packed")
    kind = id_type(ranks)

    def run(batches):
        encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        name, written = uuid.uuid4().hex, 0
        files = [create_file(folder, f"{name}.{end}")[0] for end in ("ids", "lengths", "resets")]

        def flush(segments: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
            nonlocal written
            rows = best_fit([len(s[2]) for s in segments], row_tokens)
            matrix, out = np.zeros((len(rows), row_tokens), kind), []
            for at, row in enumerate(rows):
                ends = np.cumsum([0, *(len(segments[i][2]) for i in row)])
                matrix[at, : ends[-1]] = np.concatenate([segments[i][2] for i in row])
                starts = ends if ends[-1] < row_tokens else ends[:-1]
                files[1].write(ends.astype("<i4").tobytes())
                files[2].write((starts + (written + at) * row_tokens).astype("<i8").tobytes())
                out.append((name, written + at, [segments[i][0] for i in row], [segments[i][1] for i in row], ends))
            files[0].write(matrix.tobytes())
            written += len(rows)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), PACKED)], schema=PACKED)

        waiting, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(encoding.encode_ordinary(text.as_py() or ""), kind)
                waiting += [(doc_id, k, ids[i : i + row_tokens]) for k, i in enumerate(range(0, len(ids), row_tokens))]
                tokens += len(ids)
                if tokens >= WINDOW_TOKENS:
                    yield flush(waiting)
                    waiting, tokens = [], 0
        if waiting:
            yield flush(waiting)
        for file in files:
            file.close()

    schema = "file string, row long, doc_ids array<long>, parts array<int>, cu_seqlens array<int>"
    return materialize(docs.select(id_col, text_col).mapInArrow(run, schema))


def id_type(ranks: dict[bytes, int]) -> str:
    """The smallest unsigned type that holds every id."""
    return "<u2" if max(ranks.values()) < 1 << 16 else "<u4"


def read_rows(folder: str, file: str, kind: str, row_tokens: int = ROW_TOKENS) -> Iterator[np.ndarray]:
    """The packed rows of one file, in order, one at a time."""
    size = row_tokens * np.dtype(kind).itemsize
    with read_file(f"{folder}/{file}.ids") as data:
        while row := data.read(size):
            yield np.frombuffer(row, kind)
