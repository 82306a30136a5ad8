"""Byte-level BPE encoding and decoding in linear time.

A merge list splits a piece of text in exactly one way, and a sequence of
tokens is that split if and only if every two neighbours stay apart when they
are merged on their own. So the encoder walks over the piece taking the longest
token at each position (found by an Aho-Corasick automaton over the vocabulary,
bytes written as Latin-1 characters), falls back to shorter tokens while the
last two do not fit, and steps back from dead ends, which it never enters
again. Whether two tokens fit is worked out once and remembered.
"""

from __future__ import annotations

import base64
import struct
from collections import defaultdict

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from otzyv.llm.batches import map_columns

# How texts are cut into pieces before encoding; each piece is encoded by itself.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Remembered pieces and token pairs per task; beyond it the memory starts afresh.
MEMORY = 400_000
# The rank of a merge that does not happen.
NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: base64 text, a space and the id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class _Pieces(dict):
    """Piece -> its ids as little-endian 32-bit integers, encoded when first met."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        found = self.encode(piece.encode())
        self[piece] = ids = struct.pack(f"<{len(found)}I", *found)
        return ids


class _Shorter(dict):
    """Token -> the longest token that is a proper prefix of it, or None."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe

    def __missing__(self, token: int) -> int | None:
        data, ranks = self.bpe.tokens[token], self.bpe.ranks
        self[token] = found = next((ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in ranks), None)
        return found


class ByteBpe:
    """Encoder and decoder of one vocabulary, which must hold all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.longest = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.longest.add_word(token.decode("latin-1"), rank)
        self.longest.make_automaton()
        self.sizes = [len(self.tokens.get(rank, b"")) for rank in range(max(self.tokens) + 1)]
        # Left neighbour -> token -> whether both stay as they are when merged.
        self.fitting: defaultdict[int | None, dict[int, bool]] = defaultdict(dict)
        self.known_pairs = 0
        self.edges: tuple[dict, dict] = {}, {}
        self.shorter = _Shorter(self)
        self.pieces = _Pieces(self.encode_piece)

    def last_merge(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merging joins last to make ``token``; None if it never makes it."""
        data = self.tokens[token]
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 2:
            pairs = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not pairs:
                return None
            _, at = min(pairs)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def edge(self, token: int, side: int) -> list[int] | None:
        """The tokens that stand at one edge (0 left, 1 right) while ``token`` is built up, itself last."""
        found = self.edges[side].get(token, 0)
        if found == 0:
            if self.sizes[token] == 1:
                found = [token]
            else:
                halves = self.last_merge(token)
                below = halves and self.edge(halves[side], side)
                found = below and [*below, token]
            self.edges[side][token] = found
        return found

    def fits(self, left: int | None, right: int) -> bool:
        """Whether merging leaves ``right`` whole, and apart from ``left`` before it.

        Both tokens are built up again in order of rank; they fit if at no
        moment the tokens that meet at the border would merge first. Of equal
        merges the leftmost comes first.
        """
        ours, theirs = (None if left is None else self.edge(left, 1)), self.edge(right, 0)
        fit = theirs is not None
        i = j = 0
        while fit and ours:
            next_ours = ours[i + 1] if i + 1 < len(ours) else NEVER
            next_theirs = theirs[j + 1] if j + 1 < len(theirs) else NEVER
            across = self.ranks.get(self.tokens[ours[i]] + self.tokens[theirs[j]], NEVER)
            fit = not (across < next_ours and across <= next_theirs)
            if next_ours == next_theirs == NEVER:
                break
            i, j = (i + 1, j) if next_ours <= next_theirs else (i, j + 1)
        if self.known_pairs >= MEMORY:
            self.fitting.clear()
            self.known_pairs = 0
        self.fitting[left][right] = fit
        self.known_pairs += 1
        return fit

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        sizes, shorter, fits = self.sizes, self.shorter, self.fits
        longest: list[int | None] = [None] * (len(piece) + 1)
        for last, token in self.longest.iter(piece.decode("latin-1")):
            longest[last + 1 - sizes[token]] = token  # later matches are longer
        dead: set[int] = set()
        out: list[int] = []
        at, token, before = 0, longest[0], None
        while at < len(piece):
            known = self.fitting[before]
            while token is not None:
                if at + sizes[token] not in dead:
                    fit = known.get(token)
                    if fit or fit is None and fits(before, token):
                        break
                token = shorter[token]
            if token is not None:
                out.append(token)
                at += sizes[token]
                before, token = token, longest[at]
            else:
                dead.add(at)
                token = out.pop()
                at -= sizes[token]
                before, token = (out[-1] if out else None), shorter[token]
        return out

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; a null text has none."""
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.split(text or ""))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    Null and empty texts have no tokens; repeated rows are encoded alike; other
    columns are not read. ``ranks`` is a vocabulary, whose size does not depend
    on the data, and travels with the tasks.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def factory():
        bpe = ByteBpe(ranks)

        def run(keys, texts):
            found = [bpe.encode(text) for text in texts]
            return keys, [len(ids) for ids in found], [ids.tobytes() for ids in found]

        return run

    return map_columns(docs.select(id_col, text_col), factory, f"{id_col} {id_type}, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id") -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``, the bytes that their ids stand for."""
    id_type = encoded.schema[id_col].dataType.simpleString()

    def factory():
        tokens = {rank: token for token, rank in ranks.items()}

        def run(keys, counts, packed):
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(p, "<u4").tolist())) for p in packed]
            return keys, counts, packed, texts

        return run

    schema = f"{id_col} {id_type}, n_tokens long, ids binary, decoded binary"
    return map_columns(encoded.select(id_col, "n_tokens", "ids"), factory, schema)
