"""Byte-level BPE encoding and decoding with a published rank table.

A text is split by a pattern; each piece starts as single bytes, and the adjacent pair whose
joined bytes have the lowest rank is merged until no joined pair has a rank.  The merges are
folded over the distinct pieces of a batch, all pieces at once: every step merges one pair in each
piece that still has one.  Decoding concatenates the bytes behind the ids.  Neither direction
shuffles or keeps anything between batches.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from matchmart.llm.words import gather_runs, list_slices, text_slices

# The split pattern that byte-level vocabularies of this family are published with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space by Unicode's property of that name.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# A word with the white space before it.  No piece of the split pattern reaches past its end and
# no look-ahead changes there, so equal stretches always have equal ids.
_stretches = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall

# Pieces of more bytes are merged one by one, with a heap.
LONG_PIECE = 256
# Bytes of pieces merged at once: every merge keeps several integers for each byte.
MERGED_BYTES = 256 << 10
# Ids decoded at once, for the same reason.
DECODED_IDS = 256 << 10
_NONE = np.iinfo(np.int64).max


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Ranks by token bytes from a file of ``base64 rank`` lines."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@dataclass(frozen=True)
class MergeTable:
    """Ranks by token bytes, and the same ranks by the pair of ids that joins to a token."""

    ranks: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    joined: np.ndarray

    @classmethod
    def build(cls, ranks: Mapping[bytes, int]) -> "MergeTable":
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the rank table lacks single bytes")
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        pairs = np.array(sorted(found), np.int64)
        joined = np.array([found[k] for k in pairs.tolist()] + [_NONE], np.int64)
        return cls(dict(ranks), np.array([ranks[bytes([b])] for b in range(256)], np.int64), np.append(pairs, -1), joined)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, or the largest integer where it has none."""
        key = left << 32 | right
        at = np.searchsorted(self.pairs[:-1], key)
        return np.where(self.pairs[at] == key, self.joined[at], _NONE)


def merge_pieces(pieces: Sequence[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces in a row, and where each piece's ids end.

    A piece that is itself a token is that token.  Of equal lowest ranks the leftmost is merged
    first.
    """
    sizes = np.cumsum([len(p) for p in pieces])
    ids, ends, start, total = [np.empty(0, np.int32)], [np.empty(0, np.int64)], 0, 0
    while start < len(pieces):
        base = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, base + MERGED_BYTES, side="right")))
        part, stops = _merge_together(pieces[start:stop], table)
        ids.append(part)
        ends.append(stops + total)
        start, total = stop, total + len(part)
    return np.concatenate(ids), np.concatenate(ends)


def _merge_together(pieces: Sequence[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """``merge_pieces`` for few enough pieces to merge all of them at once."""
    owners, tokens = [], []  # finished pieces and their ids, brought into order at the end
    whole = np.array([table.ranks.get(p, -1) for p in pieces], np.int64)
    owners.append(np.flatnonzero(whole >= 0))
    tokens.append(whole[whole >= 0])
    for i in np.flatnonzero(whole < 0).tolist():
        if len(pieces[i]) > LONG_PIECE:
            ids = _merge_long(pieces[i], table.ranks)
            owners.append(np.full(len(ids), i))
            tokens.append(np.array(ids, np.int64))
            whole[i] = 0

    open_ = [i for i in np.flatnonzero(whole < 0).tolist() if pieces[i]]
    owner = np.repeat(np.array(open_, np.int64), [len(pieces[i]) for i in open_])
    token = table.byte_ids[np.frombuffer(b"".join(pieces[i] for i in open_), np.uint8)]
    rank = np.full(len(token), _NONE)  # of a token joined with the next one of its piece
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    rank[inner] = table.rank(token[inner], token[inner + 1])
    while len(token):
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(token))))
        over = lowest == _NONE
        if over.any():
            owners.append(owner[over])
            tokens.append(token[over])
            owner, token, rank, lowest = owner[~over], token[~over], rank[~over], lowest[~over]
            if not len(token):
                break
        at = np.flatnonzero(rank == lowest)
        at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])]
        token[at] = rank[at]
        keep = np.ones(len(token), bool)
        keep[at + 1] = False
        owner, token, rank = owner[keep], token[keep], rank[keep]
        at -= np.arange(len(at))
        for left in (at, at - 1):
            left = left[(left >= 0) & (left + 1 < len(token))]
            same = owner[left] == owner[left + 1]
            rank[left] = _NONE
            left = left[same]
            rank[left] = table.rank(token[left], token[left + 1])
        if len(token) and at[-1] == len(token) - 1:
            rank[-1] = _NONE
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(tokens)[order].astype(np.int32), np.cumsum(np.bincount(owner, minlength=len(pieces)))


def _merge_long(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Ids of one piece in time n log n: the open pairs wait in a heap by rank and position."""
    size = len(piece)
    end = list(range(1, size + 1))  # by a part's start: its end, or 0 once it is merged away
    before = list(range(-1, size - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        middle = end[start]
        if middle < size:
            rank = ranks.get(piece[start:end[middle]])
            if rank is not None:
                heapq.heappush(heap, (rank, start, end[middle]))

    for start in range(size):
        offer(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if not middle or middle >= size or end[middle] != stop:
            continue  # one of its parts has changed since
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
        offer(start)
        if start:
            offer(before[start])
    out, start = [], 0
    while start < size:
        out.append(ranks[piece[start:end[start]]])
        start = end[start]
    return out


def encode(docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``ids``, the token ids in order.

    A null or empty text has no ids.  Text that looks like a special token is ordinary text.
    ``ranks`` must hold all 256 single bytes.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(MergeTable.build(ranks))

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern).findall
        for batch in text_slices(batches, "text", 4 << 20):
            stretches: dict[str, int] = {}
            codes, ends = [], [0]
            for text in batch.column("text").to_pylist():
                codes += [stretches.setdefault(s, len(stretches)) for s in _stretches(text or "")]
                ends.append(len(codes))
            pieces: dict[str, int] = {}
            inner, stops = [], [0]
            for stretch in stretches:
                inner += [pieces.setdefault(p, len(pieces)) for p in split(stretch)]
                stops.append(len(inner))
            ids, piece_ends = merge_pieces([p.encode("utf-8") for p in pieces], shared.value)
            ids, lengths = gather_runs(ids, piece_ends, np.array(inner, np.int64))
            stretch_ends = np.concatenate([[0], np.cumsum(lengths)])[stops[1:]]
            ids, lengths = gather_runs(ids, stretch_ends, np.array(codes, np.int64))
            starts = np.concatenate([[0], np.cumsum(lengths)])[ends]
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "ids"])

    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(to_ids, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: Mapping[bytes, int], ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add ``out_col``, the bytes that the ids stand for; null ids give no bytes.

    An id outside the rank table raises an error.
    """
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    at = encoded.columns.index(ids_col)

    def to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(b"".join(shared.value), np.uint8)
        stops = np.cumsum([len(t) for t in shared.value])
        for batch in list_slices(batches, at, DECODED_IDS):
            lists = batch.column(at)
            data, lengths = gather_runs(table, stops, lists.flatten().to_numpy(zero_copy_only=False))
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
            texts = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, out_col])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(to_bytes, f"{fields}, `{out_col}` binary")
