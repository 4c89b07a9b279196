"""Columnar word tables for Arrow batches.

The Python operators of this package work on a batch of documents at a time.  ``split_words``
turns its texts into integer word codes over the batch's distinct words, so per-word Python work
is done once per distinct word and everything per occurrence stays in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts handled at once inside a Python worker; one longer document is a slice of its own.
SLICE_BYTES = 24 << 20


@dataclass
class WordTable:
    """``codes[starts[i]:starts[i + 1]]`` are document i's words as indices into ``vocabulary``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per document, the sum of ``values`` (one per occurrence)."""
        running = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
        return running[self.starts[1:]] - running[self.starts[:-1]]


def split_words(texts: pa.Array, lower: bool = False) -> WordTable:
    """Words are runs of characters other than space and U+0009 to U+000D; null has none.

    ``lower`` lower-cases A-Z only.
    """
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    parts = pc.ascii_split_whitespace(texts)
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    starts = parts.offsets.to_numpy().astype(np.int64) - parts.offsets[0].as_py()
    vocabulary = encoded.dictionary
    blank = pc.index(vocabulary, "").as_py()
    if blank >= 0:  # white space at either end of a text leaves an empty part
        keep = codes != blank
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        codes = codes[keep]
    return WordTable(codes, starts, vocabulary)


def row_slices(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the ``sizes`` of each piece's rows sum to at most ``most``, or it is one row."""
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold at most ``max_bytes``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        yield from row_slices(batch, sizes, max_bytes)


def list_slices(batches: Iterable[pa.RecordBatch], column: int, max_items: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the lists of each piece hold at most ``max_items`` items, or one row."""
    for batch in batches:
        sizes = batch.column(column).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        yield from row_slices(batch, sizes, max_items)


def gather_runs(values: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate run ``codes[0]``, ``codes[1]``, ...; run k of ``values`` stops at ``ends[k]``.

    Returns the values and the length of every run taken.
    """
    starts = np.concatenate([np.zeros(1, np.int64), ends[:-1]])[:len(ends)]
    lengths = (ends - starts)[codes]
    stops = np.cumsum(lengths)
    shift = np.repeat(starts[codes] - (stops - lengths), lengths)
    shift += np.arange(len(shift))
    return values[shift], lengths
