"""Byte-level views of the texts in an Arrow batch, for the numpy steps that run inside tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some tens of bytes per byte of text, so texts are handled this much at a time.
CHUNK_BYTES = 1 << 20

_SPACE = ord(" ")


def iter_text_chunks(
    column: pa.Array, most_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Runs of rows with their UTF-8 texts. Null is empty, and no text is ever cut."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    for rows in iter_batch_slices(pc.binary_length(column).to_numpy(), most_bytes):
        yield rows, column[rows].to_pylist()


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to `limit` at most, or that hold a single item."""
    bounds = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integers of each range `[start, start + size)`, one range after another."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def get_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of items laid end to end, the number of its item."""
    return np.repeat(np.arange(len(sizes)), sizes)


def pieces(data: bytes, bounds: np.ndarray) -> pa.Array:
    """The stretches of `data` between successive bounds, without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def build_list_array(sizes: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """`values` cut into lists of these sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def build_normalisation_table(separators: bytes) -> bytes:
    """A byte table that lowers A-Z and turns a character class of ASCII separators into spaces."""
    return re.sub(separators, b" ", bytes(range(256)).lower())


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts."""

    data: bytes
    """All words, each followed by one space."""
    starts: np.ndarray
    """Where each word starts in `data`, and where the last one's space ends."""
    counts: np.ndarray
    """The number of words in each text."""

    @classmethod
    def of(cls, texts: list[bytes], folding: bytes) -> TokenizedTexts:
        folded = np.frombuffer(b" ".join([*texts, b""]).translate(folding), np.uint8)
        inside = folded != _SPACE
        closes = np.roll(inside, 1) & ~inside
        text_bounds = sizes_to_offsets([len(text) + 1 for text in texts])
        counts = np.diff(np.searchsorted(np.flatnonzero(closes), text_bounds))
        spaced = folded[inside | closes]
        return cls(
            spaced.tobytes(), np.append(0, np.flatnonzero(spaced == _SPACE) + 1), counts
        )

    def as_array(self) -> pa.Array:
        return pieces(self.data, self.starts)
