"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128. Each block bit-packs the residuals from its minimum, using a
bit width that fits a chosen percentile of them. The high bits of larger residuals are stored in an
exception list.

Segment layout (all integers are little-endian):

    header      `PFOR`, the value count (u32), and the bytes per exception value (u8)
    index       each block's minimum, bit plane offset and exception offset (u32 each), plus a
                sentinel entry, so consecutive entries give a block's width and exception count
    planes      one 16-byte bit plane per bit of a block's width, least significant bit first
    slots       each exception's position within its block (u8)
    overflows   each exception's bits above the block's width
"""

from __future__ import annotations

import math
import struct

import numpy as np

from cartledger.llm.texts import sizes_to_offsets, get_parent_indices

BLOCK_SIZE = 128
PERCENTILE = 90

_MAGIC = b"PFOR"
_HEADER_FORMAT = "<4sIB"
_PLANE_BYTES = BLOCK_SIZE // 8


def encode(values: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """Encode `values` as a single PFOR segment."""
    padded = np.append(values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE))
    blocks = padded.astype(np.uint32).reshape(-1, BLOCK_SIZE)
    minima = blocks.min(axis=1)
    residuals = blocks - minima[:, None]
    percentile_values = np.sort(residuals)[
        :, max(math.ceil(percentile / 100 * BLOCK_SIZE) - 1, 0)
    ]
    widths = np.frexp(percentile_values)[1].astype(np.uint32)

    plane_offsets = sizes_to_offsets(widths)
    planes = np.empty((plane_offsets[-1], _PLANE_BYTES), np.uint8)
    for bit in range(widths.max(initial=0)):
        plane = np.packbits(residuals & (1 << bit) != 0, axis=1, bitorder="little")
        planes[plane_offsets[:-1][widths > bit] + bit] = plane[widths > bit]

    high_bits = residuals >> widths[:, None]
    block_idx, slots = divmod(np.flatnonzero(high_bits), BLOCK_SIZE)
    overflow_bytes = np.min_scalar_type(high_bits.max(initial=0)).itemsize
    exception_offsets = sizes_to_offsets(np.bincount(block_idx, minlength=len(blocks)))
    index = np.column_stack([np.append(minima, 0), plane_offsets, exception_offsets])
    overflows = high_bits[block_idx, slots].astype(f"<u{overflow_bytes}")
    sections = index.astype("<u4"), planes, np.uint8(slots), overflows
    header = struct.pack(_HEADER_FORMAT, _MAGIC, len(values), overflow_bytes)
    return b"".join([header, *(section.tobytes() for section in sections)])


def decode(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in `[start, stop)`, unpacking only the blocks that contain them."""
    magic, count, overflow_bytes = struct.unpack_from(_HEADER_FORMAT, segment)
    stop = count if stop is None else stop
    if magic != _MAGIC or not 0 <= start <= stop <= count:
        raise ValueError("Not a segment of patched blocks that holds these values")
    payload = np.frombuffer(segment, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    index, payload = np.split(payload, [12 * (math.ceil(count / BLOCK_SIZE) + 1)])
    index = index.view("<u4").reshape(-1, 3)
    planes, slots, overflows = np.split(
        payload, np.cumsum(index[-1, 1:] * [_PLANE_BYTES, 1])
    )
    planes = planes.reshape(-1, _PLANE_BYTES)
    overflows = overflows.view(f"<u{overflow_bytes}")

    minima, plane_offsets, exception_offsets = index[
        start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE) + 1
    ].T
    widths = np.diff(plane_offsets)
    blocks = np.zeros((len(widths), BLOCK_SIZE), "<u4")
    for bit in reversed(range(widths.max(initial=0))):
        plane = (
            planes.take(plane_offsets[:-1] + bit, axis=0, mode="clip")
            * (widths > bit)[:, None]
        )
        blocks <<= 1
        blocks |= np.unpackbits(plane, axis=1, bitorder="little")
    block_idx = get_parent_indices(np.diff(exception_offsets))
    exceptions = slice(exception_offsets[0], exception_offsets[-1])
    blocks[block_idx, slots[exceptions]] |= (
        np.uint32(overflows[exceptions]) << widths[block_idx]
    )
    blocks += minima[:-1, None]
    return blocks.ravel()[start % BLOCK_SIZE :][: stop - start]
