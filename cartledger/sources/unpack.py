"""Executor-side zip and CSV parsing that runs inside `mapInArrow` tasks.

Spark has no zip reader. Its CSV reader matches columns by position across all files and rewrites
line breaks inside quoted fields. Instead, one task streams each file and only splits it into
record-aligned blocks. Other tasks parse those blocks into string fields with the standard library,
and leave null handling, casting and everything else to Spark.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain
from typing import IO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from cartledger.session import register_module_by_value

register_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

# Every member has at least one block. A skipped member has a null header.
BLOCK_SCHEMA = (
    "archive_id bigint, member_position bigint, member_name string,"
    " header array<string>, block_start bigint, block binary"
)
RECORD_SCHEMA = (
    "archive_id bigint, member_position bigint, member_name string,"
    " record_number bigint, fields array<string>"
)
RECORD_COUNT_SCHEMA = (
    "archive_id bigint, member_position bigint, member_name string,"
    " header array<string>, record_count bigint"
)
COLUMN_SCHEMA = "member_name string, column_name string, fields array<string>"

_MAX_FIELD_SIZE = 2**31 - 1
_FIELDS_TYPE = pa.list_(pa.string())
# A quote opens a quoted field only at the start of a field, and is a literal character elsewhere.
_RECORD_PATTERN = (
    rb'(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"|(?<=[^,\r\n])")*+[\r\n]'
)


def is_csv(member_name: str) -> bool:
    return member_name.endswith(".csv")


def archive_blocks(
    archives: Batches, is_wanted: Callable[[str], bool], size: int
) -> Batches:
    """Yield `BLOCK_SCHEMA` batches for every member, from rows of `archive_id`, `content` and `uri`."""
    for archive_id, content, uri in _iter_rows(archives):
        with _open(content, uri) as file:
            try:
                archive = zipfile.ZipFile(file)
            except zipfile.BadZipFile as error:
                raise ValueError(
                    f"Archive {archive_id} is unreadable: {error}"
                ) from error
            for position, entry in enumerate(archive.infolist(), start=1):
                member = (archive_id, position, entry.filename)
                if is_wanted(entry.filename):
                    with archive.open(entry) as stream:
                        yield from _iter_blocks(member, stream, size)
                else:
                    yield _build_block_batch(member, None, 0, b"")


def file_blocks(files: Batches, size: int) -> Batches:
    """Yield `BLOCK_SCHEMA` batches from rows of `path`, `content` and `uri`.

    Each file's path is used as its `member_name`.
    """
    for path, content, uri in _iter_rows(files):
        with _open(content, uri) as file:
            yield from _iter_blocks((0, 0, path), file, size)


def records(
    blocks: Batches, columns: Mapping[str, Sequence[str]] | Sequence[str]
) -> Batches:
    """Parse blocks into `RECORD_SCHEMA` batches, with `fields` in the order of `columns`.

    `columns` is either one list for all members or a mapping from member name to column list.
    """
    for *member, header, block_start, block in _iter_rows(blocks):
        if rows := _parse(block):
            selected_columns = (
                columns[member[-1]] if isinstance(columns, Mapping) else columns
            )
            # Each record is at least one byte, so the numbers increase monotonically within a member.
            record_numbers = block_start + np.arange(len(rows))
            yield _build_member_batch(
                member,
                record_number=record_numbers,
                fields=_project_columns(rows, header, selected_columns),
            )


def record_counts(blocks: Batches) -> Batches:
    """Yield the record count of each block as a `RECORD_COUNT_SCHEMA` batch."""
    for *member, header, _, block in _iter_rows(blocks):
        count = pa.array([None if header is None else len(_parse(block))], pa.int64())
        yield _build_member_batch(
            member, header=pa.array([header], _FIELDS_TYPE), record_count=count
        )


def column_runs(blocks: Batches) -> Batches:
    """Transpose each block into a `COLUMN_SCHEMA` batch with one array of values per column."""
    for *_, member_name, header, _, block in _iter_rows(blocks):
        if header:
            rows = _parse(block)
            columns = list(dict.fromkeys(header))
            flat_values = _project_columns(rows, header, columns).flatten()
            indices_by_column = (
                np.arange(len(flat_values)).reshape(len(rows), len(columns)).T
            )
            yield pa.record_batch(
                {
                    "member_name": pa.repeat(member_name, len(columns)),
                    "column_name": columns,
                    "fields": _gather(flat_values, indices_by_column),
                }
            )


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield tuple(value.as_py() for value in row)


def _open(content: bytes | None, uri: str | None) -> IO[bytes]:
    if uri is None:
        return io.BytesIO(content)
    filesystem, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    return filesystem.open_input_file(path)


def _iter_blocks(member: Sequence, stream: IO[bytes], size: int) -> Batches:
    chunks = (
        chunk
        for chunk in _iter_record_aligned_chunks(stream, size)
        if chunk.strip(b"\r\n")
    )
    first_chunk = next(chunks, b"").lstrip(b"\r\n")
    header_match = re.match(_RECORD_PATTERN, first_chunk)
    header_end = header_match.end() if header_match else len(first_chunk)
    header = next(iter(_parse(first_chunk[:header_end])), [])
    block_start = 0
    for block in chain([first_chunk[header_end:]], chunks):
        yield _build_block_batch(member, header, block_start, block)
        block_start += len(block)


def _iter_record_aligned_chunks(stream: IO[bytes], size: int) -> Iterator[bytes]:
    """Yield chunks of about `size` bytes that end on record boundaries."""
    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while data := stream.read(max(size, len(buffer))):
        buffer += data
        end = re.match(rb"(?:%s)*+" % _RECORD_PATTERN, buffer).end()
        yield buffer[:end]
        buffer = buffer[end:]
    yield buffer


def _build_block_batch(
    member: Sequence, header: list[str] | None, block_start: int, block: bytes
) -> pa.RecordBatch:
    return _build_member_batch(
        member,
        header=pa.array([header], _FIELDS_TYPE),
        block_start=[block_start],
        block=[block],
    )


def _build_member_batch(member: Sequence, **columns: Sequence) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    names = ("archive_id", "member_position", "member_name")
    return pa.record_batch(
        {n: pa.repeat(value, num_rows) for n, value in zip(names, member)} | columns
    )


def _parse(block: bytes) -> list[list[str]]:
    csv.field_size_limit(_MAX_FIELD_SIZE)
    return list(
        filter(None, csv.reader(io.StringIO(block.decode(), newline=""), strict=True))
    )


def _project_columns(
    rows: list[list[str]], header: list[str], columns: Sequence[str]
) -> pa.ListArray:
    """Select `columns` from each record, with null for any missing from the header or the record."""
    fields = pa.array(rows, _FIELDS_TYPE)
    lengths = fields.value_lengths().to_numpy()[:, None]
    if (lengths > len(header)).any():
        raise ValueError(f"A record has more fields than its header {header}")
    column_indices = np.array(
        [header.index(name) if name in header else len(header) for name in columns]
    )
    row_offsets = fields.offsets.to_numpy()[:-1, None]
    return _gather(
        fields.values,
        np.ma.array(row_offsets + column_indices, mask=column_indices >= lengths),
    )


def _gather(values: pa.Array, indices: np.ndarray) -> pa.ListArray:
    """Gather one list of `values` per row of the `indices` matrix, with null for masked indices."""
    num_rows, num_columns = indices.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_columns
    return pa.ListArray.from_arrays(offsets, values.take(pa.array(indices.ravel())))
