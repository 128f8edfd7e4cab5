"""Write web pages to WARC files, and read WARC files as rows of raw records."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring_index,
)

from cartledger.llm.sharding import assign_shards, repartition_by_shard
from cartledger.operators.reshape import stack
from cartledger.sources.folders import Folder

ARCHIVE_BYTES = 1 << 30

_MARKER = "WARC/1."
_LINE_END = "\r\n"
_BLANK_LINE = 2 * _LINE_END
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Upper bound on the size of a record's headers, excluding its URL.
_HEADER_BYTES = 512


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str,
    max_archive_bytes: int = ARCHIVE_BYTES,
    compression: str = "gzip",
) -> None:
    """Write `page_id`, `url` and `html` as WARC response records, in files of bounded size.

    `captured_at` is the WARC date, such as `2024-05-01T00:00:00Z`. Each file is written to a
    `shard=<number>` partition folder with Spark's default text file name.

    Null HTML becomes empty, a null URL becomes `about:blank`, and line breaks in URLs are escaped.
    Null ids and duplicate rows are allowed. An oversized page gets its own file. Empty input
    produces no files, and other columns are ignored.
    """
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    pages = pages.select(
        "page_id",
        coalesce(url, lit("about:blank")).alias("url"),
        coalesce("html", lit("")).alias("html"),
    )
    size = octet_length("url") + octet_length("html") + _HEADER_BYTES
    records = (
        repartition_by_shard(
            assign_shards(pages, max_archive_bytes, pages.columns, size), pages.columns
        )
        .withColumn("block", concat(lit(_HTTP_HEAD), "html"))
        .withColumn("digest", sha2("block", 256))
        .select("shard", _build_warc_record(captured_at))
    )
    records.write.partitionBy("shard").text(folder, compression, lineSep=_BLANK_LINE)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every `record`, even if corrupt, from the plain or gzipped WARC files under a folder.

    `archive` is the file path relative to the folder, and `position` orders its records. Files are
    streamed, and uncompressed files are split across tasks.

    The length header may be corrupt, so records are delimited by version markers. Concatenating
    them reproduces the file's uncompressed bytes. Bytes before the first marker form a record, and
    a payload containing the marker is split into two. A corrupt gzip file is read up to the point
    where decompression fails.
    """
    root = Folder(spark, folder).uri
    reader = spark.read.options(recursiveFileLookup=True, ignoreCorruptFiles=True)
    depth = len([part for part in root.split("/") if part])
    parts = reader.text(root, lineSep=_MARKER).select(
        regexp_replace("_metadata.file_path", f"^([^/]+/+){{{depth}}}", "").alias(
            "archive"
        ),
        struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("row")
        ).alias("position"),
        col("value").cast("binary").alias("record"),
    )
    return parts.mapInArrow(_restore_markers, parts.schema.toNullable())


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read and union the records of a collection's replicas, with each one's name in `replica`."""
    return stack(
        {name: read_records(spark, folder) for name, folder in folders.items()},
        "replica",
    )


def header(record: Column | str, name: str) -> Column:
    """Extract a WARC header value from a raw record, or null if the header is missing."""
    record = col(record) if isinstance(record, str) else record
    headers = substring_index(record.cast("string"), _BLANK_LINE, 1)
    return get(
        regexp_extract_all(headers, lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)")), 0
    )


def _build_warc_record(captured_at: str) -> Column:
    record_hash = md5(concat_ws(" ", "page_id", "url", "digest", lit(captured_at)))
    uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    fields = {
        "WARC-Type": lit("response"),
        "WARC-Record-ID": concat(lit("<urn:uuid:"), uuid, lit(">")),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": col("url"),
        "WARC-Block-Digest": concat(lit("sha256:"), "digest"),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": octet_length("block").cast("string"),
    }
    lines = [concat(lit(f"{field}: "), value) for field, value in fields.items()]
    return concat_ws(_LINE_END, lit(f"{_MARKER}1"), *lines, lit(""), "block").alias(
        "record"
    )


def _restore_markers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prepend the version marker stripped by the reader to all but the first part of each file."""
    last_archive = None
    for batch in batches:
        archives = batch["archive"].to_numpy(zero_copy_only=False)
        in_first_split = batch["position"].field("file_block_start").to_numpy() == 0
        first_split_archives = np.where(in_first_split, archives, None)
        is_first = in_first_split & (
            first_split_archives != np.append(last_archive, first_split_archives[:-1])
        )
        last_archive = first_split_archives[-1]
        record_type = batch["record"].type
        empty = pa.scalar(b"", record_type)
        marker = pc.if_else(is_first, empty, pa.scalar(_MARKER.encode(), record_type))
        records = pc.binary_join_element_wise(marker, batch["record"], empty)
        restored = batch.set_column(2, "record", records)
        yield restored.filter(pc.greater(pc.binary_length(records), 0))
