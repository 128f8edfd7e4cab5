"""Store a corpus as one stream of token ids in patched frame-of-reference (PFOR) blocks.

The `segments` folder has one file per range of document ids. Each row is a `patched_blocks` segment
covering a few megabytes of text, with its document ids and lengths. Parquet is only a container
format: it lets Spark commit the files on any storage and prune segments by id range. The `parts`
folder records each file's start offset in the stream.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, spark_partition_id

from cartledger.llm import patched_blocks
from cartledger.llm.rows import text_or_empty
from cartledger.llm.texts import (
    sizes_to_offsets,
    iter_text_chunks,
    build_list_array,
    pieces,
)
from cartledger.llm.tokenising import Encoder
from cartledger.session import LARGE_ROW_WRITE_OPTIONS, broadcast_by_value

_SEGMENT_TEXT_BYTES = 2 << 20
_SEGMENT_SCHEMA = (
    "first_id long, last_id long, start long, n_tokens long,"
    " doc_ids array<long>, lengths array<long>, blocks binary"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    eos_id: int,
    percentile: float = patched_blocks.PERCENTILE,
) -> None:
    """Tokenise each `text` in full, append `eos_id`, and write to a new folder in `doc_id` order.

    `tokenizer_file` is a `tokenizers` JSON file that only needs to exist on the driver.

    A null or empty text produces only the EOS token. Null ids sort first, and rows with duplicate
    ids are all kept, ordered by the CRC-32 of their text. Empty input produces files with no
    documents. Other columns are ignored.
    """
    spark = documents.sparkSession
    encoder = broadcast_by_value(
        spark, Encoder(Path(tokenizer_file).read_text("utf-8"))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        start = 0
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], _SEGMENT_TEXT_BYTES):
                token_ids, offsets = encoder.value.encode(texts)
                token_ids = np.insert(token_ids, offsets[1:], eos_id)
                doc_ids = batch["doc_id"][rows]
                yield pa.record_batch(
                    {
                        "first_id": pa.array([pc.min(doc_ids)], pa.int64()),
                        "last_id": doc_ids[-1:],
                        "start": [start],
                        "n_tokens": [len(token_ids)],
                        "doc_ids": build_list_array([len(texts)], doc_ids),
                        "lengths": build_list_array([len(texts)], np.diff(offsets) + 1),
                        "blocks": [patched_blocks.encode(token_ids, percentile)],
                    }
                )
                start += len(token_ids)

    sort_keys = ["doc_id", "checksum"]
    checksum = crc32(text_or_empty()).alias("checksum")
    texts = documents.select(col("doc_id").cast("long"), checksum, "text")
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "text"
    )
    segments = ordered.mapInArrow(encode_batches, _SEGMENT_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    segments.write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(
        f"{folder}/segments", compression="none"
    )

    # One row per partition, so the global window stays small.
    sizes = (
        _read_segments(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_token_files(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and `tokens`.

    `tokens` holds the ids as little-endian unsigned 32-bit integers. With an inclusive `id_range`,
    only the segments and blocks containing those documents are read.
    """
    segments = _read_segments(spark, folder)
    if id_range:
        min_id, max_id = id_range
        segments = segments.filter(
            (col("last_id") >= min_id) & (col("first_id") <= max_id)
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, blocks in zip(*batch.columns):
                yield _decode_segment(
                    start.as_py(), doc_ids.values, lengths.values, blocks, id_range
                )

    parts = spark.read.schema("part int, part_start long").parquet(f"{folder}/parts")
    segments_with_offsets = segments.join(broadcast(parts), "part").select(
        (col("part_start") + col("start")).alias("start"),
        "doc_ids",
        "lengths",
        "blocks",
    )
    return segments_with_offsets.mapInArrow(
        decode_batches, "doc_id long, start long, n_tokens long, tokens binary"
    )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SEGMENT_SCHEMA}, part int").parquet(
        f"{folder}/segments"
    )


def _decode_segment(
    start: int,
    doc_ids: pa.Array,
    lengths: pa.Array,
    blocks: pa.BinaryScalar,
    id_range: tuple[int, int] | None,
) -> pa.RecordBatch:
    first, stop = 0, len(doc_ids)
    if id_range:
        non_null_ids = doc_ids.drop_null().to_numpy()
        first = doc_ids.null_count + np.searchsorted(non_null_ids, id_range[0])
        stop = max(
            doc_ids.null_count + np.searchsorted(non_null_ids, id_range[1], "right"),
            first,
        )
    offsets = sizes_to_offsets(lengths.to_numpy())[first : stop + 1]
    token_ids = patched_blocks.decode(blocks.as_py(), offsets[0], offsets[-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids[first:stop],
            "start": start + offsets[:-1],
            "n_tokens": lengths[first:stop],
            "tokens": pieces(token_ids.tobytes(), 4 * (offsets - offsets[0])).cast(
                pa.binary()
            ),
        }
    )
