from __future__ import annotations

import csv
import io
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cartledger.cleaning.tables import clean_geolocation
from cartledger.schemas import RAW
from cartledger.sources import archives, blocks, queries, unpack
from cartledger.sources.csv_files import MISSING_VALUES, read_csv_folder, read_large_csv
from tests.support import (
    source_df,
    read_rows,
    sorted_rows,
    sample_folder,
    settings,
    write_source,
    zipped,
)


def archive_table(spark, *contents):
    rows = [
        (index, f"{index}.zip", zipped(members))
        for index, members in enumerate(contents)
    ]
    return source_df(spark, "export_archives", rows)


def test_review_csv_reader_preserves_text_exactly(spark, tmp_path):
    long_text = "é😀" * 100_000
    first_csv = (
        '\ufeff"review_comment_message",note,review_id,review_creation_date\r\n'
        '"a, ""b""\r\nc\rd\n\ne\\",x,r1,2018-11-04 00:30:00\r\n'
        "\r\n"
        " NA ,x,r2,\r\n"
        f"{long_text},x,r3"
    )
    files = [
        (1, "../odd: name?.csv", first_csv.encode()),
        (2, "_twice.csv", b"review_score,review_id\n5,r4\n5,r4\n\n"),
        (3, "_twice.csv", b"review_id,review_score"),
        (4, "empty.csv", b""),
    ]
    source = write_source(tmp_path, review_files=files)
    actual = sorted_rows(queries.read_review_csv_files(spark, source))
    assert [(row[0], row[1], row[3], row[5], row[6]) for row in actual] == [
        (
            "../odd: name?.csv",
            "r1",
            None,
            'a, "b"\r\nc\rd\n\ne\\',
            datetime(2018, 11, 4, 0, 30),
        ),
        ("../odd: name?.csv", "r2", None, " NA ", None),
        ("../odd: name?.csv", "r3", None, long_text, None),
        ("_twice.csv", "r4", 5, None, None),
        ("_twice.csv", "r4", 5, None, None),
    ]


def test_review_csv_reader_matches_pandas(spark):
    columns = RAW["order_reviews"].names
    expected = []
    for file in read_rows(sample_folder(), "review_files"):
        records = pd.read_csv(io.BytesIO(file["content"]), dtype=str).reindex(
            columns=columns
        )
        expected += [
            (file["file_name"], *record) for record in records.fillna("None").to_numpy()
        ]
    actual = sorted_rows(queries.read_review_csv_files(spark, sample_folder()))
    assert sorted(tuple(map(str, row)) for row in actual) == sorted(expected)


def test_quoted_and_unquoted_missing_values_parse_as_null(spark, tmp_path):
    lines = [
        "review_id,review_score",
        *(f'"{marker}",{marker}' for marker in MISSING_VALUES),
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    reviews_df = read_csv_folder(spark, str(tmp_path), RAW["order_reviews"]).drop(
        "path"
    )
    assert sorted_rows(reviews_df) == [(None,) * 7] * 19


# Synthetic records, deliberately malformed.
@pytest.mark.parametrize("record", ["r,five", "r, 5 ", "r,5.0", "r,5,surplus", '"r,5'])
def test_malformed_record_fails_job(spark, tmp_path, record):
    (tmp_path / "a.csv").write_text(f"review_id,review_score\n{record}\n")
    with pytest.raises(PySparkException):
        read_csv_folder(spark, str(tmp_path), RAW["order_reviews"]).collect()


def test_large_csv_is_partitioned_and_preserves_row_order(spark, tmp_path):
    header = ["city", "zip_code_prefix", "lat", "lng", "state"]
    lines = [",".join(f"geolocation_{name}" for name in header)]
    for n in range(1000):
        lines.append(
            f'"town, {999 - n}",{n // 250},NA,1.5,{"null" if n < 999 else "QB"}'
        )
    (tmp_path / "geolocation.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        raw_df = read_large_csv(
            spark, str(tmp_path / "geolocation.csv"), RAW["geolocation"]
        )
        assert raw_df.selectExpr("spark_partition_id()").distinct().count() > 10
        assert sorted_rows(clean_geolocation(raw_df)) == [
            ("00000", None, 1.5, "town, 999", None),
            ("00001", None, 1.5, "town, 749", None),
            ("00002", None, 1.5, "town, 499", None),
            ("00003", None, 1.5, "town, 249", "QB"),
        ]


@pytest.mark.parametrize(
    "other_file",
    [
        "seller_city,seller_id\ntown,s\n",
        'seller_id,seller_city\ns,"two\nlines"\n',
        'seller_id,seller_city\ns,"two\nlines, more"\n',
    ],
)
def test_large_csv_rejects_mismatched_headers_and_multiline_records(
    spark, tmp_path, other_file
):
    (tmp_path / "a.csv").write_text(
        "\ufeffseller_id,seller_city\r\n" + "s,town\r\n" * 20
    )
    assert read_large_csv(spark, str(tmp_path), RAW["sellers"]).first()[:2] == (
        "s",
        "town",
    )
    (tmp_path / "b.csv").write_text(other_file)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_large_csv(spark, str(tmp_path), RAW["sellers"]).collect()


@hypothesis_settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(["a,", "é", "\n", "\r\n", '5" x,', ',"a\n""b,\r",', ',"",'])
    ),
    st.integers(1, 12),
)
def test_blocks_end_on_record_boundaries(fragments, block_bytes):
    text = "".join(fragments)
    file_batch = pa.record_batch(
        {"path": ["a"], "content": [text.encode()], "uri": [None]}
    )
    csv_blocks = pa.Table.from_batches(
        unpack.file_blocks([file_batch], block_bytes)
    ).to_pylist()

    def parse_records(text):
        return list(
            filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))
        )

    actual = [
        record
        for block in csv_blocks
        for record in parse_records(block["block"].decode())
    ]
    assert [csv_blocks[0]["header"], *actual] == (parse_records(text) or [[]])


def test_large_zip_member_is_streamed_by_path_and_parsed_in_parallel(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 500)
    monkeypatch.setattr(blocks, "WHOLE_FILE_BYTES", 100)
    text = "seller_id,seller_city\n" + "".join(
        f'{n},"two\nlines"\n' for n in range(2000)
    )
    (tmp_path / "one 100%.zip").write_bytes(zipped({"sellers.csv": text}))
    archives_df = archives.read_zip_files(spark, str(tmp_path))
    assert archives_df.first().content is None
    unpacked = archives.unpack_archives(archives_df)
    assert len(unpacked.records.inputFiles()) == 8
    sellers_df = (
        unpacked.table("sellers")
        .orderBy("source_row")
        .select("seller_id", "seller_city")
    )
    assert sellers_df.collect() == [(str(n), "two\nlines") for n in range(2000)]


@pytest.mark.parametrize("block_bytes", [2**20, 5])
def test_member_audit_is_independent_of_block_size(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    members = {
        "readme.txt": b"\xff not text",
        "sellers.csv": '\ufeff"seller_id",z,seller_city,Z\n"two\nlines",1,a,1\n\ns,2,b,2\n',
        "orders.CSV": "order_id\no\n",
        "log.csv": "step\n1\n",
        "category_name_translation.csv": "product_category_name_english,product_category_name",
    }
    audit_df = archives.member_audit(
        archive_table(spark, members, {"sellers.csv": ""}, {})
    )
    all_seller_columns = "seller_city,seller_id,seller_state,seller_zip_code_prefix"
    assert sorted_rows(audit_df) == [
        (0, 1, "readme.txt", False, None, None, None, None),
        (
            0,
            2,
            "sellers.csv",
            True,
            2,
            "seller_state,seller_zip_code_prefix",
            "Z,z",
            False,
        ),
        (0, 3, "orders.CSV", False, None, None, None, None),
        (0, 4, "log.csv", True, 1, None, None, None),
        (0, 5, "category_name_translation.csv", True, 0, "", "", True),
        (1, 1, "sellers.csv", True, 0, all_seller_columns, "", False),
    ]


def test_row_order_is_preserved_across_blocks_and_archives(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    header = "geolocation_zip_code_prefix,geolocation_city,geolocation_state\n"
    first_csv = header + "1\n" * 9_998 + "1,z\n" + "1,a,z\n" * 5
    contents = ({"geolocation.csv": text} for text in (first_csv, header + "1,a,a\n"))
    raw_df = archives.unpack_archives(archive_table(spark, *contents)).table(
        "geolocation"
    )
    assert raw_df.count() == 10_005
    assert sorted_rows(clean_geolocation(raw_df)) == [("00001", None, None, "z", "z")]


def test_parses_alternative_numeric_formats(spark):
    members = {
        "order_payment.csv": "payment_sequential,payment_value\n+4,1e3\n007,.5\n"
    }
    raw_df = archives.unpack_archives(archive_table(spark, members)).table(
        "order_payment"
    )
    assert sorted_rows(raw_df.select("payment_sequential", "payment_value")) == [
        (4, 1000.0),
        (7, 0.5),
    ]


def test_infers_types_across_members_with_same_name(spark):
    first_archive = {
        "t.csv": f"whole,gappy,huge,mixed,void,spaced\n007,1,{2**63},1,NA, 1\n",
        "bare.csv": "header_only",
        "t.csv.bak": "whole\ntext\n",
    }
    second_archive = {
        "t.csv": f"mixed,gappy,whole,real\nx,,{-(2**63)},-.5E+3\n2,3,+4,1.\n"
    }
    assert sorted_rows(
        archives.infer_column_types(archive_table(spark, first_archive, second_archive))
    ) == [
        ("bare.csv", "header_only", "string", 0, 0),
        ("t.csv", "gappy", "double", 2, 1),
        ("t.csv", "huge", "double", 1, 0),
        ("t.csv", "mixed", "string", 3, 0),
        ("t.csv", "real", "double", 2, 0),
        ("t.csv", "spaced", "string", 1, 0),
        ("t.csv", "void", "double", 0, 1),
        ("t.csv", "whole", "bigint", 3, 0),
    ]


def test_unreadable_archive_error_includes_archive_id(spark):
    # Synthetic archive, deliberately corrupted.
    corrupt_df = source_df(spark, "export_archives", [(7, "7.zip", b"not a zip")])
    with pytest.raises(PySparkException, match="Archive 7 is unreadable"):
        archives.member_audit(corrupt_df).collect()


def test_zip_files_are_numbered_in_path_order(spark, tmp_path):
    for name in ("b.zip", "a.zip", "notes.txt"):
        (tmp_path / name).write_bytes(zipped({name: ""}))
    actual_df = archives.read_zip_files(spark, str(tmp_path)).drop("content", "uri")
    assert sorted_rows(actual_df) == [(1, "a.zip"), (2, "b.zip")]
