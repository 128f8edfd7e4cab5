"""Tests for WARC I/O and fixity checks. All pages and file corruption are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import re

from cartledger.llm.fixity import audit_replicas, compare_trees, build_merkle_trees
from cartledger.llm.warc import read_records, read_replicas, write_archives
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import settings, table

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_SCHEMA = "replica string, archive string, position long, record binary"
DATE = "2024-05-01T00:00:00Z"


def record(number):
    body = generate_text(number, 900).encode()
    header = f"WARC/1.0\r\nWARC-Record-ID: <urn:test:{number}>\r\nContent-Length: {len(body)}"
    return b"\r\n\r\n".join([header.encode(), body, b""])


def parse_warc_strictly(data):
    """Yield each record's headers and block, using Content-Length to find record boundaries."""
    while data:
        raw_header, _, rest = data.partition(b"\r\n\r\n")
        assert raw_header.startswith(b"WARC/1.1\r\n")
        headers = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode()))
        size = int(headers["Content-Length"])
        assert rest[size : size + 4] == b"\r\n\r\n"
        yield headers, rest[:size]
        data = rest[size + 4 :]


def test_writes_valid_size_limited_warc_files(spark, tmp_path):
    rows = [(n, f"http://example.org/{n}", generate_text(n, 200)) for n in range(40)]
    rows += [
        rows[0],
        (None, None, None),
        (50, "a\r\nb", ""),
        (51, "long", generate_text(0, 100_000)),
    ]
    pages = with_conflicting_columns(table(spark, PAGE_SCHEMA, rows), "shard", "block")
    write_archives(pages, str(tmp_path / "files"), DATE, 20_000)
    files = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("files/*/*.gz")
    ]
    records = [parsed for data in files for parsed in parse_warc_strictly(data)]
    bodies = [block.partition(b"\r\n\r\n")[2].decode() for _, block in records]
    assert sorted(bodies) == sorted(html or "" for _, _, html in rows)
    for headers, block in records:
        assert (
            headers["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
    assert sum(len(data) > 20_000 for data in files) == 1


def test_records_reconstruct_file_across_input_splits(spark, tmp_path):
    files = {
        "a.warc": b"".join(map(record, range(30))),
        "b.warc": b"\xff junk" + record(1),
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(record(2)) + gzip.compress(record(3))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "30001"}):
        rows = sorted(read_records(spark, str(tmp_path)).collect())
    assert len(rows) == 34
    for name, data in (files | {"c.warc.gz": record(2) + record(3)}).items():
        assert b"".join(row.record for row in rows if row.archive == name) == data


def test_audit_locates_corruption_in_files_on_disk(spark, tmp_path):
    original = [record(number) for number in range(40)]
    offsets = [len(b"".join(original[:number])) for number in range(41)]
    corrupted = {
        "fine": original,
        "flipped": [
            *original[:25],
            original[25][:-9] + b"\xff" + original[25][-8:],
            *original[26:],
        ],
        "cut": [*original[:38], original[38][:500]],
        "gap": original[:37] + original[38:],
        "longer": [*original, record(99)],
    }
    for replica in "abc":
        (tmp_path / replica).mkdir()
        files = (
            corrupted
            if replica == "a"
            else dict.fromkeys([*corrupted, "lost"], original)
        )
        for name, records in files.items():
            (tmp_path / replica / name).write_bytes(b"".join(records))
    folders = {replica: str(tmp_path / replica) for replica in "abc"}
    report = audit_replicas(read_replicas(spark, folders), list(folders)).collect()
    failures = [row for row in report if row.finding != "intact"]
    assert {(row.replica, row.repair_from) for row in failures} <= {
        ("a", "b"),
        ("a", None),
    }
    assert sorted(
        (row.archive, offsets.index(row.offset), row.finding) for row in failures
    ) == [
        ("cut", 38, "altered"),
        ("cut", 39, "missing"),
        ("flipped", 25, "altered"),
        ("gap", 37, "missing"),
        ("gap", 38, "moved"),
        ("gap", 39, "moved"),
        ("longer", 40, "unexpected"),
        *(("lost", number, "missing") for number in range(40)),
    ]
    assert [row.record_id for row in failures if row.archive == "flipped"] == [
        "<urn:test:25>"
    ]
    intact_roots = [row.root for row in report if row.finding == "intact"]
    assert len(intact_roots) == 13 and len(set(intact_roots)) == 1


def test_comparison_skips_leaves_of_matching_subtrees(spark):
    rows = [(replica, "f", n, record(n)) for replica in "ab" for n in range(30)]
    rows[-1] = ("b", "f", 29, record(29).upper())
    trees = build_merkle_trees(table(spark, RECORD_SCHEMA, rows))
    pruned = trees.filter("NOT (replica = 'b' AND level = 0 AND node < 65536)")
    findings = compare_trees(pruned, ["a", "b"]).select("replica", "finding").collect()
    assert sorted(findings) == [("a", "disputed"), ("b", "disputed")]


def test_audit_handles_edge_case_rows(spark):
    edge_cases = [
        (None, b"x"),
        (1, None),
        (2, b""),
        (3, b"tie"),
        (3, b"tie"),
        (3, b"y" * 3_000_000),
    ]
    rows = [("b", None, *row) for row in edge_cases] + [
        (None, None, *row) for row in reversed(edge_cases)
    ]
    report = audit_replicas(
        with_conflicting_columns(table(spark, RECORD_SCHEMA, rows), "digest", "node"),
        ["", "b"],
    )
    findings = report.select("replica", "archive", "finding").collect()
    assert sorted(findings) == [("", "", "intact"), ("b", "", "intact")]


def test_empty_tables(spark, tmp_path):
    write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path / "none"), DATE)
    records = read_replicas(spark, {"a": str(tmp_path / "none")})
    assert audit_replicas(records, ["a"]).collect() == []
