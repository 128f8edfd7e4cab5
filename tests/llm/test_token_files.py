from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartledger.llm import queries
from cartledger.llm.patched_blocks import decode, encode
from cartledger.llm.token_files import read_token_files, write_token_files
from cartledger.llm.tokenising import Encoder
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import require_env_folder, read_rows, sorted_rows, sample_folder

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\xa0",
    " ",
    "a",
    "The",
    "s",
    "ll",
    "'",
    "é",
    "😀",
]
FRAGMENTS += ["7", ".", "<|", "<|endoftext|>", "\0", "\x1c"]


def tokenizer_file(name="byte_bpe_50k.json"):
    return require_env_folder("TOKENIZER_DIR") / name


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = tokenizer_file(request.param).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_stream(rows):
    """Return (document ID, start offset, token count, packed token IDs) per row, in input order."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    token_ids = [
        tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2]
        for row in rows
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(rows, starts, token_ids)
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(1000, 1010), max_size=30),
    st.integers(1, 40),
    st.sampled_from([0, 50, 90, 100]),
    st.data(),
)
def test_any_range_of_a_segment_round_trips(values, repeats, percentile, data):
    values = values * repeats
    segment = encode(np.array(values, np.uint32), percentile)
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    assert decode(segment).tolist() == values
    assert decode(segment, start, stop).tolist() == values[start:stop]


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(12_800) % 16
    values[::50] = 4_000_000_000
    assert (
        len(encode(values))
        < 0.75 * len(values)
        < len(encode(values, percentile=100)) / 5
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6)
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode([text.encode() for text in texts])
    actual = [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_files_round_trip_in_id_order_and_by_range(spark, tmp_path, many_partitions):
    rows = [
        (n * 37 % 101 - 20, generate_text(n, n)) for n in range(101)
    ] + edge_case_rows()
    folder = str(tmp_path / "tokens")
    write_token_files(
        with_conflicting_columns(documents(spark, rows), "part"),
        folder,
        tokenizer_file(),
        2,
    )
    rows.sort(
        key=lambda r: (r[0] is not None, r[0] or 0, zlib.crc32((r[1] or "").encode()))
    )
    expected = reference_token_stream(rows)
    assert read_token_files(spark, folder).orderBy("start").collect() == expected
    in_range = [row for row in expected if row[0] is not None and -20 <= row[0] <= 30]
    assert sorted(read_token_files(spark, folder, (-20, 30)).collect()) == in_range


def test_empty_table(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path / "tokens"), tokenizer_file(), 2
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_job_matches_reference_tokenizer(spark):
    folder = sample_folder("sf0.001")
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(folder, "documents")
    )
    expected = [(*row[:3], zlib.crc32(row[3])) for row in reference_token_stream(rows)]
    assert sorted_rows(queries.stored_token_ids(spark, folder)) == expected
