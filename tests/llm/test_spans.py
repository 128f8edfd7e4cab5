from __future__ import annotations

import random
import re
from itertools import accumulate

from pyspark.sql.functions import col, greatest, length, lit

from cartledger.llm.spans import (
    total_span_length,
    find_matches,
    merge_spans,
    prefix_scan,
    replace_byte_ranges,
)
from tests.support import table


def test_prefix_scan_carries_across_block_boundaries(spark):
    rows = [
        (random.Random(n).choices(range(50), k=n),)
        for n in (0, 1, 127, 128, 129, 256, 700)
    ]
    values_col = col("values")
    result_df = table(spark, "values array<int>", rows).select(
        values_col, prefix_scan(values_col), prefix_scan(values_col, greatest)
    )
    for values, sums, maxima in result_df.collect():
        assert (sums, maxima) == (
            list(accumulate(values)),
            list(accumulate(values, max)),
        )


def test_matches_include_code_point_and_byte_offsets(spark):
    texts = [("",), ("12",), ("é 1 😀 234 x",), ("none",)]
    result_df = table(spark, "text string", texts).select(
        "text", find_matches(col("text"), "[0-9]+")
    )
    for text, spans in result_df.collect():
        assert [(s.start, s.end) for s in spans] == [
            m.span() for m in re.finditer("[0-9]+", text)
        ]
        assert all(
            text.encode()[s.byte_start : s.byte_end] == s.value.encode() for s in spans
        )


def test_merges_adjacent_and_nested_spans(spark):
    spans = [(9, 12), (0, 5), (1, 2), (5, 6), (8, 10), (20, 21)]
    merged_spans = merge_spans(col("spans"))
    input_df = table(
        spark, "spans array<struct<start: int, end: int>>", [(spans,), ([],)]
    )
    actual = input_df.select(merged_spans, total_span_length(merged_spans)).collect()
    assert actual == [([(0, 6), (8, 12), (20, 21)], 11), ([], 0)]


def test_replace_byte_ranges_skips_nested_range(spark):
    text = replace_byte_ranges(
        lit("aébcdefg"), lit([1, 3, 4]), lit([5, 4, 7]), lit(["X", "Y", "Z"])
    )
    assert spark.range(1).select(text).first()[0] == "aXZfg"


def test_offsets_account_for_filtered_out_matches(spark):
    texts = ["", "7", "77", "7é77😀7 7 777", "é1 " * 5000 + "22"]
    long_numbers = find_matches(col("text"), "[0-9]+", lambda value: length(value) > 1)
    result_df = table(spark, "text string", zip(texts)).select(
        "text", long_numbers.alias("found")
    )
    for text, spans in result_df.collect():
        expected = [
            (*match.span(), match[0]) for match in re.finditer("[0-9]{2,}", text)
        ]
        assert [(span.start, span.end, span.value) for span in spans] == expected
        for span in spans:
            assert text.encode()[span.byte_start : span.byte_end] == span.value.encode()
