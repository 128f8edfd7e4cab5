"""Tests that compare sketch estimates and clustering results with exact values."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from cartledger.analytics.queries import customer_delivery_regions, robust_zip_centres
from cartledger.quality import queries, sketches
from tests.support import read_rows, sorted_rows, sample_folder, write_source


def known_values(source: str, *table_names: str) -> dict[str, list]:
    columns = defaultdict(list)
    for table_name in table_names:
        for row in read_rows(source, table_name):
            for name, value in row.items():
                if value is not None and not (
                    isinstance(value, float) and math.isnan(value)
                ):
                    columns[name].append(value)
    return columns


@pytest.fixture(params=["sample", "messy"])
def source(request, messy_source):
    return messy_source if request.param == "messy" else sample_folder("sf0.1")


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, source):
    columns = known_values(
        source, "raw_order_items", "raw_order_payment", "raw_geolocation"
    )
    for name, percent, count, value in sorted_rows(
        queries.approx_column_quantiles(spark, source)
    ):
        values = sorted(columns[name])
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = count / 1000 + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance


def test_finds_all_frequent_values_with_counts_within_tolerance(spark, source):
    columns = known_values(
        source, "raw_order_items", "raw_customers", "raw_geolocation"
    )
    actual = sorted_rows(queries.approx_frequent_values(spark, source))
    for name in (
        "seller_id",
        "product_id",
        "customer_unique_id",
        "geolocation_zip_code_prefix",
    ):
        exact = Counter(
            value.rjust(5, "0") if "zip" in name else value for value in columns[name]
        )
        total = exact.total()
        estimated = {
            value: count for column, value, count, _ in actual if column == name
        }
        assert {row[3] for row in actual if row[0] == name} == {total}
        assert {
            value for value, count in exact.items() if count >= total * 0.005
        } <= set(estimated)
        for value, count in estimated.items():
            assert exact[value] >= total * 0.004
            assert abs(count - exact[value]) <= total * 0.001


def test_frequent_values_stay_accurate_beyond_sketch_capacity(spark):
    value_sql = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 260 = 1 THEN 'out' ELSE string(id) END"
    values_df = spark.range(1_000_000).selectExpr(
        "'c' AS column_name", f"{value_sql} AS value"
    )
    [(_, value, count, _)] = sorted_rows(sketches.frequent_values(values_df, 0.005))
    assert value == "in"
    assert abs(count - 5000) <= 1000


def test_few_distinct_locations_get_one_region_each(spark, tmp_path):
    source = write_source(
        tmp_path,
        raw_customers=[
            ("a", "A", "1"),
            ("b", "B", "2"),
            ("c", "C", "3"),
            ("d", None, "4"),
        ],
        raw_geolocation=[
            (n, str(n), coord, coord)
            for n, coord in enumerate([1.0, 1.0, 5.0, 9.0], start=1)
        ],
    )
    regions = [row[4:] for row in sorted_rows(customer_delivery_regions(spark, source))]
    assert regions == [(1, 1.0, 1.0), (1, 1.0, 1.0), (2, 5.0, 5.0)]


def test_extreme_outliers_do_not_leave_regions_empty(spark, tmp_path):
    source = write_source(
        tmp_path,
        raw_customers=[(str(n), str(n), str(n)) for n in range(13)],
        raw_geolocation=[
            (n, str(n), 100.0**n if n < 5 else -float(n), 0.0) for n in range(13)
        ],
    )
    regions = {row[4] for row in sorted_rows(customer_delivery_regions(spark, source))}
    assert regions == set(range(1, 13))


def test_zip_centre_is_robust_to_sign_flipped_coordinates(spark, tmp_path):
    points = [
        (-23.0, -46.0),
        (-23.1, -46.0),
        (-23.0, -46.1),
        (-23.1, -46.1),
        (math.nan, 1.0),
    ]
    points += [(23.0, 46.0)] * 9
    rows = [
        (n, "0" * (n % 3) + "706", *point, f"town {n}")
        for n, point in enumerate(points)
    ]
    source = write_source(tmp_path, raw_geolocation=rows)
    [(prefix, count, lat, lng, _)] = sorted_rows(robust_zip_centres(spark, source))
    assert (prefix, count) == ("00706", 5)
    assert (lat, lng) == pytest.approx((-23.05, -46.05), abs=0.06)
