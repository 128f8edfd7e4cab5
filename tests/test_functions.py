from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, expr, lit, struct

from cartledger.functions import dates, figures, places
from cartledger.functions.conversions import strict_cast, is_malformed_timestamp
from cartledger.schemas import DOUBLE, INT, LINE_MONEY, TIME
from tests import support


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in support.table(spark, schema, rows).select(expression).collect()
    ]


def test_money_cast_scales_before_rounding_half_to_even(spark):
    amounts = [0.125, 2.675, 1.005, 1.015, -0.135, 0.0, 99_999_999.99, math.nan, None]
    rounded = evaluate(
        spark, strict_cast("v", LINE_MONEY).cast("string"), "v double", amounts
    )
    assert rounded == [
        "0.12",
        "2.68",
        "1.00",
        "1.01",
        "-0.14",
        "0.00",
        "99999999.99",
        None,
        None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("schema", "value", "target"),
    [
        ("v double", 1e8, LINE_MONEY),
        ("v double", math.inf, LINE_MONEY),
        ("v bigint", 2**31, INT),
        ("v string", "4.5", INT),
        ("v string", "cheap", DOUBLE),
        ("v string", "2018-01-01", TIME),
    ],
)
def test_strict_cast_raises_on_invalid_value(spark, ansi, schema, value, target):
    with support.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="v is not a valid"):
            evaluate(spark, strict_cast("v", target), schema, [value])


def test_accepts_only_valid_timestamps_in_exact_format(spark):
    # Synthetic timestamps, deliberately malformed.
    malformed = [
        "",
        "2018-02-30 10:00:00",
        "2018-01-01 24:00:00",
        "2018-01-01 23:59:60",
        "2018-1-1 1:00:00",
        "2018-1-1 1:00:00.00",
        "2018-01-01T10:00:00",
        "2018-01-01 10:00:0Z",
        "2018-01-01 10:00:0 ",
        "2018-01-01 10:00:00.5",
        " 2018-01-01 10:00:00",
        "2018-01-01 10:00:00\n",
        "+018-01-01 10:00:00",
        "٢٠١٨-01-01 10:00:00",
    ]
    valid = ["2016-02-29 23:59:59", "2018-11-04 00:30:00", None]
    flags = evaluate(spark, is_malformed_timestamp("v"), "v string", malformed + valid)
    assert flags == [True] * len(malformed) + [False] * len(valid)


def test_elapsed_days_round_down(spark):
    start = datetime(2018, 11, 3, 23)
    spans = [
        (start, start + timedelta(hours=hours)) for hours in (-25, -1, 0, 23, 24, 47)
    ]
    days = evaluate(
        spark, dates.elapsed_days("a", "b"), "a timestamp_ntz, b timestamp_ntz", spans
    )
    assert days == [-2, -1, 0, 0, 1, 1]


def test_calendar_has_iso_weeks_padded_names_and_sunday_as_day_zero(spark):
    columns = struct(*map(expr, dates.build_calendar_select_exprs("day")))
    sunday, monday = evaluate(
        spark, columns, "day date", [date(2016, 1, 3), date(2018, 12, 31)]
    )
    assert sunday[:6] == (20160103, date(2016, 1, 3), 2016, 1, 1, "January  ")
    assert sunday[6:] == (53, 0, "Sunday   ", True, "2016-Q1", "2016-01")
    assert (monday.year, monday.week_of_year, monday.is_weekend) == (2018, 1, False)


def test_zip_prefixes_are_zero_padded_and_never_truncated(spark):
    padded = evaluate(
        spark, places.padded_zip("v"), "v string", ["123", "12345678", "", None]
    )
    assert padded == ["00123", "12345678", "00000", None]


def test_great_circle_distance_edge_cases(spark):
    origin = struct(lit(10.0).alias("lat"), lit(20.0).alias("lng"))
    distance_km = places.great_circle_km(origin, struct("lat", "lng"))
    destinations = [(10.0, 20.0), (-10.0, -160.0), (11.0, 20.0), (None, 20.0)]
    *distances, null_distance = evaluate(
        spark, distance_km, "lat double, lng double", destinations
    )
    assert distances == pytest.approx([0, 6371 * math.pi, 6371 * math.pi / 180])
    assert null_distance is None


def round_to_cents(value: Fraction) -> Decimal:
    cents = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value > 0 else -cents) / 100


CENTS = st.integers(-(10**12), 10**12)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(CENTS, CENTS, st.integers(1, 10**4)), min_size=50, max_size=100)
)
@example([(201, 200, 2), (-201, 200, 2), (1, 0, 1), (10**12 - 1, 2 * 10**14, 7)])
def test_ratios_round_once_half_away_from_zero(spark, cases):
    a, b, n = col("a"), col("b"), col("n")
    ratios = array(
        figures.ratio(a, b), figures.percent(a, b), figures.multiply_divide(a, n - 3, n)
    )
    rows = [(Decimal(x) / 100, Decimal(y) / 100, count) for x, y, count in cases]
    assert evaluate(
        spark, ratios, "a decimal(20,2), b decimal(20,2), n bigint", rows
    ) == [
        [
            round_to_cents(Fraction(x, y)) if y else None,
            round_to_cents(Fraction(100 * x, y)) if y else None,
            round_to_cents(Fraction(x * (count - 3), 100 * count)),
        ]
        for x, y, count in cases
    ]
