"""Synthetic source tables for the tests."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta

from cartledger.schemas import RAW
from tests.support import source_table, zipped

Tables = dict[str, list]

# Synthetic, deliberately malformed timestamps.
MALFORMED_TIMES = [
    "",
    "31/10/2018 08:05",
    "2018-02-30 10:00:00",
    "2018-01-01",
    "2018-01-01T10:00:00",
]


def worked_example() -> Tables:
    """Build source tables for nine orders whose KPIs can be calculated by hand.

    They cover a rounding tie, the Q4 to Q1 boundary, an empty quarter, a cancelled first order,
    an order without line items and one outside the calendar's date range.
    """
    orders = [
        (
            "o1",
            "A",
            "delivered",
            "2017-10-05 12:00:00",
            [(100, 10), (50, 5)],
            {1: 100, 2: 65},
        ),
        ("o2", "B", "delivered", "2017-12-31 23:59:59", [(30, 0.01)], {1: 30.01}),
        ("o3", "A", "delivered", "2018-01-10 12:00:00", [(80, 20)], {2: 100}),
        ("o4", "C", "canceled", "2018-02-01 12:00:00", [(999, 1)], {1: 1000}),
        ("o5", "A", "shipped", "2018-07-01 12:00:00", [(40, 10)], {1: 50}),
        ("o6", "C", "delivered", "2018-07-08 12:00:00", [(20, 5)], {1: 25}),
        ("o7", "C", "delivered", "2018-07-09 12:00:00", [(20, 5)], {1: 25}),
        ("o8", "D", "delivered", "2018-08-01 12:00:00", [], {1: 5}),
        ("o9", "E", "delivered", "2021-01-01 12:00:00", [(10, 0)], {1: 10}),
    ]
    tables: Tables = {f"raw_{name}": [] for name in RAW}
    for order_id, customer_unique_id, status, purchased_at, items, payments in orders:
        tables["raw_orders"].append((order_id, f"c-{order_id}", status, purchased_at))
        tables["raw_customers"].append(
            (f"c-{order_id}", customer_unique_id, "123", "town", "QB")
        )
        for sequence, (price, freight) in enumerate(items, start=1):
            tables["raw_order_items"].append(
                (order_id, sequence, "p", "s", None, price, freight)
            )
        for sequence, value in payments.items():
            tables["raw_order_payment"].append(
                (order_id, sequence, "voucher", 1, value)
            )
    return tables


def messy_tables(seed: int, num_orders: int = 300) -> Tables:
    """Generate small tables with frequent nulls, NaNs, ties, duplicates and orphaned foreign keys."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_id(prefix: str, cardinality: int) -> str:
        return f"{prefix}{rng.randrange(cardinality)}"

    def jitter_timestamp(timestamp: datetime, min_days: int, max_days: int) -> str:
        return str(
            timestamp + timedelta(hours=rng.randint(24 * min_days, 24 * max_days))
        )

    def random_timestamp() -> datetime:
        # Sample near both ends of the calendar, a quarter boundary and two DST transitions.
        days = [
            "2015-12-30",
            "2016-03-31",
            "2017-10-15",
            "2018-01-01",
            "2018-11-04",
            "2020-12-30",
        ]
        return datetime.fromisoformat(choice(days)) + timedelta(
            hours=12 * rng.randint(-6, 6)
        )

    def make_order(order_id: str) -> tuple:
        purchased_at = random_timestamp()
        status = choice(
            ["delivered"] * 6 + ["shipped", "canceled", "unavailable", "Canceled", ""]
        )
        lifecycle_times = [
            jitter_timestamp(purchased_at, *days)
            for days in ((0, 1), (0, 4), (-2, 15), (-1, 12))
        ]
        return (
            order_id,
            random_id("c", num_orders),
            status,
            str(purchased_at),
            *lifecycle_times,
        )

    def random_amount() -> float:
        return choice(
            [0.0, 0.125, 1.015, 2.675, -3.5, 10.0, math.nan, rng.uniform(1, 300)]
        )

    def random_address() -> tuple:
        zip_prefix = choice(["706", "00706", "12345678", "", random_id("1", 25)])
        city = choice(["são", "sa\u0303o", "SÃO", " "])
        return (zip_prefix, city, choice(["QB", "QB", "XV", "qb", "🙂"]))

    def make_geolocation() -> tuple:
        zip_prefix, city, state = random_address()
        lat = choice([-23.5, math.nan, rng.uniform(-30, 5)])
        return (zip_prefix, lat, choice([-46.5, rng.uniform(-60, -35)]), city, state)

    def random_customer_unique_id() -> str:
        return choice(["busy", random_id("u", 30), random_id("u", num_orders)])

    def make_review() -> tuple:
        texts = [choice([None, "", " ", 'a, "b"\r\nc\\', "Ótimo 👍"]) for _ in range(2)]
        timestamps = [str(random_timestamp()) for _ in range(2)]
        return (
            random_id("r", num_orders),
            random_id("o", num_orders),
            rng.randint(1, 5),
            *texts,
            *timestamps,
        )

    def make_order_item() -> tuple:
        product_id = choice(
            [
                "p0",
                "\uffff",
                "😀",
                random_id("p", 20),
                random_id("p", 150),
                random_id("p", 150),
            ]
        )
        ids = (
            choice(["o1"] + [random_id("o", num_orders + 20)] * 8),
            rng.randint(1, 200),
            product_id,
        )
        return (
            *ids,
            random_id("s", 12),
            jitter_timestamp(random_timestamp(), 0, 4),
            random_amount(),
            random_amount(),
        )

    def make_payment() -> tuple:
        payment_type = choice(["credit_card", "Credit_Card", "voucher"])
        return (
            random_id("o", num_orders + 20),
            choice([1, 1, 2]),
            payment_type,
            rng.randint(0, 9),
            random_amount(),
        )

    def make_product() -> tuple:
        category = choice(
            ["toys", "Toys", "tools", "pc_gamer", "Unknown", "", "bare", None]
        )
        return (
            random_id("p", 140),
            category,
            *(choice([1.0, 2.5, math.nan]) for _ in range(7)),
        )

    def add_nulls_and_duplicates(rows: list[tuple]) -> list[tuple]:
        rows_with_nulls = [
            tuple(None if rng.random() < 0.05 else cell for cell in row) for row in rows
        ]
        return rows_with_nulls + rng.sample(rows_with_nulls, len(rows) // 10)

    def make_update(sequence: int, row: tuple) -> tuple:
        malformed_time = choice(MALFORMED_TIMES)
        captured_at = datetime(2019, 1, 1, rng.randrange(4))
        return (
            sequence,
            captured_at,
            *row[:-1],
            malformed_time if rng.random() < 0.1 else row[-1],
        )

    versions = add_nulls_and_duplicates(
        [make_order(random_id("o", num_orders + 20)) for _ in range(num_orders // 2)]
    )
    updates = [make_update(sequence, row) for sequence, row in enumerate(versions)]
    geolocations = add_nulls_and_duplicates(
        [make_geolocation() for _ in range(num_orders * 2)]
    )
    return {
        "raw_orders": add_nulls_and_duplicates(
            [make_order(f"o{i % num_orders}") for i in range(num_orders + 20)]
        ),
        "raw_order_items": add_nulls_and_duplicates(
            [make_order_item() for _ in range(num_orders * 3)]
        ),
        "raw_order_payment": add_nulls_and_duplicates(
            [make_payment() for _ in range(num_orders)]
        ),
        "raw_order_reviews": add_nulls_and_duplicates(
            [make_review() for _ in range(num_orders)]
        ),
        "raw_customers": add_nulls_and_duplicates(
            [
                (f"c{i % num_orders}", random_customer_unique_id(), *random_address())
                for i in range(num_orders + 20)
            ]
        ),
        "raw_sellers": add_nulls_and_duplicates(
            [(random_id("s", 12), *random_address()) for _ in range(14)]
        ),
        "raw_products": add_nulls_and_duplicates([make_product() for _ in range(200)]),
        "raw_category_name_translation": [
            ("toys", "games"),
            ("tools", "games"),
            ("bare", None),
            ("unused", "a"),
            ("unused", "b"),
            (None, "nothing"),
        ],
        "raw_geolocation": [(9000 - 3 * i, *row) for i, row in enumerate(geolocations)],
        "order_updates": updates + rng.sample(updates, len(updates) // 10),
    }


def to_csv(rows: list[dict], columns: list[str], **dialect: object) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def round_trip_csv(tables: Tables) -> Tables:
    """Simulate a CSV round trip: empty strings become null, as CSV cannot distinguish the two."""
    return {
        name: [
            {column: None if cell == "" else cell for column, cell in row.items()}
            for row in source_table(name, rows).to_pylist()
        ]
        for name, rows in tables.items()
    }


def to_archives(tables: Tables, num_archives: int) -> list[tuple]:
    """Split the raw tables into contiguous chunks across ZIP archives with varying CSV formats."""
    members: list[dict[str, str]] = [
        {"readme.txt": "not a table"} for _ in range(num_archives)
    ]
    for name, schema in RAW.items():
        rows = source_table(f"raw_{name}", tables[f"raw_{name}"]).to_pylist()
        rows.sort(key=lambda row: row.get("source_row", 0))
        chunk_size = math.ceil(len(rows) / num_archives)
        for index, archive in enumerate(members):
            columns = random.Random(index).sample(
                [*schema.names, "note"], len(schema) + 1
            )
            archive[f"{name}.csv"] = "\ufeff" * (index % 2) + to_csv(
                rows[index * chunk_size : (index + 1) * chunk_size],
                columns,
                quoting=(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)[index % 2],
                lineterminator=("\r\n", "\n")[index % 2],
            )
    archives = [
        (10 * n, f"export_{n}.zip", zipped(archive))
        for n, archive in enumerate(members)
    ]
    return archives[::-1]
