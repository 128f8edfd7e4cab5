"""Schemas for every table that the library reads or writes. All columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()
LINE_MONEY = DecimalType(10, 2)
PAYMENT_MONEY = DecimalType(12, 2)

# `customer_id` is generated per order; this column identifies a customer across orders.
PERSON_KEY = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
PURCHASE_QUARTER = "purchase_quarter"

ORDER_TIMES = (
    PURCHASED_AT,
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Numeric product columns as named in the export, and corrections for the two misspelled headers.
PRODUCT_NUMERIC_COLUMNS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
CORRECTED_HEADERS = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _override_fields(schema: StructType, **overrides: DataType) -> StructType:
    base_types = {
        CORRECTED_HEADERS.get(field.name, field.name): field.dataType
        for field in schema
    }
    return _build_schema(**(base_types | overrides))


# Raw schemas of the nine exports: numeric columns are typed, timestamps are still strings.
RAW = {
    "customers": _build_schema(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "geolocation": _build_schema(
        geolocation_zip_code_prefix=TEXT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "order_items": _build_schema(
        order_id=TEXT,
        order_item_id=LONG,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TEXT,
        price=DOUBLE,
        freight_value=DOUBLE,
    ),
    "order_payment": _build_schema(
        order_id=TEXT,
        payment_sequential=LONG,
        payment_type=TEXT,
        payment_installments=LONG,
        payment_value=DOUBLE,
    ),
    "order_reviews": _build_schema(
        review_id=TEXT,
        order_id=TEXT,
        review_score=LONG,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TEXT,
        review_answer_timestamp=TEXT,
    ),
    "orders": _build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        **dict.fromkeys(ORDER_TIMES, TEXT),
    ),
    "products": _build_schema(
        product_id=TEXT,
        product_category_name=TEXT,
        **dict.fromkeys(PRODUCT_NUMERIC_COLUMNS, DOUBLE),
    ),
    "category_name_translation": _build_schema(
        product_category_name=TEXT, product_category_name_english=TEXT
    ),
    "sellers": _build_schema(
        seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
    ),
}

# Readers add this column to raw geolocation rows; sorting by it restores the source file order.
FILE_ORDER = "source_row"

CLEAN = RAW | {
    "order_items": _override_fields(
        RAW["order_items"],
        order_item_id=INT,
        shipping_limit_date=TIME,
        price=LINE_MONEY,
        freight_value=LINE_MONEY,
    ),
    "order_payment": _override_fields(
        RAW["order_payment"],
        payment_sequential=INT,
        payment_installments=INT,
        payment_value=PAYMENT_MONEY,
    ),
    "order_reviews": _override_fields(
        RAW["order_reviews"],
        review_score=INT,
        review_creation_date=TIME,
        review_answer_timestamp=TIME,
    ),
    "orders": _override_fields(
        RAW["orders"],
        **dict.fromkeys(ORDER_TIMES, TIME),
        delivery_time_days=INT,
        target_delivery_time_days=INT,
        is_late=BooleanType(),
    ),
    "products": _override_fields(RAW["products"], product_category_name_english=TEXT),
}

# Schemas of all tables in a source directory, keyed by file name.
SOURCES = {f"raw_{name}": schema for name, schema in RAW.items()} | {
    "raw_geolocation": StructType([StructField(FILE_ORDER, LONG), *RAW["geolocation"]]),
    "order_updates": StructType(
        [*_build_schema(update_id=LONG, exported_at=TIME), *RAW["orders"]]
    ),
    "export_archives": _build_schema(
        archive_id=LONG, archive_name=TEXT, content=BinaryType()
    ),
    "review_files": _build_schema(file_id=LONG, file_name=TEXT, content=BinaryType()),
}
