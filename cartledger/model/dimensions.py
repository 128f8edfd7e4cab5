"""The calendar, customer and product dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, min_by, struct

from cartledger.cleaning.tables import (
    CATEGORY,
    ENGLISH_CATEGORY,
    UNKNOWN_CATEGORY,
    apply_schema,
)
from cartledger.functions.dates import build_calendar_select_exprs, year_of_quarter
from cartledger.functions.places import location_label
from cartledger.operators.joins import join_summary
from cartledger.schemas import CLEAN


@dataclass(frozen=True)
class Calendar:
    """The inclusive year range for date-based reports. Purchases outside it are excluded."""

    first_year: int = 2016
    last_year: int = 2020

    def __post_init__(self) -> None:
        if not 1 <= self.first_year <= self.last_year <= 9999:
            raise ValueError(
                f"No calendar runs from {self.first_year} to {self.last_year}"
            )

    def covers(self, day: Column | str) -> Column:
        """Check if a date or timestamp is in the calendar, using a range predicate for pushdown."""
        day = col(day) if isinstance(day, str) else day
        start = f"make_date({self.first_year}, 1, 1)"
        end = f"make_date({self.last_year + 1}, 1, 1)"
        return (day >= expr(start)) & (day < expr(end))

    def covers_quarter(self, index: Column) -> Column:
        """Check if a `quarter_index` is in the calendar."""
        return year_of_quarter(index).between(self.first_year, self.last_year)


CALENDAR = Calendar()


def dim_date_sql(calendar: Calendar = CALENDAR) -> str:
    """Return the SQL query for `dim_date`."""
    bounds = f"make_date({calendar.first_year}, 1, 1), make_date({calendar.last_year}, 12, 31)"
    return f"SELECT {', '.join(build_calendar_select_exprs('day'))} FROM explode(sequence({bounds})) AS d(day)"


def dim_date(spark: SparkSession, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return one row per calendar day, with its year, quarter, month, week and weekday."""
    return spark.sql(dim_date_sql(calendar))


def dim_customer(customers: DataFrame) -> DataFrame:
    """Add a location label to the cleaned customers. The grain is one row per order, not person."""
    label = location_label("customer_city", "customer_state")
    return customers.select(*CLEAN["customers"].names, label.alias("customer_location"))


def dim_product(raw_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Deduplicate products so that joins to sales never fan out, and add the English category.

    For duplicate ids, the entire row that sorts first is kept, comparing column by column with
    nulls last. This requires the raw rows, where null categories have not been filled yet.
    """
    columns = CLEAN["products"].names
    attributes = [
        name for name in columns if name not in ("product_id", ENGLISH_CATEGORY)
    ]
    nulls_last_keys = [key for name in attributes for key in (isnull(name), col(name))]
    # Category is the first sort key, so the first row has the minimum category. Aggregating it
    # separately lets Spark prune the other columns when a report needs only the category.
    numeric_attributes = struct(*(name for name in attributes if name != CATEGORY))
    first_row = min_by(numeric_attributes, struct(*nulls_last_keys))
    products = (
        apply_schema(raw_products, "products")
        .filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min(CATEGORY).alias(CATEGORY), first_row.alias("least"))
        .select("product_id", CATEGORY, "least.*")
        .fillna({CATEGORY: UNKNOWN_CATEGORY})
    )
    english_names = translation.groupBy(CATEGORY).agg(
        F.min(ENGLISH_CATEGORY).alias(ENGLISH_CATEGORY)
    )
    return join_summary(products, english_names, CATEGORY, "left").select(columns)


def with_category(df: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Add the product `category`, consistent with `dim_product`. Unmatched rows get `Unknown`."""
    categories = raw_products.groupBy("product_id").agg(
        F.min(CATEGORY).alias("category")
    )
    return join_summary(df, categories, "product_id", "left").fillna(
        {"category": UNKNOWN_CATEGORY}
    )
