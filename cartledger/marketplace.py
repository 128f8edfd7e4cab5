"""Lazily built cleaned tables and star schema for one set of raw exports."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from cartledger.cleaning import tables
from cartledger.model import dimensions, facts
from cartledger.model.dimensions import CALENDAR, Calendar
from cartledger.sources.tables import read_table
from cartledger.sources.warehouse import Release, Warehouse


class Marketplace:
    """Lazy DataFrames over the raw tables that `raw` returns by name, such as `raw("orders")`.

    A report therefore reads and cleans only the tables and columns that it uses.
    """

    def __init__(
        self, read_raw: Callable[[str], DataFrame], release: Release | None = None
    ) -> None:
        self.raw = cache(read_raw)
        self._stored = release

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> Marketplace:
        """Read a marketplace from a raw source folder or a warehouse folder.

        Warehouse tables come from the latest published release, with all corrections merged since.
        """
        release = Warehouse(spark, source).current()
        if "orders" in release:
            return cls(
                lambda name: tables.to_raw_format(release.read(name), name), release
            )
        return cls(lambda name: read_table(spark, source, f"raw_{name}"))

    @cached_property
    def orders(self) -> DataFrame:
        return tables.clean_orders(self.raw("orders"))

    @cached_property
    def items(self) -> DataFrame:
        return tables.clean_order_items(self.raw("order_items"))

    @cached_property
    def payments(self) -> DataFrame:
        return tables.clean_order_payments(self.raw("order_payment"))

    @cached_property
    def reviews(self) -> DataFrame:
        """Typed reviews, with missing text left null to distinguish it from a real comment."""
        return tables.apply_schema(self.raw("order_reviews"), "order_reviews")

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension."""
        return dimensions.dim_customer(tables.clean_customers(self.raw("customers")))

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension."""
        translation = tables.clean_translation(self.raw("category_name_translation"))
        return dimensions.dim_product(self.raw("products"), translation)

    @cached_property
    def sellers(self) -> DataFrame:
        return tables.clean_sellers(self.raw("sellers"))

    @cached_property
    def geolocation(self) -> DataFrame:
        return tables.clean_geolocation(self.raw("geolocation"))

    @cached_property
    def fact(self) -> DataFrame:
        return facts.fact_order_items(self.items, self.orders, self.payments)

    @cached_property
    def counted_orders(self) -> DataFrame:
        """The orders that were neither cancelled nor unavailable."""
        return facts.counted(self.orders)

    def order_values(self, *group_cols: str) -> DataFrame:
        """Return the value of each counted order, broken down by the item columns `group_cols`."""
        return facts.order_values(
            self.items, self.counted_orders, self.payments, group_cols
        )

    @cached_property
    def sales(self) -> DataFrame:
        """The value of each counted order, joined with its customer."""
        return facts.with_customers(self.order_values(), self.customers)

    def dated_sales(self, calendar: Calendar = CALENDAR) -> DataFrame:
        """Return `sales` with calendar columns. Warehouse reads scan only the requested quarters."""
        orders = self._stored.read_by_quarter("orders") if self._stored else self.orders
        values = facts.order_values(self.items, facts.counted(orders), self.payments)
        return facts.with_calendar(
            facts.with_customers(values, self.customers), calendar
        )

    @cached_property
    def purchases(self) -> DataFrame:
        """Customers and their purchase times, for reports that do not need amounts."""
        return facts.purchases(self.orders, self.items, self.customers)
