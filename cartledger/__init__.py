"""Marketplace analytics on Spark: from raw order exports to KPIs and dashboard tables."""

__version__ = "0.1.0"
