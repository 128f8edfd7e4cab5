"""Readers for exports (Parquet, CSV, zip) and writers for tables (Parquet, JDBC)."""
