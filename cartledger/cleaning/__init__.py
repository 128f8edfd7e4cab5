"""Conversion of the nine raw exports into typed tables, with data quality checks."""
