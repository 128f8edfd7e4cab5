"""Data profiling and data quality reports, each returned as a DataFrame."""
