"""Queries for inspecting a source folder's CSV files and zip archives before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartledger.schemas import CLEAN
from cartledger.session import scratch_folder
from cartledger.sources import archives
from cartledger.sources.csv_files import read_csv_contents
from cartledger.sources.tables import read_table


def read_review_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """Read reviews from the standalone CSV files, cast to the schema but otherwise unchanged."""
    files_df = read_table(spark, source, "review_files")
    return read_csv_contents(
        files_df, scratch_folder(spark, "reviews"), CLEAN["order_reviews"]
    )


def archive_member_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the members of each archive and flag those missing a declared column."""
    return archives.member_audit(read_table(spark, source, "export_archives"))


def infer_archive_column_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer the type of every column in the archives from all of its values."""
    return archives.infer_column_types(read_table(spark, source, "export_archives"))
