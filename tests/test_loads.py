"""Tests for jobs that overwrite stored tables: output, reruns and failures."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from cartledger.plans import queries
from cartledger.registry import discover_jobs
from cartledger.sources.warehouse import Warehouse
from tests import samples
from tests.support import (
    write_source,
    zipped,
)


@pytest.fixture(scope="module")
def zipped_source(tmp_path_factory):
    """Write a source folder with the same messy rows as both raw tables and ZIP archives."""
    tables = samples.round_trip_csv(samples.messy_tables(seed=2))
    archives = samples.to_archives(tables, 4)
    return write_source(
        tmp_path_factory.mktemp("zipped"), **tables, export_archives=archives
    )


def values_of_type(column: pa.ChunkedArray, value_type: type) -> list:
    return [value for value in column.to_pylist() if isinstance(value, value_type)]


def test_dropped_lines_reconcile_with_losses_per_stage(spark, messy_source, tmp_path):
    stages = queries.reconcile_reported_revenue(
        spark, messy_source, str(tmp_path)
    ).collect()
    dropped = Warehouse(spark, str(tmp_path)).read("dropped_lines").groupBy("stage")
    totals = {
        row[0]: row[1:] for row in dropped.agg(F.sum("worth"), count("*")).collect()
    }
    assert set(totals) == {"with_order", "counted", "in_calendar", "with_customer"}
    assert all(
        totals[row.stage][0] == row.revenue_lost
        for row in stages
        if row.stage in totals
    )
    assert totals["counted"][1] == stages[2].line_count - stages[3].line_count


def control_amount(value):
    if isinstance(value, date):
        return value.year * 10_000 + value.month * 100 + value.day
    return len(value) if isinstance(value, str) else value
