from __future__ import annotations

import pytest
from cartledger.cli import main
from cartledger.schemas import RAW
from tests import samples
from tests.support import sorted_rows, source_table, zipped


def exported_files() -> dict[str, str]:
    tables = samples.worked_example()
    return {
        f"{name}.csv": samples.to_csv(
            source_table(f"raw_{name}", tables[f"raw_{name}"]).to_pylist(), schema.names
        )
        for name, schema in RAW.items()
    }


def test_calendar_option_sets_reporting_years(spark, worked_source, tmp_path):
    options = ["--calendar", "2021-2024", "--output", str(tmp_path / "result")]
    main(["run", "kpi_transaction_value_qoq", worked_source, *options])
    assert sorted_rows(spark.read.parquet(options[-1]).select("year_quarter")) == [
        ("2021-Q1",)
    ]


def test_loads_arbitrary_zip_with_inferred_schema(spark, tmp_path):
    (tmp_path / "any.zip").write_bytes(zipped({"stock.csv": "item,units\nnail,007\n"}))
    options = [
        "--infer",
        "--target",
        str(tmp_path / "target"),
        "--namespace",
        "inferred",
    ]
    main(["load", "zip", str(tmp_path / "any.zip"), *options])
    assert sorted_rows(spark.table("inferred.raw_stock")) == [("nail", 7)]
