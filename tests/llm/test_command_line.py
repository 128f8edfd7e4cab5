from __future__ import annotations

from cartledger.llm.__main__ import main
from tests.llm.corpus import documents


def test_runs_job_by_name_and_writes_output(spark, tmp_path):
    documents(spark, [(7, "é")]).write.parquet(str(tmp_path / "documents.parquet"))
    main(["document_shards", str(tmp_path), "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [(7, 2, 1, "", 2)]
