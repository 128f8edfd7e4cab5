"""Test that results can be recomputed after losing an executor's shuffle output and cache."""

from __future__ import annotations

import pytest

from cartledger.registry import discover_jobs
from tests.support import assert_same_table, run_plain_sql


def lose_all_shuffle_output(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("name", ["customer_address_history", "product_families"])
def test_job_recovers_from_executor_loss(spark, messy_source, many_partitions, name):
    result_df = discover_jobs()[name](spark, messy_source)
    result_df.toArrow()
    lose_all_shuffle_output(spark)
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_table(result_df, run_plain_sql(name, messy_source))
