"""Test that job results are unchanged by repeated shuffle output loss, as on executor failure."""

from __future__ import annotations

from threading import Event, Thread

import pytest

from cartledger.llm import queries
from tests.support import sorted_rows, sample_folder
from tests.test_recovery import lose_all_shuffle_output


@pytest.mark.parametrize(
    "job", [queries.near_duplicate_groups, queries.stored_token_ids]
)
def test_job_recovers_from_shuffle_output_loss(spark, many_partitions, job):
    source_dir = sample_folder("sf0.001")
    stop_event = Event()
    expected = sorted_rows(job(spark, source_dir))

    def inject_shuffle_loss():
        while not stop_event.wait(2):
            lose_all_shuffle_output(spark)

    fault_injector = Thread(target=inject_shuffle_loss)
    fault_injector.start()
    try:
        assert sorted_rows(job(spark, source_dir)) == expected
    finally:
        stop_event.set()
        fault_injector.join()
