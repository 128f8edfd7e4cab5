"""An exactly-once `foreachBatch` sink.

Data can arrive arbitrarily late and must never be dropped, so no stream uses a watermark.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartledger.session import job_settings
from cartledger.sources.warehouse import Release, Warehouse


@dataclass(frozen=True)
class Sink:
    """The destination for a stream's tables and checkpoint, and its trigger interval.

    With an `interval` such as `5 minutes`, the stream keeps running. Without one, it processes all
    available data and stops, and the next run resumes from the checkpoint.
    """

    warehouse: Warehouse
    interval: str | None = None

    def start(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[Release, DataFrame], None],
    ) -> StreamingQuery:
        """Call `process_batch` on each micro-batch and commit its writes with the batch ID."""
        checkpoint = f"_checkpoints/{name}"
        expected_id = self.warehouse.current().streams.get(name)
        if expected_id and expected_id != self._stream_id(checkpoint):
            raise RuntimeError(
                f"The checkpoint that filled the tables of {name} is lost. A new one would number"
                " its batches afresh, so restore it or start again in a new target."
            )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= self.warehouse.current().batches.get(name, -1):
                # Replayed batch: it was committed, but the query stopped before checkpointing it.
                return
            with self.warehouse.release() as release:
                process_batch(release, batch)
                release.batches[name] = batch_id
                release.streams[name] = self._stream_id(checkpoint)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.option(
                "checkpointLocation", self.warehouse.root / checkpoint
            )
            .trigger(**trigger)
            .foreachBatch(commit_batch)
        )
        # A streaming query keeps a copy of the session config that it starts with.
        with job_settings(stream.sparkSession):
            return writer.start()

    def _stream_id(self, checkpoint: str) -> str | None:
        root = self.warehouse.root
        metadata_path = f"{checkpoint}/metadata"
        return (
            json.loads(root.read_text(metadata_path))["id"]
            if metadata_path in root
            else None
        )
