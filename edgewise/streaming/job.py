"""Base class for streaming jobs that commit each micro-batch exactly once to a versioned store."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from edgewise.sinks.versioned import TableSpec, VersionedStore


class StreamJob(ABC):
    """A streaming job that maintains tables in ``folder``.

    The checkpoint is stored in the same directory, so a restarted job resumes where the
    previous one stopped, without data loss or duplicates.
    """

    tables: ClassVar[dict[str, TableSpec]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, stream: DataFrame, folder: str):
        self.stream = stream
        self.store = VersionedStore(stream.sparkSession, folder, **self.tables)

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Commit one micro-batch to the store."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every``, such as "10 minutes". By default, process available input and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.folder.location}/checkpoint")
            .foreachBatch(self._apply_once)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.store.version():
            self.apply(batch, batch_id)
        else:
            # A batch is replayed if the job stopped just after committing it. It must still run to update Spark's state.
            batch.write.format("noop").mode("append").save()
