"""The shared ``foreachBatch`` runner for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to write each micro-batch and read the accumulated result.

    Spark checkpoints offsets and state in ``progress/`` under the output root. On restart it replays the
    uncommitted micro-batch with the same batch ID, so ``store_batch`` must be idempotent.
    """

    stream: DataFrame
    output_root: str
    store_batch: Callable[[DataFrame, int], object]
    read_result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the job with an optional trigger, such as ``processingTime="1 minute"``."""
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_root}/progress")
            .foreachBatch(self.store_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the accumulated result."""
        self.start(availableNow=True).awaitTermination()
        return self.read_result()
