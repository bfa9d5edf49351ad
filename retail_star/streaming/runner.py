"""Base class for streaming jobs: reading a file inbox, writing micro-batches, and replaying a table.

Late rows are never dropped and duplicates can arrive after any delay, so watermarks cannot be used to evict state.
The jobs therefore keep their state in stored tables rather than in the executors' state store. Each micro-batch
reads only the affected date or crawl partitions, however long the stream has been running.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from retail_star.operators.periods import split_by_day
from retail_star.session import run_concurrently
from retail_star.sources.tables import SCHEMAS, read_table

DEFAULT_BATCHES = 3

# The arrival timestamp column of each streamed table.
ARRIVAL_TIME_COLUMNS = {
    "landed_pages": "fetched_at",
    "tickets": "loaded_at",
    "ticket_lines": "loaded_at",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    ``job.writer(stream).start()`` runs it continuously on any source with the declared columns.
    ``job.catch_up()`` processes the new Parquet files in ``folder/inbox/<table>`` and returns.
    """

    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, given one stream per input."""
        (stream,) = streams
        return stream

    @abstractmethod
    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Spark retries failed batches, so this must be idempotent even after a partial run."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored output as of the last completed micro-batch."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        sink = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.merge)
        )
        return sink.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{type(self).__name__}"
        )

    def land(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to the inbox of the input table ``name``."""
        df.write.parquet(self._inbox(name), mode="append")

    def catch_up(self, max_files_per_batch: int = 10_000) -> None:
        reader = self.spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
        streams = [
            reader.schema(SCHEMAS[name]).parquet(self._inbox(name))
            for name in self.inputs
        ]
        self.writer(*streams).trigger(availableNow=True).start().awaitTermination()

    def replay(self, data_dir: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
        """Replay the stored input tables in arrival order, restarting the query for every batch."""
        tables = {name: read_table(self.spark, data_dir, name) for name in self.inputs}
        primary_input = self.inputs[0]
        for period in split_by_day(
            tables[primary_input], ARRIVAL_TIME_COLUMNS[primary_input], batches
        ):
            batch_inputs = {
                name: df.filter(period.holds(ARRIVAL_TIME_COLUMNS[name]))
                for name, df in tables.items()
            }
            run_concurrently(
                self.spark,
                *(partial(self.land, name, df) for name, df in batch_inputs.items()),
            )
            self.catch_up()
        return self.result()

    def _inbox(self, name: str) -> str:
        return f"{self.folder}/inbox/{name}"
