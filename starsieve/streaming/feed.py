"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starsieve.sources.files import Location
from starsieve.sources.inputs import create_file_stream_reader
from starsieve.sources.scratch import scratch_scope


class Feed(ABC):
    """A streaming job that updates the tables under one folder from a Parquet file source.

    Spark replays an unfinished micro-batch with the same rows and batch ID after a restart. Each
    job reads stored state from earlier batches only and writes its output under that ID, so every
    row takes effect exactly once.
    """

    source_schema: str

    def __init__(self, folder: Location):
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream. If this aggregates, each micro-batch holds the updated groups."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main output table."""

    def start(
        self, source_dir: str, files_per_batch: int = 1000, **trigger
    ) -> StreamingQuery:
        """Start streaming from ``source_dir``. ``trigger`` goes to ``DataStreamWriter.trigger``."""
        reader = create_file_stream_reader(self.folder.spark).option(
            "maxFilesPerTrigger", files_per_batch
        )
        prepared_df = self.prepare(
            reader.schema(self.source_schema).parquet(source_dir)
        )
        writer = prepared_df.writeStream.outputMode("update").foreachBatch(
            scratch_scope()(self.apply)
        )
        writer = writer.option("checkpointLocation", (self.folder / "progress").uri)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, source_dir: str, files_per_batch: int = 1000) -> DataFrame:
        """Process all currently available files, then stop and return the result."""
        self.start(source_dir, files_per_batch, availableNow=True).awaitTermination()
        return self.result()
