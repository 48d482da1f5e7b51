"""Report stream source, deduplication and base classes for exactly-once streaming jobs.

Reports can arrive arbitrarily late, so there is no watermark: it would drop late reports and evict
IDs that may be redelivered. Instead, all seen IDs are retained on disk in the RocksDB state
store.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scansift.schemas import SCHEMAS
from scansift.session import default_settings, is_local
from scansift.sources.files import HadoopFileSystem
from scansift.sources.stored_table import StoredTable

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost an extra lookup per insert.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Unload state stores in catch-up runs; leaving them open can crash the JVM on shutdown.
CATCH_UP_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}

_start_lock = threading.Lock()


def read_report_stream(
    spark: SparkSession, path: str, batch_bytes: int = 16 * 2**30
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the feed schema.

    Each micro-batch reads up to ``batch_bytes``, but always at least one file.
    """
    if HadoopFileSystem(spark).is_file(path):
        # The file source only accepts directories and globs, so use a glob matching just this file.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    reader = spark.readStream.schema(SCHEMAS["profile_feed"])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row seen for each key. Rows with the same key must be identical.

    Unlike in batch queries, Spark does no map-side deduplication before shuffling a stream. Doing it
    here prevents a hot key from overloading a single state store.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key_columns)
    )


def deduplicate_reports(reports: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``report_id`` and the given columns, and deduplicate by ID regardless of lateness."""
    return deduplicate_stream(reports.select("report_id", *columns), ["report_id"])


class StreamJob(ABC):
    """Base class for report stream jobs. The checkpoint and output share one root directory.

    Restarting a job with the same directory resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    @abstractmethod
    def writer(self, reports: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, reports: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query with ``every`` as its trigger interval."""
        return self._launch(
            self.writer(reports).trigger(processingTime=every), STATE_SETTINGS
        )

    def catch_up(self, reports: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        writer = self.writer(reports).trigger(availableNow=True)
        self._launch(writer, STATE_SETTINGS | CATCH_UP_SETTINGS).awaitTermination()
        return self.result()

    def _launch(
        self, writer: DataStreamWriter, settings: dict[str, str]
    ) -> StreamingQuery:
        if is_local(self.spark):
            # Streams do not coalesce partitions, so each of the default 200 would open a state store.
            cores = self.spark.sparkContext.defaultParallelism
            settings = settings | {"spark.sql.shuffle.partitions": str(cores)}
        # A query copies the session configuration when it starts.
        with _start_lock, default_settings(self.spark, settings):
            return writer.option(
                "checkpointLocation", f"{self.path}/checkpoint"
            ).start()


class TableJob(StreamJob):
    """Base class for jobs that apply each micro-batch of changes to a stored table.

    Spark replays the last batch if it stopped before checkpointing it. The table commits each batch
    ID atomically with its rows, so replays are detected and nothing is double-counted.
    """

    output_mode = "append"
    table: StoredTable

    @abstractmethod
    def changes(self, reports: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the table, recording ``batch_id=batch_id`` in the commit's progress metadata."""

    def writer(self, reports: DataFrame) -> DataStreamWriter:
        stream = self.changes(reports).writeStream
        return stream.outputMode(self.output_mode).foreachBatch(self.process)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch unless it has already been committed."""
        if batch_id > self.table.progress.get("batch_id", -1):
            self.apply(batch, batch_id)
        else:
            # The state store only advances if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
