"""Streaming job that archives raw reports."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from scansift.operators.feed import event_date
from scansift.schemas import SCHEMAS
from scansift.streaming.reports import StreamJob, deduplicate_stream


class ReportArchive(StreamJob):
    """Archive full, deduplicated reports as Parquet, partitioned by the ``day`` of ``seen_at``.

    Reports without an event time go to the null partition. Spark's file sink logs the files of each
    committed batch, so readers never see output from a failed attempt.
    """

    def writer(self, reports: DataFrame) -> DataStreamWriter:
        stream = (
            deduplicate_stream(reports, ["report_id"])
            .withColumn("day", event_date())
            .writeStream
        )
        return (
            stream.format("parquet")
            .partitionBy("day")
            .option("path", f"{self.path}/reports")
        )

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(f"{SCHEMAS['profile_feed']}, day date")
        return reader.parquet(f"{self.path}/reports")
