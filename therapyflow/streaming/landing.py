"""Streaming ingestion of files from the landing zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from therapyflow.operators.claims import union_feeds
from therapyflow.sources import schemas

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Landing:
    """A folder with one subfolder of Parquet files per input, such as `pharmacy_claims`.

    With a trigger `interval` such as '5 minutes', a job keeps polling for new files; without one,
    it processes the available files and stops. `state_partitions` sets the partition count for a
    job's state and its patient-level table, and defaults to the session's shuffle partitions. It is
    fixed at the job's first start, and each micro-batch writes a file per partition it touches.
    """

    spark: SparkSession
    folder: str
    files_per_increment: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    @property
    def partitions(self) -> int:
        return self.state_partitions or int(
            self.spark.conf.get(SHUFFLE_PARTITIONS_CONF)
        )

    def stream(self, name: str) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.INPUTS[name])
        if self.files_per_increment:
            reader = reader.option("maxFilesPerTrigger", self.files_per_increment)
        return reader.parquet(f"{self.folder}/{name}")

    def feeds(self) -> DataFrame:
        """Union the medical and pharmacy claim feeds into one stream."""
        return union_feeds(
            self.stream("medical_claims"), self.stream("pharmacy_claims")
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with the configured trigger and state partitions.

        The query copies the session config at startup, so the original setting is then restored.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger)
        original_partitions = self.spark.conf.get(SHUFFLE_PARTITIONS_CONF)
        if self.state_partitions in (None, int(original_partitions)):
            return writer.start()
        self.spark.conf.set(SHUFFLE_PARTITIONS_CONF, str(self.state_partitions))
        try:
            return writer.start()
        finally:
            self.spark.conf.set(SHUFFLE_PARTITIONS_CONF, original_partitions)
