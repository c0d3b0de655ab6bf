"""An exactly-once sink that upserts rows by key, at a cost proportional to the change size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from therapyflow.sources.versions import VERSION_COLUMN, VersionedTable


class UpsertTable:
    """A versioned merge-on-read table in which each version stores the rows for its changed keys.

    The current rows for a key come from the latest version containing it. Each key is expected to
    have few rows. Data is partitioned by `partition_by` if given, or else hashed by key into
    `buckets` buckets. The bucket count is fixed at the first write. The latest commit metadata
    lists the active versions of each partition, so lookups can prune partitions. A partition with
    more than `compact_after` active versions is compacted into a single version.
    """

    def __init__(
        self,
        table: VersionedTable,
        keys: list[str],
        buckets: int = 1,
        partition_by: list[str] | None = None,
        compact_after: int = 16,
    ) -> None:
        self.table = table
        self.keys = keys
        self.buckets = table.latest_note().get("buckets", buckets)
        self.partition_by = partition_by
        self.compact_after = compact_after

    def read(self, only_keys: DataFrame | None = None) -> DataFrame:
        """Return current rows, optionally filtered to `only_keys` (keys with nulls never match)."""
        active_versions = self._in_force()
        if only_keys is None or not active_versions:
            return self._newest(active_versions)
        partition_ids = {
            str(row[0]) for row in only_keys.select(self._part()).distinct().collect()
        }
        return self._newest(
            {
                partition: active_versions[partition]
                for partition in partition_ids & active_versions.keys()
            },
            only_keys,
        )

    def upsert(self, batch_id: int, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Write `build_df()` as batch `batch_id` unless already committed.

        Return the rows stored for the latest committed batch.
        """
        metadata = self.table.latest_note()
        if batch_id > metadata.get("increment", -1):
            version = self.table.last_version() + 1
            active_versions = self._in_force()
            self.table.write(version, build_df(), self._part())
            for partition in self.table.parts(version):
                active_versions.setdefault(partition, []).append(version)
            metadata = {
                "increment": batch_id,
                "version": version,
                "buckets": self.buckets,
            }
            self.table.commit(version, metadata | {"in_force": active_versions})
        self.compact(self.compact_after)
        return self.table.read([metadata["version"]]).drop(VERSION_COLUMN)

    def writer(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame, int], DataFrame] | None = None,
    ) -> DataStreamWriter:
        """Return a writer that upserts each micro-batch of `stream`.

        If given, `transform(batch_df, batch_id)` is applied before the upsert. The checkpoint is
        stored inside the table directory, so the two stay in sync.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                # count() evaluates the batch even if it was written before a restart, so the stream
                # commits its state. It also gives the query planner size statistics for the batch.
                if batch_df.count():
                    self.upsert(
                        batch_id,
                        lambda: (
                            transform(batch_df, batch_id) if transform else batch_df
                        ),
                    )
            finally:
                batch_df.unpersist()

        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", str(self.table.location / "_checkpoint"))
            .foreachBatch(process_batch)
        )

    def compact(self, max_versions: int = 1) -> None:
        """Compact partitions that have more than `max_versions` active versions."""
        active_versions = self._in_force()
        to_compact = {
            partition: versions
            for partition, versions in active_versions.items()
            if len(versions) > max_versions
        }
        if to_compact:
            version = self.table.last_version() + 1
            self.table.write(version, self._newest(to_compact), self._part())
            active_versions |= {partition: [version] for partition in to_compact}
            self.table.commit(
                version, self.table.latest_note() | {"in_force": active_versions}
            )

    def superseded_versions(self) -> list[int]:
        """Return the versions no longer needed for reads or stream recovery."""
        required_versions = {self.table.latest_note().get("version")}.union(
            *self._in_force().values()
        )
        return [
            version
            for version in self.table.versions()[:-1]
            if version not in required_versions
        ]

    def _in_force(self) -> dict[str, list[int]]:
        return self.table.latest_note().get("in_force", {})

    def _part(self) -> Column:
        if self.partition_by:
            return F.xxhash64(*self.partition_by)
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))

    def _newest(
        self,
        partition_versions: dict[str, list[int]],
        only_keys: DataFrame | None = None,
    ) -> DataFrame:
        df = self.table.read_parts(partition_versions)
        if only_keys is not None:
            df = df.join(only_keys, self.keys, "left_semi")
        if any(len(versions) > 1 for versions in partition_versions.values()):
            latest_version = F.max(VERSION_COLUMN).over(Window.partitionBy(*self.keys))
            df = df.withColumn("newest", latest_version).filter(
                f"{VERSION_COLUMN} = newest"
            )
        return df.select(*self.table.schema.names)
