"""Versioned tables with atomic commits."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from therapyflow.sources.files import COMMIT_MARKER, Location
from therapyflow.sources.observed import WriteObserver
from therapyflow.sources.schemas import conform_to_schema, empty_dataframe

VERSION_COLUMN = "version_key"
PARTITION_COLUMN = "part"
MEASURES = "measures"


class VersionedTable:
    """A Parquet table with one `version_key=N` partition per version.

    A version becomes visible and immutable once its commit marker, which is written last, exists.
    Partial output from an interrupted write is ignored, and the next attempt moves it aside. The
    marker stores the version's lineage, so that a restarted job can resume, along with the row
    count and the sum of the `total` column. Concurrent writers are not supported.
    """

    def __init__(
        self, location: Location, schema: StructType, total: str | None = None
    ) -> None:
        self.location = location
        self.schema = schema
        self.total = total

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        matches = (
            re.fullmatch(rf"{VERSION_COLUMN}=(\d+)", name)
            for name in self.location.names()
        )
        versions = sorted(int(match[1]) for match in matches if match)
        while versions and not (self.folder(versions[-1]) / COMMIT_MARKER).exists():
            versions.pop()
        return versions

    def last_version(self) -> int:
        return max(self.versions(), default=0)

    def note(self, version: int) -> dict:
        metadata = (self.folder(version) / COMMIT_MARKER).read_note()
        return {key: value for key, value in metadata.items() if key != MEASURES}

    def measures(self, version: int) -> dict:
        return (self.folder(version) / COMMIT_MARKER).read_note()[MEASURES]

    def latest_note(self) -> dict:
        """Return the latest version's commit metadata, or an empty dict if there is no version."""
        versions = self.versions()
        return self.note(versions[-1]) if versions else {}

    def read(self, versions: list[int] | None = None) -> DataFrame:
        """Read the given versions (all by default), including the `version_key` column."""
        versions = self.versions() if versions is None else versions
        return self._read_folders([self.folder(version) for version in versions])

    def read_parts(self, versions_by_partition: dict[str, list[int]]) -> DataFrame:
        """Read the given versions of each partition without listing any other files."""
        pairs = (
            (part, version)
            for part, versions in versions_by_partition.items()
            for version in versions
        )
        folders = [
            self.folder(version) / f"{PARTITION_COLUMN}={part}"
            for part, version in pairs
        ]
        return self._read_folders(folders)

    def parts(self, version: int) -> list[str]:
        return [
            name.removeprefix(f"{PARTITION_COLUMN}=")
            for name in self.folder(version).names()
        ]

    def latest(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is no version."""
        return self.read(self.versions()[-1:]).drop(VERSION_COLUMN)

    def create(self) -> None:
        """Initialize a new table with an empty version 0, so any Parquet reader finds a schema."""
        if not self.versions():
            self.write(0, self.latest())
            self.commit(0, {}, {"row_count": 0, "total": None})

    def append(
        self,
        df: DataFrame,
        metadata: dict,
        skip_empty: bool = False,
        part: Column | None = None,
        checks: dict[str, Column] | None = None,
        beside: DataFrame | None = None,
    ) -> int | None:
        """Commit `df` as the next version and return its number, or None if it was skipped.

        Metrics and `checks` are evaluated during the write; if a check fails, nothing is committed.
        `beside` holds rows carried over from earlier versions, which are included in the metrics.
        """
        version = self.last_version() + 1
        observer = WriteObserver(self.total, checks)
        self.write(version, df, part, observer)
        metrics = observer.measures()
        if skip_empty and not metrics["row_count"]:
            return None
        if beside is not None:
            count, total = beside.selectExpr(
                "count(*)", f"sum({self.total or 'NULL'})"
            ).first()
            metrics["row_count"] += count
            if total is not None:
                metrics["total"] = total + (metrics["total"] or 0.0)
        self.commit(version, metadata, metrics)
        return version

    def write(
        self,
        version: int,
        df: DataFrame,
        part: Column | None = None,
        observer: WriteObserver | None = None,
    ) -> None:
        """Write an uncommitted version, partitioned by the `part` expression if given."""
        schema = self.schema
        partition_cols = []
        folder = self.folder(version)
        if part is not None:
            schema = StructType([*schema, StructField(PARTITION_COLUMN, StringType())])
            partition_cols = [PARTITION_COLUMN]
            df = df.withColumn(PARTITION_COLUMN, part).hint(
                "rebalance", PARTITION_COLUMN
            )
        writer = conform_to_schema(
            observer.attach(df) if observer else df, schema
        ).write.partitionBy(partition_cols)
        folder.set_aside()
        writer.parquet(str(folder))

    def commit(self, version: int, metadata: dict, metrics: dict | None = None) -> None:
        (self.folder(version) / COMMIT_MARKER).write_note(
            metadata | {MEASURES: metrics}
        )

    def folder(self, version: int) -> Location:
        return self.location / f"{VERSION_COLUMN}={version}"

    def _read_folders(self, folders: list[Location]) -> DataFrame:
        schema = StructType([*self.schema, StructField(VERSION_COLUMN, IntegerType())])
        spark = self.location.spark
        if not folders:
            return empty_dataframe(spark, schema)
        reader = spark.read.schema(schema).option("basePath", str(self.location))
        return reader.parquet(*map(str, folders)).drop(PARTITION_COLUMN)
