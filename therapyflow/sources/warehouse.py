"""The output location of a study: versioned Parquet tables and CSV exports."""

import hashlib
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from therapyflow.concurrency import run_concurrently
from therapyflow.sources import catalog, schemas
from therapyflow.sources.files import Location
from therapyflow.sources.scratch import create_scratch_folder
from therapyflow.sources.versions import PARTITION_COLUMN, VersionedTable

# Tables whose latest version is a full snapshot.
REPLACED_TABLES = (*schemas.TABLES, "standing_claims", "patient_regimens")
# Append-only tables, read as the union of all versions.
APPENDED_TABLES = ("cohort", "sales_journal")
# Commit metadata key for the partitions reused from earlier versions.
REUSED_PARTITIONS = "kept_parts"


def _partition_name(column: str) -> Column:
    """Build a path-safe partition name: a readable prefix plus a digest to avoid collisions."""
    prefix = F.regexp_replace(F.substring(column, 1, 40), "[^a-z0-9]+", "_")
    return F.concat_ws("-", prefix, F.md5(column))


class Warehouse:
    """Stores the tables declared in `schemas` under one root. Writes match columns by name.

    Committed files are never moved or modified. Each write creates a new version that becomes
    visible with its commit marker, so an interrupted write leaves either the old data or the new.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage for the lifetime of the Spark application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def versioned(self, name: str) -> VersionedTable:
        schema = (schemas.TABLES | schemas.VERSIONED_TABLES)[name]
        return VersionedTable(self.root / name, schema, schemas.TOTAL_COLUMNS.get(name))

    def exists(self, name: str) -> bool:
        return bool(self.versioned(name).versions())

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows. Raise if it is missing or has no committed version."""
        schema = self.versioned(name).schema
        paths = [str(path) for _, path in self.folders(name)]
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*paths)
            if paths
            else schemas.empty_dataframe(self.spark, schema)
        )

    def note(self, name: str) -> dict:
        """Return the commit metadata of a table's latest version."""
        return self.versioned(name).note(self._version(name))

    def measures(self, name: str) -> dict:
        """Return the `row_count` and `total` collected while writing the latest version."""
        table = self.versioned(name)
        versions = table.versions()
        return (
            table.measures(versions[-1])
            if versions
            else {"row_count": 0, "total": None}
        )

    def folders(self, name: str) -> list[tuple[int, Location]]:
        """Return the (version, folder) pairs that make up a table's current snapshot."""
        table = self.versioned(name)
        latest_version = self._version(name)
        if name not in schemas.PARTITION_COLUMNS:
            return [(latest_version, table.folder(latest_version))]
        partition_versions = table.note(latest_version).get(
            REUSED_PARTITIONS, {}
        ) | dict.fromkeys(table.parts(latest_version), latest_version)
        return [
            (version, table.folder(version) / f"{PARTITION_COLUMN}={part}")
            for part, version in sorted(partition_versions.items())
        ]

    def replace(
        self,
        name: str,
        df: DataFrame,
        metadata: dict | None = None,
        checks: dict[str, Column] | None = None,
    ) -> DataFrame:
        """Create or overwrite a table and return the stored result.

        `checks` are aggregate expressions over `df`. If any is false, the table is left unchanged.
        """
        partition_expr = (
            _partition_name(schemas.PARTITION_COLUMNS[name])
            if name in schemas.PARTITION_COLUMNS
            else None
        )
        self.versioned(name).append(
            df, metadata or {}, part=partition_expr, checks=checks
        )
        return self.read(name)

    def replace_all(self, **tables: DataFrame) -> None:
        """Overwrite several tables concurrently. They must not depend on each other."""
        run_concurrently(
            self.spark, [partial(self.replace, *table) for table in tables.items()]
        )

    def replace_parts(
        self,
        name: str,
        partition_values: Collection[str],
        df: DataFrame,
        metadata: dict | None = None,
    ) -> DataFrame:
        """Atomically overwrite only the partitions in `partition_values`.

        A listed partition with no rows in `df` is cleared. Other partitions are left untouched, and
        the write fails if `df` has rows outside the listed partitions.
        """
        table = self.versioned(name)
        partition_col = schemas.PARTITION_COLUMNS[name]
        digests = tuple(
            hashlib.md5(value.encode()).hexdigest() for value in partition_values
        )
        partition_versions = {
            str(folder).rpartition(f"/{PARTITION_COLUMN}=")[2]: version
            for version, folder in self.folders(name)
        }
        reused_partitions = {
            part: version
            for part, version in partition_versions.items()
            if not part.endswith(digests)
        }
        table.append(
            df,
            (metadata or {}) | {REUSED_PARTITIONS: reused_partitions},
            part=_partition_name(partition_col),
            checks={
                "within_parts": F.count_if(F.col(partition_col).isin(*partition_values))
                == F.count("*")
            },
            beside=table.read_parts(
                {part: [version] for part, version in reused_partitions.items()}
            ),
        )
        return self.read(name)

    def create(self, name: str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(name):
            self.replace(
                name, schemas.empty_dataframe(self.spark, schemas.TABLES[name])
            )

    def export_path(self, name: str) -> str:
        return str(self.root / "exports" / name)

    def register(self, name: str, database: str | None = None) -> None:
        """Register a table as a temporary view, or as a view in a catalog database.

        The view covers all committed versions of an append-only table, or the current snapshot of
        any other table. It does not reflect later commits until the table is registered again.
        """
        if name in APPENDED_TABLES:
            table = self.versioned(name)
            df = table.read()
            folders = [(version, table.folder(version)) for version in table.versions()]
        elif name in REPLACED_TABLES:
            df, folders = self.read(name), self.folders(name)
        else:
            raise ValueError(
                f"{name} is no table of a batch job; see streaming.jobs.live_table"
            )
        if database is None:
            df.createOrReplaceTempView(name)
        else:
            catalog.create_or_replace_view(
                self.spark, catalog.quote_identifier(database, name), df.schema, folders
            )

    def _version(self, name: str) -> int:
        if not (versions := self.versioned(name).versions()):
            raise FileNotFoundError(f"{self.root} has no finished table {name}")
        return versions[-1]
