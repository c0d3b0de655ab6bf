"""Claims bucketed by patient and sorted by date, so that patient-level jobs avoid a shuffle.

Most patients are stored in sorted buckets. A catch-all patient token would heavily skew its
bucket and every task that reads it. Rows with skewed or null tokens are therefore stored
separately, range-partitioned by token, date and claim. No patient appears in both datasets.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from therapyflow.sources.observed import WriteObserver
from therapyflow.sources.schemas import conform_to_schema
from therapyflow.sources.warehouse import Warehouse

TABLE = "patient_claims"
SORT_COLUMNS = ["hvid", "date_service"]
MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Spark only supports bucketing for tables registered in its catalog.
    """
    table_name = f"{TABLE}_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class PatientClaims:
    """One batch of claims: skewed or null patient keys in `spread`, the rest in `bucketed`."""

    bucketed: DataFrame
    spread: DataFrame
    batch: str | None

    @classmethod
    def write(
        cls,
        warehouse: Warehouse,
        claims: DataFrame,
        batch: str | None,
        buckets: int,
        is_skewed: Column | None = None,
    ) -> "PatientClaims":
        """Replace the stored claims. The commit marker publishes both datasets atomically."""
        spark = warehouse.spark
        table = warehouse.versioned(TABLE)
        version = table.last_version() + 1
        buckets = min(buckets, int(spark.conf.get(MAX_BUCKETS_CONF)))
        folder = table.folder(version)
        claims = conform_to_schema(claims, table.schema)
        is_unbucketed = (
            F.isnull("hvid") if is_skewed is None else F.isnull("hvid") | is_skewed
        )
        observers = WriteObserver(), WriteObserver()
        folder.set_aside()

        # Spark partitions and buckets by the same hash, so each bucket is written as one file.
        bucketed_df = observers[0].attach(
            claims.filter(~is_unbucketed).repartition(buckets, "hvid")
        )
        writer = bucketed_df.write.bucketBy(buckets, "hvid").sortBy(SORT_COLUMNS)
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=(folder / "bucketed").qualified()
            )
        unbucketed_df = claims.filter(is_unbucketed).repartitionByRange(
            buckets, *SORT_COLUMNS, "claim_id"
        )
        observers[1].attach(
            unbucketed_df.sortWithinPartitions(SORT_COLUMNS)
        ).write.parquet(str(folder / "spread"))

        metrics = {
            "row_count": sum(observer.measures()["row_count"] for observer in observers)
        }
        table.commit(
            version, {"batch": batch, "buckets": buckets}, metrics | {"total": None}
        )
        return cls.read(warehouse)

    @classmethod
    def read(cls, warehouse: Warehouse) -> "PatientClaims":
        spark = warehouse.spark
        table = warehouse.versioned(TABLE)
        metadata = warehouse.note(TABLE)
        folder = table.folder(table.last_version())
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({table.schema.toDDL()}) USING parquet "
                f"CLUSTERED BY (hvid) SORTED BY ({', '.join(SORT_COLUMNS)}) "
                f"INTO {metadata['buckets']} BUCKETS LOCATION {{folder}}",
                folder=(folder / "bucketed").qualified(),
            )
            bucketed_df = spark.table(table_name)
        unbucketed_df = spark.read.schema(table.schema).parquet(str(folder / "spread"))
        return cls(bucketed_df, unbucketed_df, metadata["batch"])

    def per_patient(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a per-patient `transform` to both datasets and union the results."""
        return transform(self.bucketed).unionByName(transform(self.spread))
