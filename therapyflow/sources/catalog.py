"""Helpers for registering stored tables in the SQL catalog."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from therapyflow.sources.files import Location
from therapyflow.sources.versions import VERSION_COLUMN

# Marks a view as managed by this package and therefore safe to redefine.
MANAGED_VIEW_COMMENT = "Published by therapyflow"


def quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def create_namespace(name: str, folder: Location) -> None:
    statement = "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER({name}) LOCATION {folder}"
    folder.spark.sql(statement, name=quote_identifier(name), folder=folder.qualified())


def create_or_replace_view(
    spark: SparkSession,
    view: str,
    schema: StructType,
    folders: list[tuple[int, Location]],
) -> None:
    """Create or replace a view over Parquet `folders`, given as (version, location) pairs.

    The folders are immutable and the view is updated in a single catalog operation. Readers always
    see either all the old rows or all the new ones, even if a writer is interrupted.
    """
    null_columns = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    )
    selects = [f"SELECT {null_columns} WHERE false"]
    for version, folder in folders:
        columns = ", ".join(
            str(version) if name == VERSION_COLUMN else name for name in schema.names
        )
        selects.append(
            f"SELECT {columns} FROM {quote_identifier('parquet', folder.qualified())}"
        )
    query = " UNION ALL ".join(selects)
    if not spark.catalog.tableExists(view):
        spark.sql(f"CREATE VIEW {view} COMMENT '{MANAGED_VIEW_COMMENT}' AS {query}")
    elif spark.catalog.getTable(view).description == MANAGED_VIEW_COMMENT:
        spark.sql(f"ALTER VIEW {view} AS {query}")
    else:
        raise ValueError(f"{view} already stands for other data")
