"""Order-independent fingerprints for detecting changes to rows or files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fingerprint(columns: list[str]) -> Column:
    """Return an order-independent aggregate of the row count and summed hashes of `columns`."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(20)")))


def fingerprint_rows(df: DataFrame) -> str:
    return df.agg(fingerprint(df.columns)).first()[0]


def fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Fingerprint all files at or under `paths` by path, size and mtime, without opening them."""
    if not paths:
        return ""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return fingerprint_rows(files.drop("content"))
