"""Combine medical and pharmacy claim feeds into one schema. All functions support streaming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.sources.schemas import CLAIM_FIELDS


def union_feeds(medical: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """Union both feeds, setting `source` to 'MX' or 'RX' and filling missing columns with null."""
    return medical.selectExpr("*", "'MX' AS source").unionByName(
        pharmacy.selectExpr("*", "'RX' AS source"), allowMissingColumns=True
    )


def filter_batch(df: DataFrame, batch_id: str | None) -> DataFrame:
    """Filter claims or catalog rows to a single batch."""
    return df.filter(F.col("pt_batch_id") == batch_id)


def drop_withdrawn(claims: DataFrame) -> DataFrame:
    """Drop rows soft-deleted by the supplier. Any non-null reason counts, even an empty string."""
    return claims.filter("logical_delete_reason IS NULL")


def get_active_claims(feeds: DataFrame, batch_id: str | None) -> DataFrame:
    """Return one batch's non-deleted rows from the unioned feeds, with values unchanged."""
    return drop_withdrawn(filter_batch(feeds, batch_id)).select(
        *CLAIM_FIELDS, "source", "pt_batch_id"
    )
