"""Exact copies among many rows, found without shuffling the rows that have none.

Only a hash of each row is shuffled. Equal rows have equal hashes, so a row whose hash comes once is
known to be single and stays where it lies. All others are compared in full, and a collision costs
no more than that comparison. A large input is read several times and should be stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.operators.bloom import build_bloom_predicate
from therapyflow.operators.skew import is_large
from therapyflow.sources.scratch import materialize

ROW_HASH_COLUMN = "row_hash"


def split_duplicate_candidates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Divide `rows` into some that surely have no copy, and the rest, which holds all copies."""
    if not is_large(rows):
        return rows.limit(0), rows
    # A generated column is not inlined into the filter, which would hash the row for every probe.
    hashed = rows.withColumn(
        ROW_HASH_COLUMN, F.explode(F.array(F.xxhash64(*rows.columns)))
    )
    repeated = (
        hashed.groupBy(ROW_HASH_COLUMN)
        .count()
        .filter("count > 1")
        .select(ROW_HASH_COLUMN)
    )
    may_repeat = build_bloom_predicate(
        materialize(repeated, "repeated-hashes"), [ROW_HASH_COLUMN]
    )
    return hashed.filter(~may_repeat).drop(ROW_HASH_COLUMN), hashed.filter(
        may_repeat
    ).drop(ROW_HASH_COLUMN)
