"""Column expressions and DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudorandom number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs_df.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_with_text_hash(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `text_hash` to distinguish rows with duplicate or null ids."""
    return select_id_and_text(docs_df).withColumn("text_hash", F.xxhash64("text"))


def replicate_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row `num_copies` times, exploding in blocks to limit array size."""
    block_size = 2**16
    num_copies = num_copies.cast("long")
    block_starts = F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(block_size)))
    blocks_df = nest_columns(
        rows.filter(num_copies > 0), times=num_copies, start=block_starts
    )
    copies_in_block = F.least(F.col("times") - F.col("start"), F.lit(block_size))
    return unnest_columns(
        blocks_df.select("row", F.explode(F.sequence(F.lit(1), copies_in_block)))
    )


def nest_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with temporary `columns`."""
    temp_columns = [column.alias(name) for name, column in columns.items()]
    return rows.select(F.struct("*").alias("row"), *temp_columns)


def unnest_columns(nested_df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the original columns from the `row` struct, adding or replacing `columns`."""
    row = F.col("row")
    for name in columns:
        row = row.withField(name, F.col(name))
    return nested_df.withColumns(columns).select(row.alias("row")).select("row.*")
