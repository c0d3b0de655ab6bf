"""Apportion integer amounts without rounding loss, and build the sales ledger in cents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.operators.allocation import BRAND_QUARTER_KEY, USAGE_KEY
from therapyflow.operators.skew import (
    broadcast_if_small,
    is_large,
    materialize_if_large,
    salted_join,
    with_group_aggregates,
    with_heavier_row_count,
)
from therapyflow.sources.scratch import materialize

# Number of range buckets used to rank a large group's remainders in parallel tasks.
NUM_REMAINDER_BUCKETS = 1024


def apportion(
    rows: DataFrame, keys: list[str], amount: str, weight: str, ties: list[str]
) -> DataFrame:
    """Replace the group-level `amount` with each row's share, by the largest remainder method.

    Each row gets a share of the absolute amount proportional to its positive integer `weight`,
    rounded down. Leftover units go one each to the largest remainders, with ties broken by `ties`
    ascending, nulls first. Shares sum exactly to the amount, and negative amounts are split
    symmetrically. Null is a valid group key. Integer arithmetic is exact for any 64-bit input.
    """
    keyed = rows.select(F.struct("*").alias("row"), F.struct(*keys).alias("group"))
    keyed = materialize_if_large(keyed, "parts")
    row = F.col("row")
    total_weight = F.sum(row[weight].cast("decimal(19)"))
    quotas = with_group_aggregates(keyed, ["group"], weights=total_weight).selectExpr(
        "*",
        f"abs(row.{amount})::decimal(19) * row.{weight}::decimal(19) AS product",
        "product DIV weights AS rounded_down",
        "product % weights AS remainder",
    )
    partition_cols, rank_offset = ["group"], F.lit(0)
    if is_large(keyed):
        bucketed = quotas.selectExpr(
            "*", f"remainder * {NUM_REMAINDER_BUCKETS} DIV weights AS band"
        )
        partition_cols = ["group", "band"]
        rank_offset = F.col("heavier_rows")
        quotas = with_heavier_row_count(
            materialize(bucketed, "quotas"), *partition_cols
        )
    order = [F.desc("remainder"), *[row[name] for name in ties]]
    rank = rank_offset + F.row_number().over(
        Window.partitionBy(partition_cols).orderBy(order)
    )
    share = F.col("rounded_down") + (rank <= F.abs(row[amount]) - F.col("given")).cast(
        "long"
    )
    return (
        with_group_aggregates(quotas, ["group"], given=F.sum("rounded_down"))
        .withColumn("part", share * F.signum(row[amount]).cast("long"))
        .select(row.withField(amount, F.col("part")).alias("row"))
        .select("row.*")
    )


def compute_split_weights(epi_split: DataFrame) -> DataFrame:
    """Return the `weight`, in millionths, of each indication (`part`) per usage key."""
    splits = epi_split.selectExpr(
        "lower(tumor_group) AS tumor",
        "regimen",
        "line_of_therapy_approved AS lot_tag",
        "lower(biomarker) AS biomarker",
        "split",
        "patient_segment_epi_prevalence",
    )
    return (
        splits.filter("split BETWEEN 0.000001D AND 1")
        .distinct()
        .groupBy(*USAGE_KEY, F.expr("coalesce(biomarker, 'multi') AS part"))
        .agg(F.expr("sum(bigint(split::decimal(7, 6) * 1000000)) AS weight"))
    )


def sales_ledger(days: DataFrame, cents: DataFrame, epi_split: DataFrame) -> DataFrame:
    """Apportion `national_sales.brand_sales_in_cents` across `allocation.treatment_days` rows.

    Amounts are whole cents. Those labelled 'multi' are split again across the regimen's indications
    in proportion to their fractions, which need not sum to 1, or left unsplit if none is valid.
    Fails if a required national amount overflows 64 bits.
    """
    overflow_error = (
        "raise_error(concat_ws(' ', 'too many cents:', analog, calendar_quarter))"
    )
    matched = salted_join(
        materialize_if_large(days, "treatment-days"), cents, BRAND_QUARTER_KEY
    )
    unallocated = matched.selectExpr(
        *BRAND_QUARTER_KEY,
        *USAGE_KEY,
        "lower(biomarker) AS biomarker",
        f"coalesce(national_cents, {overflow_error}) AS sales_cents",
        "national_cents",
        "regimen_days",
    )
    by_usage = apportion(
        unallocated, BRAND_QUARTER_KEY, "sales_cents", "regimen_days", USAGE_KEY
    ).drop("regimen_days")
    weights = broadcast_if_small(
        compute_split_weights(epi_split).withColumn("biomarker", F.lit("multi"))
    )
    weighted = by_usage.join(weights, [*USAGE_KEY, "biomarker"], "left").withColumns(
        {
            "biomarker": F.coalesce("part", "biomarker"),
            "weight": F.coalesce("weight", F.lit(1)),
        }
    )
    by_indication = apportion(
        weighted,
        [*BRAND_QUARTER_KEY, *USAGE_KEY],
        "sales_cents",
        "weight",
        ["biomarker"],
    )
    return by_indication.select(by_usage.columns)
