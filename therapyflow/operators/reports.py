"""Export views of the final sales table and benchmarks derived from sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.functions.dates import to_quarter_label, quarter_number
from therapyflow.operators.allocation import BRAND_MARKET_KEY
from therapyflow.operators.skew import (
    materialize_if_large,
    repartition_by_keys,
    with_group_aggregates,
)
from therapyflow.rules import DEFAULT_RULES, Rules
from therapyflow.sources.schemas import ENTRY_KEY, MARKET_KEY, SALES_EXPORT_SCHEMA

PIVOT_KEY = (
    "analog analog_molecule_name tumor lot_tag mono_doublet_triplet biomarker patient_segment "
    "route_of_administration class_of_moa"
).split()

# Shares within this tolerance are treated as equal.
SHARE_TOLERANCE = 1e-9


def select_export_rows(final_sales: DataFrame, national_sales: DataFrame) -> DataFrame:
    """Select final sales rows with a biomarker, up to the last quarter with national sales."""
    last_quarter = national_sales.agg(F.max("calendar_quarter")).scalar()
    labelled = final_sales.filter("biomarker IS NOT NULL")
    return labelled.filter(F.col("calendar_quarter") <= last_quarter).select(
        *SALES_EXPORT_SCHEMA.names
    )


def pivot_quarters(exported_sales: DataFrame, value_col: str) -> DataFrame:
    """Pivot the average of `value_col` into one column per quarter, in chronological order."""
    quarters = sorted(
        row[0] for row in exported_sales.select("calendar_quarter").distinct().collect()
    )
    if not quarters:
        return exported_sales.select(*PIVOT_KEY)
    return (
        exported_sales.groupBy(*PIVOT_KEY)
        .pivot("calendar_quarter", quarters)
        .agg(F.avg(value_col))
    )


def unpivot_quarters(pivoted: DataFrame, value_col: str) -> DataFrame:
    """Unpivot the output of `pivot_quarters` into one row per non-null cell."""
    quarters = pivoted.columns[len(PIVOT_KEY) :]
    map_entries = ", ".join(f"'{quarter}', `{quarter}`" for quarter in quarters)
    unpivot_expr = f"explode(map({map_entries})::map<string, double>) AS (calendar_quarter, {value_col})"
    repartitioned = repartition_by_keys(pivoted, PIVOT_KEY)
    return repartitioned.selectExpr(*PIVOT_KEY, unpivot_expr).filter(
        f"{value_col} IS NOT NULL"
    )


def peak_share_benchmarks(exported_sales: DataFrame) -> DataFrame:
    """Compute the peak share and quarters to peak for each brand's regimen in a market."""
    quarterly = (
        exported_sales.filter(
            "regimen IS NOT NULL AND lot_tag IS NOT NULL AND market_share > 0"
        )
        .groupBy(*BRAND_MARKET_KEY, "calendar_quarter")
        .agg(F.max("market_share").alias("best"), F.sum("sales").alias("sales"))
        .withColumn(
            "peak_share", F.max("best").over(Window.partitionBy(*BRAND_MARKET_KEY))
        )
    )
    first_quarter = F.min("calendar_quarter")
    is_peak = F.col("peak_share") - F.col("best") <= SHARE_TOLERANCE
    peak_quarter = F.min(F.when(is_peak, F.col("calendar_quarter")))
    return quarterly.groupBy(*BRAND_MARKET_KEY, "peak_share").agg(
        first_quarter.alias("first_quarter"),
        peak_quarter.alias("peak_quarter"),
        (quarter_number(peak_quarter) - quarter_number(first_quarter)).alias(
            "quarters_to_peak"
        ),
        F.count("*").cast("int").alias("active_quarters"),
        F.sum("sales").alias("total_sales"),
    )


def mechanism_trend(exported_sales: DataFrame) -> DataFrame:
    """Compute yearly sales, share and growth for each mechanism of action within a tumor."""
    yearly = exported_sales.groupBy("tumor", "class_of_moa", "year").agg(
        F.sum("sales").alias("sales"), F.count_distinct("analog").alias("brands")
    )
    tumor_total = F.sum("sales").over(Window.partitionBy("tumor", "year"))
    prior_year_sales = F.sum("sales").over(
        Window.partitionBy("tumor", "class_of_moa")
        .orderBy(F.col("year").cast("int"))
        .rangeBetween(-1, -1)
    )
    return yearly.withColumns(
        {
            "tumor_share": F.try_divide("sales", tumor_total),
            "growth_factor": F.try_divide("sales", prior_year_sales),
        }
    )


def launch_aligned_sales(
    launches: DataFrame, sales: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Index each brand's sales by quarters since first approval and normalize by peak sales.

    Brands approved before `rules.first_approval` are excluded: their early sales are unknown.
    """
    launch_dates = (
        launches.groupBy(F.lower("analog_brand_name").alias("analog"))
        .agg(F.min("approval_date").alias("launch"))
        .filter(F.col("launch") >= rules.first_approval)
    )
    quarter_offset = quarter_number("calendar_quarter") - quarter_number(
        to_quarter_label("launch")
    )
    return (
        sales.join(launch_dates, "analog")
        .select(
            "analog",
            "calendar_quarter",
            quarter_offset.alias("quarter_no"),
            F.expr("tot_sales AS sales"),
        )
        .filter("quarter_no >= 0")
        .withColumn("peak", F.max("sales").over(Window.partitionBy("analog")))
        .filter("peak > 0")
        .withColumn("peak_fraction", F.try_divide("sales", "peak"))
        .drop("peak")
    )


def market_sales_shares(historical_sales: DataFrame) -> DataFrame:
    """Compute each entry's `sales_share` and `competitors` for quarters with market sales."""
    sales = historical_sales.selectExpr(
        *ENTRY_KEY, "quarter", "coalesce(sales_final, 0D) AS sales"
    )
    sales = materialize_if_large(sales, "market-sales")
    with_totals = with_group_aggregates(
        sales,
        [*MARKET_KEY, "quarter"],
        market_sales=F.sum("sales"),
        entries=F.count("*"),
    )
    return with_totals.filter("market_sales > 0").selectExpr(
        *ENTRY_KEY,
        "int(entries) AS competitors",
        "try_divide(sales, market_sales) AS sales_share",
    )


def order_of_entry_shares(
    sales_shares: DataFrame, entry_shares: DataFrame
) -> DataFrame:
    """Compute the average share of market sales by order of entry and number of competitors."""
    entry_orders = entry_shares.select(*ENTRY_KEY, "entry_order").distinct()
    # Entry order is unique within a market, so the entry count equals the market count.
    per_entry = sales_shares.groupBy(*ENTRY_KEY, "competitors").agg(
        F.count("*").alias("quarters"), F.sum("sales_share").alias("shares")
    )
    return (
        per_entry.join(entry_orders, ENTRY_KEY)
        .groupBy("competitors", "entry_order")
        .agg(
            F.expr("sum(quarters) AS observations"),
            F.expr("count(*) AS markets"),
            F.expr("sum(shares) / sum(quarters) AS mean_share"),
        )
    )
