"""National sales per product and quarter, from extracts in wide and long formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.functions.dates import year_first
from therapyflow.functions.numbers import decimal_amount, formatted_amount
from therapyflow.operators.frames import union_all
from therapyflow.operators.skew import salted_join
from therapyflow.rules import DEFAULT_RULES, Rules
from therapyflow.sources.schemas import parse_column_quarter

COUNTRY = "US"
# Wide-format columns for the quarters that the long extract also covers.
OVERLAP_COLUMNS = (
    "usd_mnf_q3_2017",
    "usd_mnf_q4_2017",
    "usd_mnf_q1_2018",
    "usd_mnf_q2_2018",
    "usd_mnf_q3_2018",
    "usd_mnf_q4_2018",
)


def _unpivot_amounts(
    extract: DataFrame, columns: list[str], *others: str, kind: str = "double"
) -> DataFrame:
    unpivot_expr = (
        f"posexplode(array({', '.join(columns)})::array<string>) AS (position, cell)"
    )
    quarter_labels = ", ".join(f"'{parse_column_quarter(name)}'" for name in columns)
    return (
        extract.filter(F.col("country") == COUNTRY)
        .selectExpr("product", unpivot_expr, *others)
        .filter("cell IS NOT NULL")
        .select(
            "product",
            F.expr(
                f"get(array({quarter_labels})::array<string>, position) AS calendar_quarter"
            ),
            decimal_amount("cell", kind).alias("amount"),
            *others,
        )
    )


def wide_amounts(
    extract: DataFrame, rules: Rules = DEFAULT_RULES, kind: str = "double"
) -> DataFrame:
    """Unpivot a wide extract to one (`product`, `calendar_quarter`, `amount`) row per non-null cell."""
    quarters = {name: parse_column_quarter(name) for name in extract.columns}
    value_columns = [
        name for name, q in quarters.items() if q and q <= rules.last_wide_quarter
    ]
    return _unpivot_amounts(extract, value_columns, kind=kind)


def long_amounts(
    extract: DataFrame, rules: Rules = DEFAULT_RULES, *others: str, kind: str = "double"
) -> DataFrame:
    """Map long-format rows with a valid quarter to the `wide_amounts` schema. Supports streaming."""
    is_valid_quarter = F.col("calendar_quarter").rlike(r"^Q[1-4] [0-9]{4}\z")
    return extract.filter((F.col("country") == COUNTRY) & is_valid_quarter).select(
        "product",
        year_first("calendar_quarter").alias("calendar_quarter"),
        formatted_amount("usd_mnf", rules.signed_amounts, kind).alias("amount"),
        *others,
    )


def compare_extract_overlap(
    wide_extracts: list[DataFrame],
    long_extract: DataFrame,
    rules: Rules = DEFAULT_RULES,
    columns: tuple[str, ...] = OVERLAP_COLUMNS,
) -> DataFrame:
    """Compare wide and long sales for the quarters in `columns` and count unmatched packs."""
    overlaps = [
        (df, [name for name in columns if name in df.columns]) for df in wide_extracts
    ]
    overlaps = [(df, present) for df, present in overlaps if present]
    missing = set(columns).difference(*(present for _, present in overlaps))
    missing |= {"pack_id" for df, _ in overlaps if "pack_id" not in df.columns}
    if missing:
        raise ValueError(f"the wide sales extracts lack the columns {sorted(missing)}")
    wide = union_all(
        [_unpivot_amounts(df, present, "pack_id") for df, present in overlaps]
    )
    in_overlap = F.col("calendar_quarter").isin(
        [parse_column_quarter(name) for name in columns]
    )
    long = long_amounts(long_extract, rules, "pack_id").filter(in_overlap)
    pack_sales = (
        union_all(
            [
                wide.selectExpr("*", "amount AS wide"),
                long.selectExpr("*", "amount AS long"),
            ]
        )
        .filter("amount IS NOT NULL")
        .groupBy(F.lower("product").alias("product"), "calendar_quarter", "pack_id")
        .agg(F.sum("wide").alias("wide"), F.sum("long").alias("long"))
    )
    return pack_sales.groupBy("product", "calendar_quarter").agg(
        F.expr("sum(wide) AS wide_sales"),
        F.expr("sum(long) AS long_sales"),
        F.expr("try_divide(sum(long), sum(wide)) AS ratio"),
        F.expr("count(pack_id) FILTER (WHERE long IS NULL) AS wide_only_packs"),
        F.expr("count(pack_id) FILTER (WHERE wide IS NULL) AS long_only_packs"),
    )


def national_sales(
    wide_extracts: list[DataFrame],
    long_extract: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum the parseable amounts by raw product name and quarter."""
    wide = [wide_amounts(extract, rules) for extract in wide_extracts]
    return sum_amounts(union_all([*wide, long_amounts(long_extract, rules)]))


def sum_amounts(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("product", "calendar_quarter").agg(
        F.sum("amount").alias("sales")
    )


def brand_sales_in_cents(
    wide_extracts: list[DataFrame],
    long_extract: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute `brand_sales` in cents (`national_cents`), returning null on 64-bit overflow.

    Amounts are cast directly from strings to decimals with scale 18. Only the sum is rounded, half
    away from zero.
    """
    wide = [wide_amounts(extract, rules, kind="string") for extract in wide_extracts]
    amounts = union_all([*wide, long_amounts(long_extract, rules, kind="string")])
    exact_amount = F.col("amount").try_cast("decimal(38, 18)")
    cents = (F.round(F.try_sum(exact_amount), 2) * 100).try_cast("long")
    return (
        amounts.filter("product IS NOT NULL AND amount IS NOT NULL")
        .groupBy(F.lower("product").alias("analog"), "calendar_quarter")
        .agg(
            F.when(F.count(exact_amount) == F.count("*"), cents).alias("national_cents")
        )
    )


def brand_sales(sales: DataFrame) -> DataFrame:
    """Sum non-null sales (`tot_sales`) by lowercased product (`analog`) and quarter."""
    return (
        sales.filter("product IS NOT NULL AND sales IS NOT NULL")
        .groupBy(F.lower("product").alias("analog"), "calendar_quarter")
        .agg(F.sum("sales").alias("tot_sales"))
    )


def historical_sales(allocation: DataFrame, sales: DataFrame) -> DataFrame:
    """Apply the modelled fractions from `uptake.quarter_allocation` to each brand's sales."""
    with_join_keys = allocation.withColumns(
        {
            "analog": F.lower("analog_brand_name"),
            "calendar_quarter": year_first("quarter"),
        }
    )
    return salted_join(
        with_join_keys, sales, ["analog", "calendar_quarter"], "left"
    ).selectExpr(
        *allocation.drop("total_share", "final_allocation").columns,
        "final_allocation * tot_sales AS sales_final",
    )
