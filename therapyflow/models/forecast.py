"""Sales forecasts from a damped exponential trend, fitted to each product by weighted medians.

Extracts contain outliers and missing data, such as an amount off by a factor of 100 or an
unreported pack. A median of pairwise slopes, as in the Theil-Sen estimator, is robust to both.
Products rise, plateau and decline, so all observations are used but their weights decay with age.
The date range bounds each product's history, so the fit is an array expression on a single row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.functions.dates import quarter_label_from_number, quarter_number

HORIZON_QUARTERS = 4


@dataclass(frozen=True)
class TrendParams:
    """Hyperparameters for the trend fit.

    Attributes:
        half_life: Number of quarters after which an observation's weight is halved.
        damping: Fraction of growth carried over from one quarter to the next; must be below 1.
        max_growth: Cap on projected growth or decline per quarter, on the log scale.
    """

    half_life: float = 3.0
    damping: float = 0.95
    max_growth: float = 0.5


def _weighted_median(array_expr: str) -> str:
    """Build SQL for the lower weighted median of a (`value`, `weight`) array; null if empty."""
    half_weight = f"aggregate({array_expr}, 0D, (total, it) -> total + it.weight) / 2"
    return f"""aggregate(
        sort_array({array_expr}),
        named_struct('missing', {half_weight}, 'value', double(NULL)),
        (seen, it) -> if(seen.missing <= 0, seen,
                         named_struct('missing', seen.missing - it.weight, 'value', it.value)),
        seen -> seen.value)"""


def _fit_trend(products: DataFrame, trend: TrendParams) -> DataFrame:
    """Fit log-scale `growth`, and `level` at quarter `latest`, to the positive sales in `history`.

    Slopes are computed between observations at lags 1, 2, 4, 8 and so on. A slope's weight also
    increases with its time span, since longer spans are less sensitive to noise.
    """
    points = "transform(positive, it -> named_struct('age', latest - it.t, 'y', ln(it.sales)))"
    lags = "transform(sequence(0, int(log2(size(points) + 1))), power -> shiftleft(1, power))"
    slopes = f"""flatten(transform({lags}, lag ->
        transform(slice(points, lag + 1, size(points)), (old, i) -> named_struct(
            'value', (points[i].y - old.y) / (old.age - points[i].age),
            'weight', (old.age - points[i].age)
                      * pow(0.5D, (old.age + points[i].age) / 2 / {trend.half_life}D)))))"""
    levels = f"""transform(points, it -> named_struct(
        'value', it.y + growth * it.age, 'weight', pow(0.5D, it.age / {trend.half_life}D)))"""
    median_slope = F.zeroifnull(F.expr(_weighted_median("slopes")))
    limit = F.lit(trend.max_growth)
    return (
        products.withColumn("positive", F.expr("filter(history, it -> it.sales > 0)"))
        .withColumn("latest", F.expr("get(positive, 0).t"))
        .withColumn("points", F.expr(points))
        .withColumn("slopes", F.expr(slopes))
        .withColumn("growth", F.greatest(F.least(median_slope, limit), -limit))
        .withColumn("levels", F.expr(levels))
        .withColumn("level", F.expr(_weighted_median("levels")))
    )


def forecast_sales(
    sales: DataFrame,
    held_out: int = HORIZON_QUARTERS,
    horizon: int = HORIZON_QUARTERS,
    trend: TrendParams = TrendParams(),
) -> DataFrame:
    """Forecast `national_sales.brand_sales`, which should be materialised, for `horizon` quarters.

    The last `held_out` quarters are excluded from training and reported as `actual`; pass 0 to
    forecast future quarters. `baseline` is the latest observation in the training data. Products
    with no positive sales get a forecast of 0.
    """
    train_end = sales.agg(quarter_number(F.max("calendar_quarter")) - held_out).scalar()
    series = (
        sales.withColumn("t", quarter_number("calendar_quarter") - train_end)
        .groupBy(F.col("analog").alias("product"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(t, tot_sales AS sales)), false) AS figures"
            )
        )
        .selectExpr(
            "product",
            "filter(figures, it -> it.t <= 0) AS history",
            "map_from_entries(filter(figures, it -> it.t > 0)) AS actuals",
        )
        .filter("size(history) > 0")
    )
    damping = f"{trend.damping}D"
    damped_quarters = (
        f"{damping} * (1 - pow({damping}, horizon - latest)) / (1 - {damping})"
    )
    return (
        _fit_trend(series, trend)
        .withColumn("baseline", F.expr("history[0].sales"))
        .withColumn("horizon", F.expr(f"explode(sequence(1, {horizon}))"))
        .withColumn(
            "calendar_quarter", quarter_label_from_number(train_end + F.col("horizon"))
        )
        .selectExpr(
            "product",
            "calendar_quarter",
            "horizon",
            "try_element_at(actuals, horizon) AS actual",
            "baseline",
            f"coalesce(exp(level + growth * {damped_quarters}), 0D) AS forecast",
        )
    )
