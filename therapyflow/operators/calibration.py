"""Iterative proportional fitting of sparse tables, used to calibrate sales to incidence."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.functions.numbers import finite
from therapyflow.operators.frames import union_all
from therapyflow.operators.launches import INCIDENCE_KEY
from therapyflow.operators.skew import (
    materialize_if_large,
    salted_join,
    with_group_aggregates,
)
from therapyflow.session import ship_package
from therapyflow.sources.scratch import materialize, scratch_scope

TUMOR_QUARTER_KEY = ["tumor", "calendar_quarter"]
# Dollar thresholds: cells up to the first are excluded; fitted values below the second become zero.
MIN_START_SALES, MIN_FITTED_SALES = 0.01, 1e-6


@dataclass(frozen=True)
class FitConfig:
    """Convergence and execution settings for iterative proportional fitting.

    A table has converged once all column totals are within the relative `tolerance` of their
    targets. Tables with up to `task_cells` cells are fitted in a single task. Larger ones use a
    distributed fit, which runs several Spark jobs per iteration and gives the same values.
    """

    tolerance: float = 1e-6
    max_rounds: int = 200
    task_cells: int = 500_000

    def __post_init__(self) -> None:
        if self.max_rounds < 1:
            raise ValueError("max_rounds must be at least 1")


def _fit_in_task(cells: pa.Table, fitting: FitConfig) -> pa.Table:
    row_idx, col_idx = (
        cells[name].combine_chunks().dictionary_encode().indices.to_numpy()
        for name in ("row", "column")
    )
    fitted = cells["fitted"].to_numpy()
    targets = cells["target"].to_numpy()
    row_totals = np.bincount(row_idx, fitted)[row_idx]
    col_totals = np.bincount(col_idx, fitted)[col_idx]
    for _ in range(fitting.max_rounds):
        fitted = fitted * (targets / col_totals)
        fitted = fitted * (row_totals / np.bincount(row_idx, fitted)[row_idx])
        col_totals = np.bincount(col_idx, fitted)[col_idx]
        if converged := (
            np.abs(col_totals - targets) <= fitting.tolerance * targets
        ).all():
            break
    return pa.table(
        {"cell": cells["cell"], "fitted": fitted, "balanced": [converged] * len(cells)}
    )


def _scale_to_margin(cells: DataFrame, margin_col: str, target_col: str) -> DataFrame:
    with_totals = with_group_aggregates(
        cells, ["table", margin_col], reached=F.sum("fitted")
    )
    scaled = with_totals.withColumn(
        "fitted", F.expr(f"fitted * ({target_col} / reached)")
    )
    return materialize_if_large(scaled.drop("reached"), "scaled-cells")


def _fit_distributed(cells: DataFrame, fitting: FitConfig) -> list[DataFrame]:
    """Return the tables finishing in each iteration, materializing cells to truncate lineage."""
    cells = with_group_aggregates(cells, ["table", "row"], row_total=F.sum("fitted"))
    within_tolerance = F.abs(
        F.sum("fitted") - F.max("target")
    ) <= fitting.tolerance * F.max("target")
    converged = []
    for _ in range(fitting.max_rounds):
        with scratch_scope() as checkpoint:
            cells = _scale_to_margin(
                _scale_to_margin(cells, "column", "target"), "row", "row_total"
            )
            column_status = cells.groupBy("table", "column").agg(
                within_tolerance.alias("is_met")
            )
            table_status = column_status.groupBy("table").agg(
                F.bool_and("is_met").alias("balanced")
            )
            with_status = checkpoint(
                salted_join(cells, table_status, ["table"]), "fitted-cells"
            )
        any_converged, all_converged = with_status.agg(
            F.bool_or("balanced"), F.bool_and("balanced")
        ).first()
        if any_converged:
            converged.append(with_status.filter("balanced"))
        if all_converged:
            return converged
        cells = with_status.filter("NOT balanced").drop("balanced")
    return [*converged, with_status.filter("NOT balanced")]


def fit_margins(
    cells: DataFrame,
    table_keys: list[str],
    row_key: str,
    column_key: str,
    initial_col: str,
    target_col: str,
    fitting: FitConfig = FitConfig(),
) -> DataFrame:
    """Add `fitted` values that preserve row totals and bring column totals close to their targets.

    `table_keys` identify independent tables. Each cell holds its initial value in `initial_col` and
    its column's target total in `target_col`; both must be positive. Each iteration scales columns
    to their targets and then rows back to their totals, so row totals and sparsity are preserved.
    `balanced` is false if a table does not converge within `max_rounds`, e.g. with infeasible
    margins. Null is a valid key, and duplicate cells are scaled by the same factor.
    """
    keyed = cells.select(
        F.struct("*").alias("cell"),
        F.struct(*table_keys).alias("table"),
        F.to_json(F.array(row_key)).alias("row"),
        F.to_json(F.array(column_key)).alias("column"),
        F.col(initial_col).cast("double").alias("fitted"),
        F.col(target_col).cast("double").alias("target"),
    )
    with_size = with_group_aggregates(
        materialize(keyed, "cells"), ["table"], size=F.count("*")
    )
    is_small = F.col("size") <= fitting.task_cells
    result_schema = with_size.select(
        "cell", "fitted", F.lit(None).cast("boolean").alias("balanced")
    ).schema
    ship_package(cells.sparkSession)
    fit = partial(_fit_in_task, fitting=fitting)
    results = [
        with_size.filter(is_small)
        .groupBy("table")
        .applyInArrow(lambda table: fit(table), result_schema)
    ]
    if not with_size.filter(~is_small).isEmpty():
        results += _fit_distributed(
            materialize(with_size.filter(~is_small), "cells"), fitting
        )
    return union_all(results).select("cell.*", "fitted", "balanced")


def compute_biomarker_weights(incidence: DataFrame) -> DataFrame:
    """Sum incidence by tumor and biomarker, using the highest estimate for each market."""
    return (
        incidence.filter(finite(F.col("incidence")) > 0)
        .groupBy(*[F.lower(name).alias(name) for name in INCIDENCE_KEY])
        .agg(F.max("incidence").alias("cases"))
        .groupBy(
            F.col("tumor_group").alias("tumor"), F.col("indication").alias("biomarker")
        )
        .agg(F.sum("cases").alias("weight"))
    )


def calibrate_to_incidence(
    sales: DataFrame, incidence: DataFrame, fitting: FitConfig = FitConfig()
) -> DataFrame:
    """Reallocate brand sales so each biomarker's share of a tumor matches its share of incidence.

    Brand totals are preserved per tumor and quarter. `balanced` is false where too few brands span
    multiple biomarkers to reach the target shares. Biomarkers without incidence are excluded.
    """
    cell_key = [*TUMOR_QUARTER_KEY, "analog", "biomarker"]
    market_key = [*TUMOR_QUARTER_KEY, "biomarker"]
    cell_sales = sales.groupBy(cell_key).agg(F.sum("sales").alias("start_sales"))
    cell_sales = materialize(
        cell_sales.filter(F.col("start_sales") > MIN_START_SALES), "start-sales"
    )
    weighted = salted_join(
        cell_sales, compute_biomarker_weights(incidence), ["tumor", "biomarker"]
    )
    weighted = weighted.withColumn("market", F.struct(*market_key))
    markets = weighted.groupBy("market", *TUMOR_QUARTER_KEY, "weight").agg(
        F.sum("start_sales").alias("sales")
    )
    totals = {"all_sales": F.sum("sales"), "all_weights": F.sum("weight")}
    targets = with_group_aggregates(markets, TUMOR_QUARTER_KEY, **totals).selectExpr(
        "market", "all_sales * (weight / all_weights) AS target_sales"
    )
    cells = salted_join(weighted, targets, ["market"]).select(
        *cell_key, "start_sales", "target_sales"
    )
    fitted = fit_margins(cells, TUMOR_QUARTER_KEY, *cells.columns[2:], fitting)
    thresholded_sales = f"if(fitted < {MIN_FITTED_SALES}, 0D, fitted) AS fitted_sales"
    return fitted.selectExpr(*cells.columns, thresholded_sales, "balanced")
