"""Ingestion jobs for sales files and reference lists that may contain malformed lines."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.concurrency import run_concurrently
from therapyflow.operators import national_sales
from therapyflow.operators.frames import union_all
from therapyflow.rules import DEFAULT_RULES, Rules
from therapyflow.sources import schemas
from therapyflow.sources.csv_lines import LOADED, SortedLines
from therapyflow.sources.csv_repairs import repair_lines
from therapyflow.sources.inputs import Inputs
from therapyflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AMOUNT_EXTRACTORS = {
    "sales_wide": national_sales.wide_amounts,
    "sales_long": national_sales.long_amounts,
}
REPAIRED_LINES_TABLE = "repaired_sales_lines"


class MalformedLineError(ValueError):
    """Raised when a line in an input file cannot be parsed as a valid record."""


def _quarantine_rejected_lines(
    files: list[tuple[str, SortedLines]],
    warehouse: Warehouse,
    table_name: str,
    strict: bool,
) -> DataFrame:
    """Overwrite `table_name` with the rejected lines, checking that loaded + rejected = delivered."""
    rejected_dfs = [
        lines.rejected.withColumn("source_table", F.lit(name)) for name, lines in files
    ]
    rejected = union_all(
        [
            schemas.empty_dataframe(warehouse.spark, schemas.TABLES[table_name]),
            *rejected_dfs,
        ]
    )
    if strict and (malformed_row := rejected.first()):
        raise MalformedLineError(
            f"{malformed_row.file} has a broken line ({malformed_row.status})"
        )
    expected_count = sum(lines.delivered - lines.loaded.count() for _, lines in files)
    quarantined = warehouse.replace(
        table_name, rejected, checks={"lines_add_up": F.count("*") == expected_count}
    )
    log.log(
        logging.WARNING if expected_count else logging.INFO,
        "%s: %d lines",
        table_name,
        expected_count,
    )
    return quarantined


def with_validated_lists(
    inputs: Inputs, warehouse: Warehouse, strict: bool = False
) -> Inputs:
    """Return the inputs with each CSV reference list filtered to its valid records.

    Rejected lines overwrite `rejected_list_lines`. The lists are maintained manually, so records
    with an invalid date or number are also rejected to avoid silent nulls. If `strict`, any
    rejected line raises an error. The result is valid only within the current scratch scope.
    """
    reference_lists = inputs.list_lines()
    _quarantine_rejected_lines(
        reference_lists, warehouse, "rejected_list_lines", strict
    )
    return inputs.using(**{name: lines.loaded for name, lines in reference_lists})


def load_sales(
    inputs: Inputs,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
    repair: bool = False,
) -> DataFrame:
    """Rebuild `national_sales` from valid lines and overwrite `rejected_sales_lines` with the rest.

    Neither table changes unless the loaded and rejected counts sum to the input line count. If
    `strict`, a malformed line fails the job before any write. With `repair`, lines with an
    unambiguous fix are loaded, and `repaired_sales_lines` stores their raw and repaired text.

    Return line counts by `source_table`, `status` and rejected text, along with the total
    `us_sales` of the loaded lines.
    """
    extracts = inputs.sales_lines()
    repair_logs = [
        schemas.empty_dataframe(warehouse.spark, schemas.TABLES[REPAIRED_LINES_TABLE])
    ]
    if repair:
        names = [name for name, _ in extracts]
        results = run_concurrently(
            warehouse.spark, [partial(repair_lines, lines) for _, lines in extracts]
        )
        extracts = [(name, lines) for name, (lines, _) in zip(names, results)]
        repair_logs += [
            df.withColumn("source_table", F.lit(name))
            for name, (_, df) in zip(names, results)
        ]

    def union_extracts(transform: Callable[[str, SortedLines], DataFrame]) -> DataFrame:
        dfs = (
            transform(name, lines).withColumn("source_table", F.lit(name))
            for name, lines in extracts
        )
        return union_all(list(dfs))

    rejected = _quarantine_rejected_lines(
        extracts, warehouse, "rejected_sales_lines", strict
    )
    if repair or warehouse.exists(REPAIRED_LINES_TABLE):
        warehouse.replace(REPAIRED_LINES_TABLE, union_all(repair_logs))
    loaded = union_extracts(lambda _, lines: lines.loaded.selectExpr("1 AS lines"))
    amounts = union_extracts(
        lambda name, lines: AMOUNT_EXTRACTORS[name](lines.loaded, rules)
    )
    warehouse.replace("national_sales", national_sales.sum_amounts(amounts))

    accepted = union_all([loaded, amounts]).withColumn("status", F.lit(LOADED))
    return (
        union_all([accepted, rejected.selectExpr("*", "1 AS lines")])
        .groupBy("source_table", "status", "raw_line")
        .agg(F.sum("lines").alias("line_count"), F.sum("amount").alias("us_sales"))
    )


def build_repair_report(warehouse: Warehouse) -> DataFrame:
    """Report the count and outcome of each distinct malformed line in the last load with repairs.

    `column_name` and `repaired_line` are null for lines that could not be repaired.
    """
    lines = union_all(
        [warehouse.read(REPAIRED_LINES_TABLE), warehouse.read("rejected_sales_lines")]
    )
    grouped = lines.groupBy(
        "source_table", "status", "raw_line", "column_name", "repaired_line"
    )
    return grouped.agg(F.count("*").alias("line_count"))
