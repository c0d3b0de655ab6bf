"""Detect multiline CSV records without reading each file sequentially.

The first and last lines of a multiline record have an odd number of quotes, and the lines between
have an even number. Each line with unbalanced quotes is therefore paired with the next such line.
If the span is not a valid record its lines stay separate, so a stray quote only affects one line.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.operators.skew import broadcast_if_small
from therapyflow.sources.scratch import materialize

# Chunk size in consecutive lines. One task pairs the lines with unbalanced quotes in each chunk.
STRETCH_LINES = 2**20
LINE = ["file", "line_no"]
START = ["file", "first_no"]


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a per-file `line_no`, using per-split offsets to avoid shuffling the text."""
    lines = materialize(
        lines.withColumn("place", F.monotonically_increasing_id()), "csv-text"
    )
    splits = lines.groupBy("file", "split").agg(
        F.count("*").alias("n"), F.min("place").alias("at")
    )
    running_count = F.sum("n").over(Window.partitionBy("file").orderBy("split"))
    offsets = splits.select(
        "file", "split", (running_count - F.col("n") - F.col("at")).alias("shift")
    )
    offsets = broadcast_if_small(materialize(offsets, "csv-splits"))
    return lines.join(offsets, ["file", "split"]).selectExpr(
        "file", "place + shift AS line_no", "value"
    )


def _find_multiline_spans(lines: DataFrame, max_lines: int) -> DataFrame:
    """Pair each unbalanced line (`first_no`) with the next one (`last_no`) within `max_lines`."""
    chunk_size = max(STRETCH_LINES, max_lines)
    current_chunk = f"line_no DIV {chunk_size}"
    first_chunk = f"(line_no - {max_lines}) DIV {chunk_size}"
    unbalanced_lines = lines.filter(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    ).selectExpr(*LINE, f"explode(sequence({first_chunk}, {current_chunk})) AS stretch")
    next_line_no = F.lead("line_no").over(
        Window.partitionBy("file", "stretch").orderBy("line_no")
    )
    return (
        unbalanced_lines.withColumn("last_no", next_line_no)
        .filter(f"stretch = {current_chunk} AND last_no - line_no < {max_lines}")
        .selectExpr("file", "line_no AS first_no", "last_no")
    )


def _drop_overlapping_records(records: DataFrame) -> DataFrame:
    """Drop overlaps, keeping the earlier record when one line ends it and starts the next."""
    record_ends = records.selectExpr("file", "last_no AS first_no")
    over_clause = "OVER (PARTITION BY file ORDER BY first_no)"
    overlaps = records.join(record_ends, START, "left_semi").selectExpr(
        *START,
        f"row_number() {over_clause} AS place",
        f"NOT first_no <=> lag(last_no) {over_clause} AS opens_chain",
    )
    chain_positions = overlaps.selectExpr(
        *START, f"place - max(if(opens_chain, place, 0)) {over_clause} AS link"
    )
    return records.join(chain_positions.filter("link % 2 = 0"), START, "left_anti")


def merge_multiline_records(
    lines: DataFrame, is_valid: Callable[[Column], Column], max_lines: int
) -> DataFrame:
    """Merge each valid multiline record into one row and pass other lines through unchanged.

    The result has the columns `file`, `value` (the text) and `lines` (the line count).

    The input must come directly from the reader, with each file split's start offset in `split`.
    Records are limited to `max_lines`, so that two distant stray quotes are not mistaken for one
    quoted value. Line endings within a record are normalized to line feeds.
    """
    lines = _add_line_numbers(lines)
    span_line_no = F.explode(F.sequence("first_no", "last_no")).alias("line_no")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"], "\n"
    )
    candidate_lines = materialize(
        _find_multiline_spans(lines, max_lines).select("*", span_line_no), "csv-spans"
    )
    lines_by_span = lines.join(broadcast_if_small(candidate_lines), LINE).groupBy(
        *START, "last_no"
    )
    valid_records = lines_by_span.agg(record_text.alias("value")).filter(
        is_valid(F.col("value"))
    )
    records = materialize(
        _drop_overlapping_records(materialize(valid_records, "csv-joined")),
        "csv-records",
    )
    merged_lines = materialize(records.select("file", span_line_no), "csv-taken")
    unmerged_lines = lines.join(broadcast_if_small(merged_lines), LINE, "left_anti")
    return unmerged_lines.selectExpr("file", "value", "1L AS lines").unionByName(
        records.selectExpr("file", "value", "last_no - first_no + 1 AS lines")
    )
