"""Permissive CSV parsing: every line is either loaded or quarantined verbatim.

Lines are validated independently and in parallel, so a malformed line cannot corrupt later ones.
If values may contain line breaks, each valid multiline record is first merged into a single line.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from therapyflow.sources import csv_files, schemas
from therapyflow.sources.csv_records import merge_multiline_records
from therapyflow.sources.observed import WriteObserver
from therapyflow.sources.scratch import materialize

LOADED, HEADER = "loaded", "header"
QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"(?![^,])'


@dataclass(frozen=True)
class LineLayout:
    """A file's column layout: `places` maps each column of `schema` to its index in `headings`."""

    headings: list[str]
    schema: StructType
    places: dict[str, int]

    def cells(self, line: Column) -> Column:
        """Parse a well-formed line into a struct of string fields `_0`, `_1` and so on."""
        raw_schema = schemas.columns(
            [f"_{index}" for index in range(len(self.headings))]
        )
        return F.from_csv(
            line, raw_schema.toDDL(), csv_files.READ_OPTIONS | {"mode": "PERMISSIVE"}
        )

    def written(self, cells: Column) -> dict[str, Column]:
        return {name: cells[f"_{index}"] for name, index in self.places.items()}

    def typed(self, cells: Column) -> dict[str, Column]:
        raw = self.written(cells)
        return {
            f.name: raw.get(f.name, F.lit(None)).try_cast(f.dataType)
            for f in self.schema
        }


@dataclass(frozen=True)
class SortedLines:
    """Parse result: `loaded` rows, `rejected` lines and the count of `delivered` data lines.

    A rejected line has its `file`, its `raw_line` without the line ending, and a `status`:
    'too_many' or 'too_few' for a wrong field count, 'bad_quote' for a quote that does not enclose
    a whole field, or 'bad_value' for a value that cannot be cast to its column's type.
    """

    loaded: DataFrame
    rejected: DataFrame
    delivered: int
    layout: LineLayout | None = None

    @classmethod
    def of_table(cls, df: DataFrame) -> "SortedLines":
        """Wrap a DataFrame from a non-text source, which has no malformed lines to reject."""
        empty_df = schemas.empty_dataframe(
            df.sparkSession, schemas.columns("file status raw_line")
        )
        return cls(df, empty_df, df.count())


def _classify_line(line: Column, num_fields: int) -> Column:
    delimiters = F.regexp_replace(line, f'{QUOTED_FIELD_PATTERN}|[^,"]++', "")
    return (
        F.when(delimiters == "," * (num_fields - 1), LOADED)
        .when(delimiters.contains('"'), "bad_quote")
        .when(F.length(delimiters) >= num_fields, "too_many")
        .otherwise("too_few")
    )


def sort_lines(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional: Collection[str] = (),
    max_lines: int = 1,
    check_types: bool = False,
) -> SortedLines:
    """Parse a CSV file, or a folder of files with the same header, and materialize the result.

    Columns are matched as in `read_csv`. A record is loaded as is if it spans at most `max_lines`
    and its field count matches the header. Values that fail to cast become null, or reject the
    record if `check_types` is set. Blank lines have too few fields. Repeated headers, as in
    concatenated files, are skipped, and a file without the header raises an error.
    """
    headers = [
        text.replace("\r\n", "\n") for text in csv_files.read_header(spark, path)
    ]
    layout = LineLayout(
        headers,
        schema,
        csv_files.resolve_column_positions(path, headers, schema, optional),
    )
    line = F.col("value")
    cells = F.col("cells")
    status = F.col("status")
    header_struct = F.struct(
        *[F.lit(text or None).alias(f"_{i}") for i, text in enumerate(headers)]
    )
    raw = layout.written(cells)
    typed = layout.typed(cells)
    cast_failures = F.array(
        *[raw[name].isNotNull() & typed[name].isNull() for name in raw]
    )

    observer = WriteObserver()
    metadata_cols = [
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
    ]
    text_df = observer.attach(
        spark.read.text(str(path)).selectExpr("value", "1L AS lines", *metadata_cols)
    )
    if max_lines > 1:
        text_df = merge_multiline_records(
            text_df,
            lambda record: _classify_line(record, len(headers)) == LOADED,
            max_lines,
        )
    parsed_df = text_df.withColumns(
        {"status": _classify_line(line, len(headers)), "cells": layout.cells(line)}
    )
    final_status = (
        F.when(status != LOADED, status)
        .when(cells == header_struct, HEADER)
        .when(F.lit(check_types) & F.array_contains(cast_failures, True), "bad_value")
        .otherwise(LOADED)
    )
    lines = parsed_df.withColumn("status", final_status).select(
        "file",
        "status",
        F.when(status != LOADED, line).alias("raw_line"),
        F.struct(*[value.alias(name) for name, value in typed.items()]).alias("row"),
        (F.col("lines") - (status != HEADER).cast("long")).alias("uncounted"),
    )
    lines = materialize(lines, "csv-lines")

    file_stats = lines.groupBy("file").agg(
        F.bool_or(status == HEADER).alias("has_header"),
        F.sum("uncounted").alias("uncounted"),
    )
    excluded_count, headerless_file = file_stats.selectExpr(
        "sum(uncounted)", "min(if(has_header, NULL, file))"
    ).first()
    if headerless_file is not None:
        raise ValueError(
            f"{headerless_file} lacks the header of the other files in {path}"
        )
    return SortedLines(
        lines.filter(status == LOADED).select("row.*"),
        lines.filter(~status.isin(LOADED, HEADER)).select("file", "status", "raw_line"),
        observer.measures()["row_count"] - excluded_count,
        layout,
    )
