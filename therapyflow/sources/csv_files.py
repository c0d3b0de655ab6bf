"""Lossless CSV reading and writing.

The dialect is RFC 4180 with a header. An unquoted empty field is null and a quoted empty field is
an empty string. Whitespace, commas, quotes and line breaks inside values are preserved.
"""

import csv
import io
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from therapyflow.sources.files import Location, TemporaryFolder

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default `nullValue`, Spark also reads "" as null. This sentinel uses Unicode
# noncharacters, so that no real value matches it and only unquoted empty fields become null.
READ_OPTIONS = CSV_DIALECT | {"nullValue": "\ufdd0null\ufdd0", "mode": "FAILFAST"}
MAX_HEADER_BYTES = 2**16


def column_name(heading: str) -> str:
    """Normalize a column header to snake case, e.g. 'USD MNF ' becomes `usd_mnf`."""
    return "_".join(heading.lower().split())


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the raw column headers of a file, or of the first file under a folder."""
    file = Location(spark, path)
    while not file.is_file():
        if not (entries := file.names()):
            raise FileNotFoundError(f"{file} holds no CSV file")
        file = file / entries[0]
    text = file.head(MAX_HEADER_BYTES).decode("utf-8-sig", errors="replace")
    return next(filter(None, csv.reader(io.StringIO(text, newline=""))), [])


def resolve_column_positions(
    path: str, headers: list[str], schema: StructType, optional: Collection[str] = ()
) -> dict[str, int]:
    """Map each column of `schema` to its index in the `headers` of the files at `path`."""
    names = [column_name(header) for header in headers]
    expected = {column_name(field.name): field.name for field in schema}
    missing = [name for name in expected if name not in names and name not in optional]
    duplicates = [name for name in expected if names.count(name) > 1]
    if missing or duplicates:
        reason = (
            f"lacks the columns {missing}"
            if missing
            else f"repeats the columns {duplicates}"
        )
        raise ValueError(f"{path} {reason}")
    return {
        column: names.index(name) for name, column in expected.items() if name in names
    }


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional: Collection[str] = (),
    line_breaks: bool = True,
) -> DataFrame:
    """Read the columns of `schema` from a CSV file, or a folder of files with the same header.

    Columns are matched by `column_name` in any order, and extra columns are ignored. Duplicate
    columns, missing columns that are not `optional`, and values of the wrong type raise an error.

    With `line_breaks`, values may span lines, so files are not splittable and each is read by one
    task. Otherwise files are split across tasks, and a line break in a value raises an error.
    """
    headers = read_header(spark, path)
    names = [column_name(header) for header in headers]
    positions = resolve_column_positions(path, headers, schema, optional)
    fields_by_index = {index: schema[column] for column, index in positions.items()}

    read_schema, new_names = StructType(), []
    for index, (header, name) in enumerate(zip(headers, names)):
        field = fields_by_index.get(index, StructField(f"_{index}", StringType()))
        read_schema.add(
            header if name and name not in names[:index] else field.name, field.dataType
        )
        new_names.append(field.name)
    reader = spark.read.schema(read_schema).options(
        **READ_OPTIONS, multiLine=line_breaks
    )
    # With `enforceSchema` off, Spark validates the header of every file against the schema.
    df = reader.csv(str(path), enforceSchema=Location(spark, path).is_file()).toDF(
        *new_names
    )
    if not line_breaks:
        # Block filter pushdown and column pruning in the parser, which would hide malformed lines.
        df = df.select(F.inline(F.array(F.struct("*"))))
    return df.to(schema.toNullable())


def has_multiline_values(spark: SparkSession, path: str) -> bool:
    """Return whether any value spans lines, using a parallel scan for unbalanced quotes."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return spark.read.text(str(path)).filter(quote_count % 2 == 1).count() > 0


def _write_single_file(rows: DataFrame, path: str) -> None:
    folder = Location(rows.sparkSession, path)
    staging = TemporaryFolder(folder, "parts")
    try:
        rows.limit(0).write.options(**CSV_DIALECT).csv(str(staging), mode="append")
        (header_file,) = staging.names()
        rows.write.options(**CSV_DIALECT).csv(str(staging), mode="append", header=False)
        part_files = [
            header_file,
            *(name for name in staging.names() if name != header_file),
        ]
        merged_file = staging / "joined"
        merged_file.join_files([staging / name for name in part_files])
        merged_file.move_to(folder / header_file)
    finally:
        staging.remove()
    (folder / "_SUCCESS").write_bytes(b"")


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite the folder at `path` with `rows` as CSV. A failed write leaves it unchanged.

    Tasks write part files in parallel. With `single_file`, these are concatenated after one header.
    """
    write_fn = (
        partial(_write_single_file, rows)
        if single_file
        else rows.write.options(**CSV_DIALECT).csv
    )
    Location(rows.sparkSession, path).publish(write_fn)
