"""Write the manually maintained reference tables and sales extracts as CSV files, without Spark."""

import csv
from pathlib import Path

from tests.support.odd_tables import WIDE_SCHEMA
from therapyflow.sources import schemas
from therapyflow.sources.inputs import CODE_LISTS

# Spark's CSV representation of non-finite floats.
SPECIAL_NUMBERS = {"nan": "NaN", "inf": "Inf"}


def write_csv_file(path: Path, columns: list[str], rows: list[dict]) -> None:
    def format_value(value: object) -> object:
        return (
            SPECIAL_NUMBERS.get(str(value), value)
            if isinstance(value, float)
            else value
        )

    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        writer.writerows(
            [
                columns,
                *([format_value(row.get(name)) for name in columns] for row in rows),
            ]
        )


def write_csv_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    passthrough_tables = [
        "sales_long",
        "launches",
        "incidence",
        "uptake_curves",
        "epi_split",
    ]
    csv_tables = {name: tables[name] for name in passthrough_tables} | {
        "analog_ref": tables["analogs"],
        "routes": tables["analogs"],
        "mechanisms": tables["analogs"] + tables["launches"],
    }
    for code_system, name in CODE_LISTS.items():
        csv_tables[name] = [
            row for row in tables["code_ref"] if row["code_system"] == code_system
        ]
    for name, rows in csv_tables.items():
        write_csv_file(folder / f"{name}.csv", schemas.INPUTS[name].names, rows)
    for name, prefix in {"early": "sales_usd_mnf", "late": "usd_mnf"}.items():
        quarter_columns = [
            column for column in WIDE_SCHEMA.names if column.startswith(prefix)
        ]
        columns = ["product", "country", "pack_id", *quarter_columns]
        write_csv_file(
            folder / "sales_wide" / f"{name}.csv", columns, tables["sales_wide"]
        )
    return str(folder)
