"""Export the final sales table to CSV. Each job reads its output back and returns it.

Exports have one row per brand, use and quarter, with no patient-level data. By default each is a
single file for use in spreadsheets; `single_file=False` writes one file per task instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from therapyflow.operators import reports
from therapyflow.sources.csv_files import has_multiline_values, read_csv, write_csv
from therapyflow.sources.warehouse import Warehouse


def _build_export_rows(warehouse: Warehouse) -> DataFrame:
    return reports.select_export_rows(
        warehouse.read("final_sales"), warehouse.read("national_sales")
    )


def read_export(warehouse: Warehouse, name: str, schema: StructType) -> DataFrame:
    """Read `exports/<name>`. Files are split across tasks unless they contain multiline values."""
    spark = warehouse.spark
    path = warehouse.export_path(name)
    return read_csv(spark, path, schema, line_breaks=has_multiline_values(spark, path))


def _write_export(
    warehouse: Warehouse, name: str, df: DataFrame, single_file: bool
) -> DataFrame:
    write_csv(df, warehouse.export_path(name), single_file)
    return read_export(warehouse, name, df.schema)


def export_sales(warehouse: Warehouse, single_file: bool = True) -> DataFrame:
    """Overwrite `exports/sales` with labelled rows through the last quarter with national sales."""
    return _write_export(warehouse, "sales", _build_export_rows(warehouse), single_file)


def export_pivot(
    warehouse: Warehouse, measure: str, single_file: bool = True
) -> DataFrame:
    """Overwrite `exports/<measure>_pivot` with average 'sales' or 'market_share' per quarter."""
    pivoted = reports.pivot_quarters(_build_export_rows(warehouse), measure)
    return _write_export(warehouse, f"{measure}_pivot", pivoted, single_file)
