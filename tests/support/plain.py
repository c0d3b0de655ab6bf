"""Compute expected results by running the library's reference SQL in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa

from therapyflow.queries.sql import statements


class ReferenceSql:
    """Reference query results for a directory of input tables, looked up by name and cached."""

    def __init__(self, folder: str) -> None:
        self.database = duckdb.connect(config={"threads": 2})
        for path in Path(folder).glob("*.parquet"):
            self.database.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"FROM {name}", name)

    def query(self, sql: str, *dependencies: str) -> pa.Table:
        """Materialize the named dependencies, then run `sql` against them and the input tables."""
        for name in dependencies:
            for table_name, statement in statements(name).items():
                self.database.execute(
                    f"CREATE TABLE IF NOT EXISTS {table_name} AS {statement}"
                )
        return pa.table(self.database.sql(sql))
