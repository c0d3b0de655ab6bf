"""Reference implementations of the queries in plain DuckDB SQL, for documentation and tests.

The statements are deliberately brute-force: they enumerate every day, subset and month.
A file may read the input tables and, by file name, the results of other files.
"""

import re
from functools import cache
from importlib.resources import files

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements(name: str) -> dict[str, str]:
    """Return the SQL for a query and its transitive dependencies, in topological order."""
    sql_dir = files(__name__)
    sql = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for table_name in dict.fromkeys(_TABLE_NAME.findall(sql)):
        if table_name not in dependencies and (sql_dir / f"{table_name}.sql").is_file():
            dependencies |= statements(table_name)
    return dependencies | {name: sql}


def build_standalone_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in statements(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
