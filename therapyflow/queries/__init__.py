"""Query entry points, each called as `query(spark, data_dir)` on a directory of Parquet tables.

Extra `options` are passed to `build_study_plan` to select other rules, another batch or CSV input.
Queries that wrap a job run it in a temporary warehouse and return its output; to persist the
tables, use `therapyflow.jobs`. The `sql` package has plain SQL equivalents of the exact queries.
"""

from pyspark.sql import SparkSession

from therapyflow.plans import SalesPlan
from therapyflow.rules import DEFAULT_RULES, Rules
from therapyflow.sources.inputs import Inputs


def build_study_plan(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, **inputs
) -> SalesPlan:
    """Build the plan for all results. `inputs` are extra arguments to `Inputs`, such as `batch`."""
    return SalesPlan(Inputs(spark, data_dir, **inputs), rules)
