"""Setup job that loads the reference tables."""

from functools import partial

from pyspark.sql import DataFrame

from therapyflow.concurrency import run_concurrently
from therapyflow.operators.frames import union_all
from therapyflow.plans import TreatmentPlan
from therapyflow.rules import DEFAULT_RULES, Rules
from therapyflow.sources.inputs import Inputs
from therapyflow.sources.warehouse import Warehouse

REFERENCE_KEYS = {
    "ndc_ref": "code",
    "hcpcs_ref": "code",
    "icd_ref": "code",
    "analog_ref": "analog_brand_name",
    "dos_ref": "product_name",
}


def load_references(
    inputs: Inputs, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> None:
    """Write the code lists, approved regimens and supply defaults, and create the result tables.

    The lists are written exactly as supplied. Existing result tables keep their data.
    """
    supply_df = TreatmentPlan(inputs, rules).supply_reference
    metadata = {"derived": inputs.get("dos_ref") is None}
    reference_dfs = {name: inputs[name] for name in REFERENCE_KEYS if name != "dos_ref"}
    write_supply = partial(warehouse.replace, "dos_ref", supply_df, metadata)
    run_concurrently(
        inputs.spark, [write_supply, partial(warehouse.replace_all, **reference_dfs)]
    )
    warehouse.versioned("cohort").create()
    warehouse.create("cohort_claims")
    warehouse.create("regimens")


def with_stored_references(inputs: Inputs, warehouse: Warehouse) -> Inputs:
    """Override the inputs with any reference tables already loaded into the warehouse.

    A supply reference in the inputs takes precedence over the stored one. A stored one that was
    derived from the setup job's rules is always ignored, so that the current job's rules apply.
    """
    stored = set(
        filter(warehouse.exists, REFERENCE_KEYS.keys() & warehouse.root.names())
    )
    if "dos_ref" in stored:
        if (
            warehouse.note("dos_ref").get("derived")
            or inputs.get("dos_ref") is not None
        ):
            stored.remove("dos_ref")
    return (
        inputs.using(**{name: warehouse.read(name) for name in stored})
        if stored
        else inputs
    )


def summarize_references(warehouse: Warehouse) -> DataFrame:
    """Return the row, distinct row and distinct key counts of each stored reference table."""
    count_dfs = [
        warehouse.read(name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "count(DISTINCT struct(*)) AS distinct_rows",
            f"count(DISTINCT {key}) AS distinct_keys",
        )
        for name, key in REFERENCE_KEYS.items()
    ]
    return union_all(count_dfs)
