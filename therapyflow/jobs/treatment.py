"""Cohort, claims and regimen jobs. Each reads the previous job's output table."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.jobs.references import with_stored_references
from therapyflow.operators import cohort, comparisons, quality
from therapyflow.operators.skew import is_large
from therapyflow.plans import CohortClaimsPlan, TreatmentPlan
from therapyflow.rules import DEFAULT_RULES, Rules
from therapyflow.sources.inputs import Inputs
from therapyflow.sources.warehouse import Warehouse


def append_cohort(
    inputs: Inputs, warehouse: Warehouse, run_name: str | None = None
) -> int | None:
    """Append the current delivery's cohort as the next version and return that version.

    If the cohort is empty, nothing is appended and None is returned. A named run is idempotent: it
    appends at most once, however often it is restarted.
    """
    table = warehouse.versioned("cohort")
    if run_name is not None and table.latest_note().get("run") == run_name:
        return table.last_version()
    inputs = with_stored_references(inputs, warehouse)
    cohort_df = TreatmentPlan(inputs).cohort.withColumn(
        "pt_batch_id", F.lit(inputs.batch)
    )
    return table.append(
        cohort_df, {"batch": inputs.batch, "run": run_name}, skip_empty=True
    )


def backfill_cohort(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Append a version for every delivery after the last one stored, and return all versions."""
    table = warehouse.versioned("cohort")
    last_batch = table.latest_note().get("batch")
    for batch in inputs.batches():
        if last_batch is None or batch > last_batch:
            append_cohort(inputs.using(batch), warehouse)
    return table.read()


def publish_cohort(warehouse: Warehouse, database: str | None = None) -> DataFrame:
    """Register the committed versions as the SQL table `cohort`, and query it for their sizes."""
    warehouse.register("cohort", database)
    published_df = warehouse.spark.table(f"{database}.cohort" if database else "cohort")
    return cohort.count_version_sizes(published_df)


def select_claims(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Overwrite `cohort_claims` with the current delivery's claims for the latest cohort version."""
    cohort_df = warehouse.versioned("cohort").latest()
    claims_df = cohort.cohort_claims(TreatmentPlan(inputs).claims, cohort_df)
    return warehouse.replace("cohort_claims", claims_df)


def _build_validated_regimens(
    inputs: Inputs,
    warehouse: Warehouse,
    claims_df: DataFrame,
    rules: Rules,
    strict: bool,
) -> DataFrame:
    plan = CohortClaimsPlan(
        with_stored_references(inputs, warehouse), rules, cohort_claims=claims_df
    )
    checks = [
        quality.check_diagnosis_keys(plan.wordings),
        quality.check_supply_keys(plan.supply_reference),
        quality.check_regimen_keys(plan.approved_regimens),
    ]
    quality.enforce_checks(checks, strict)
    if is_large(claims_df):
        plan.cohort_claims = cohort.drop_redundant_copies(
            claims_df, plan.keep("patients").patients
        )
    return plan.regimen_table


def _get_tumor_settings(inputs: Inputs) -> dict[str, list]:
    """Return the settings by tumor from the control table, which has one row per tumor in scope."""
    scope_df = inputs["tumor_scope"].select(
        "tumor_group", "min_reg_len", "new_lot_days"
    )
    return {tumor: thresholds for tumor, *thresholds in scope_df.collect()}


def build_regimens(
    inputs: Inputs,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the regimen table. If `strict`, a failed key check aborts before the write."""
    regimens_df = _build_validated_regimens(
        inputs, warehouse, warehouse.read("cohort_claims"), rules, strict
    )
    return warehouse.replace(
        "regimens", regimens_df, {"settings": _get_tumor_settings(inputs)}
    )


def refresh_tumors(
    inputs: Inputs,
    warehouse: Warehouse,
    tumors: Collection[str] | None = None,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the regimen partitions for `tumors`, and compare the stored table before and after.

    Defaults to the tumors whose control table row was changed, added or removed since they were
    last built. A new tumor requires running the cohort and claims jobs first. Files for all other
    tumors are left untouched, and an interrupted refresh changes nothing.
    """
    before_df = warehouse.read("regimens")
    settings = _get_tumor_settings(inputs)
    stored_settings = warehouse.note("regimens").get("settings", {})
    if tumors is None:
        tumors = [
            tumor
            for tumor in stored_settings | settings
            if stored_settings.get(tumor) != settings.get(tumor)
        ]
    if tumors := sorted(tumors):
        claims_df = warehouse.read("cohort_claims").filter(
            F.col("tumor_group").isin(tumors)
        )
        regimens_df = _build_validated_regimens(
            inputs, warehouse, claims_df, rules, strict
        )
        metadata = {
            "settings": stored_settings
            | {tumor: settings.get(tumor) for tumor in tumors}
        }
        warehouse.replace_parts("regimens", tumors, regimens_df, metadata)
    return comparisons.compare_regimen_tables(
        before_df, warehouse.read("regimens"), tumors
    )
