"""Jobs that write and process claims bucketed by patient."""

from pyspark.sql import DataFrame

from therapyflow.jobs.references import with_stored_references
from therapyflow.operators import observation
from therapyflow.operators.skew import build_hot_key_predicate, num_tasks_by_rows
from therapyflow.plans import PatientClaimsPlan, TreatmentPlan
from therapyflow.rules import DEFAULT_RULES, Rules
from therapyflow.sources.by_patient import PatientClaims
from therapyflow.sources.inputs import Inputs
from therapyflow.sources.scratch import materialize, scratch_scope
from therapyflow.sources.warehouse import Warehouse


def store_patient_claims(
    inputs: Inputs, warehouse: Warehouse, buckets: int | None = None
) -> PatientClaims:
    """Overwrite `patient_claims` with the unmodified active rows of the current delivery.

    Each bucket is processed by a single task, so by default `buckets` scales with the row count.
    Hot keys (patient tokens that would fill half a bucket) are stored separately.
    """
    claims = TreatmentPlan(inputs).claims
    buckets = buckets or num_tasks_by_rows(claims)
    is_hot_key = build_hot_key_predicate(claims, ["hvid"], buckets)
    return PatientClaims.write(warehouse, claims, inputs.batch, buckets, is_hot_key)


def infer_observation_periods(
    warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild `observation_periods` from the stored claims using `rules.max_gap_days`."""
    patient_claims = PatientClaims.read(warehouse)
    periods = patient_claims.per_patient(
        lambda claims: observation.observation_periods(claims, rules)
    )
    with scratch_scope():
        periods = observation.with_open_period_flag(
            materialize(periods, "periods"), rules
        )
        return warehouse.replace(
            "observation_periods", periods, {"batch": patient_claims.batch}
        )


def compute_line_outcomes(
    inputs: Inputs, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild `line_outcomes` from stored claims and observation periods of the same delivery."""
    patient_claims = PatientClaims.read(warehouse)
    if warehouse.note("observation_periods")["batch"] != patient_claims.batch:
        raise ValueError(
            "the observation periods are of another delivery than the stored claims"
        )
    plan = PatientClaimsPlan(
        with_stored_references(inputs, warehouse), patient_claims, rules
    )
    with scratch_scope():
        # Materialize to keep the join out of the tasks that build the lines, which are the heaviest.
        lines = materialize(plan.patient_lines, "patient-lines")
        outcomes = observation.line_outcomes(
            lines, warehouse.read("observation_periods")
        )
        return warehouse.replace("line_outcomes", outcomes)
