"""Test the full pipeline on dirty, skewed tables, forcing the code paths for large inputs."""

import pytest

from tests.support.frames import assert_df_equal
from therapyflow import Inputs
from therapyflow.operators import (
    combinations,
    comparisons,
    deliveries,
    journeys,
    launches,
    national_sales,
    persistence,
    quality,
    reports,
    uncertainty,
)
from therapyflow.plans import SalesPlan

pytestmark = pytest.mark.usefixtures("as_if_large")

# Plan stages in dependency order, mapped to the names of their reference SQL queries.
STAGES = {
    "cohort_claims": "claims_selection",
    "patients": "patient_indication",
    "product_claims": "product_claims",
    "episodes": "drug_episodes",
    "merged_episodes": "merged_drug_episodes",
    "runs": "regimen_runs",
    "matches": "regimen_match",
    "lines": "line_of_therapy",
    "patient_lines": "patient_lines",
    "regimen_table": "regimen_output",
    "national_sales": "national_sales",
    "entries": "launch_entries",
    "entry_shares": "entry_shares",
    "change_log": "share_change_log",
    "curves": "stretched_curves",
    "monthly_uptake": "monthly_uptake",
    "historical_sales": "historical_sales",
    "attributed_sales": "attributed_sales",
    "final_sales": "final_sales",
}
REPORTS = {
    "claim_batch_profile": lambda plan: deliveries.profile_batches(
        plan.feeds, plan.inputs.batch
    ),
    "claim_batch_changes": lambda plan: deliveries.diff_batches(
        plan.feeds, *plan.inputs.batches()[-2:]
    ),
    "unmatched_regimens": lambda plan: journeys.unmatched_regimens(plan.matches),
    "treatment_sequences": lambda plan: journeys.treatment_sequences(
        plan.patient_lines
    ),
    "monthly_patient_share": lambda plan: journeys.monthly_patient_share(plan.lines),
    "frequent_drug_combinations": lambda plan: combinations.find_frequent_combinations(
        plan.runs, plan.approvals
    ),
    "launch_calendar": lambda plan: launches.launch_calendar(plan.entries),
    "order_of_entry_shares": lambda plan: reports.order_of_entry_shares(
        plan.market_sales_shares, plan.entry_shares
    ),
    "mechanism_sales_trend": lambda plan: reports.mechanism_trend(plan.exported_sales),
    "sales_reconciliation": lambda plan: quality.reconcile_sales(
        plan.final_sales, plan.brand_sales
    ),
    "code_list_audit": lambda plan: deliveries.audit_code_lists(
        plan.claims, plan.inputs["code_catalog"], plan.code_lists, plan.inputs.batch
    ),
    "claim_completeness": lambda plan: deliveries.compute_month_completeness(
        plan.feeds, plan.inputs.batch
    ),
    "sales_extract_overlap": lambda plan: national_sales.compare_extract_overlap(
        plan.inputs.wide_extracts(), plan.inputs["sales_long"]
    ),
    "product_adherence": lambda plan: persistence.first_year_adherence(
        plan.service_days, plan.patients
    ),
    "history_model_validation": lambda plan: comparisons.compare_modelled_to_observed(
        plan.final_sales
    ),
    "allocation_uncertainty": lambda plan: uncertainty.allocation_uncertainty(
        plan.claim_based_sales, plan.lines, plan.brands
    ),
}


@pytest.fixture(scope="module")
def plan(spark, odd_dir):
    return SalesPlan(Inputs(spark, odd_dir))


@pytest.mark.parametrize("stage", STAGES)
def test_stage_matches_reference_sql(plan, odd_expected, stage):
    expected_table = odd_expected[STAGES[stage]]
    assert expected_table.num_rows > 0
    assert_df_equal(
        getattr(plan.keep(stage), stage).select(*expected_table.column_names),
        expected_table,
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(plan, odd_expected, name):
    assert_df_equal(REPORTS[name](plan), odd_expected[name])
