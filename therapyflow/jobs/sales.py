"""Sales ingestion, historical split and allocation jobs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.jobs.references import with_stored_references
from therapyflow.operators import (
    apportionment,
    calibration,
    national_sales,
    quality,
    spelling,
)
from therapyflow.operators.allocation import BRAND_QUARTER_KEY
from therapyflow.operators.skew import materialize_if_large, with_group_aggregates
from therapyflow.plans import MarketPlan, SalesPlan
from therapyflow.rules import DEFAULT_RULES, Rules
from therapyflow.sources.inputs import Inputs
from therapyflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest_sales(
    inputs: Inputs, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the national sales table with the sum of all extracts."""
    return warehouse.replace("national_sales", MarketPlan(inputs, rules).national_sales)


def split_historical_sales(
    inputs: Inputs, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the share change log, monthly uptake and historical sales tables.

    The model covers approvals from `rules.first_approval` through `rules.last_approval`.
    """
    plan = MarketPlan(inputs, rules, national_sales=warehouse.read("national_sales"))
    plan.change_log = warehouse.replace("share_change_log", plan.change_log)
    plan.monthly_uptake = warehouse.replace("monthly_uptake", plan.monthly_uptake)
    return warehouse.replace("historical_sales", plan.historical_sales)


def allocate_sales(
    inputs: Inputs,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the final sales table and the missing mechanism and split reconciliation reports.

    If `strict`, an ambiguous lookup key fails the job before it writes.
    """
    inputs = with_stored_references(inputs, warehouse)
    plan = SalesPlan(
        inputs,
        rules,
        regimen_table=warehouse.read("regimens"),
        national_sales=warehouse.read("national_sales"),
        historical_sales=warehouse.read("historical_sales"),
    )
    checks = [
        quality.check_sales_keys(plan.national_sales),
        quality.check_route_keys(inputs["routes"]),
        quality.check_mechanism_keys(inputs["mechanisms"]),
    ]
    quality.enforce_checks(checks, strict)

    plan.keep("attributed_sales")
    warehouse.replace_all(
        final_sales=plan.final_sales,
        missing_mechanisms=quality.missing_mechanisms(plan.attributed_sales),
        split_totals=quality.split_totals(plan.attributed_sales, plan.split_sales),
    )
    total_row = warehouse.read("split_totals").filter("is_total").first()
    log.log(
        logging.INFO if total_row.conserved else logging.WARNING,
        "sales before the multi-indication split: %.2f, after it: %.2f",
        total_row.sales_before,
        total_row.sales_after,
    )
    return warehouse.read("final_sales")


def build_sales_ledger(
    inputs: Inputs, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild `sales_ledger` from the stored regimens and the raw text of the sales extracts.

    The existing ledger is kept unless every brand and quarter reconciles to its national total.
    """
    inputs = with_stored_references(inputs, warehouse)
    treatment_days_df = SalesPlan(
        inputs, rules, regimen_table=warehouse.read("regimens")
    ).treatment_days
    sales_cents_df = national_sales.brand_sales_in_cents(
        inputs.wide_extracts(), inputs["sales_long"], rules
    )
    ledger_df = apportionment.sales_ledger(
        treatment_days_df, sales_cents_df, inputs["epi_split"]
    )
    ledger_df = materialize_if_large(ledger_df, "ledger")
    ledger_df = with_group_aggregates(
        ledger_df, BRAND_QUARTER_KEY, booked=F.sum("sales_cents")
    )
    checks = {"cents_add_up": F.expr("bool_and(booked <=> national_cents)")}
    return warehouse.replace("sales_ledger", ledger_df, checks=checks)


def calibrate_sales(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Overwrite `calibrated_sales` with the final sales calibrated to biomarker incidence shares."""
    calibrated_df = calibration.calibrate_to_incidence(
        warehouse.read("final_sales"), inputs["incidence"]
    )
    return warehouse.replace("calibrated_sales", calibrated_df)


def suggest_lookup_corrections(
    inputs: Inputs, warehouse: Warehouse, max_edits: int = 2
) -> DataFrame:
    """Overwrite `lookup_suggestions` with fuzzy matches for keys unmatched in the last refresh."""
    inputs = with_stored_references(inputs, warehouse)
    missing_df = warehouse.read("missing_mechanisms")
    national_df = warehouse.read("national_sales")
    approval_dfs = inputs["launches"], inputs["analog_ref"]
    required_keys_df = spelling.get_required_lookup_keys(
        missing_df, MarketPlan(inputs).entries, *approval_dfs
    )
    known_keys_df = spelling.listed_keys(
        inputs["mechanisms"], inputs["incidence"], national_df
    )
    return warehouse.replace(
        "lookup_suggestions",
        spelling.suggest_corrections(required_keys_df, known_keys_df, max_edits),
    )
