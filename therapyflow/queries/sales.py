"""Queries for sales allocation, exports and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from therapyflow.jobs.exports import export_pivot, export_sales
from therapyflow.jobs.intake import load_sales, build_repair_report
from therapyflow.jobs.journal import post_journal
from therapyflow.jobs.publishing import summarize_tumors
from therapyflow.jobs.refresh import Run, refresh
from therapyflow.jobs.sales import build_sales_ledger
from therapyflow.operators import (
    allocation,
    audits,
    calibration,
    comparisons,
    national_sales,
    quality,
    reports,
    spelling,
    uncertainty,
)
from therapyflow.operators.frames import union_all
from therapyflow.plans import SalesPlan
from therapyflow.queries import build_study_plan
from therapyflow.sources.warehouse import Warehouse


def _get_sales_plan_with_branches(
    spark: SparkSession, data_dir: str, **options
) -> SalesPlan:
    return build_study_plan(spark, data_dir, **options).keep_branches()


def _get_warehouse(spark: SparkSession, data_dir: str, **options) -> Warehouse:
    plan = _get_sales_plan_with_branches(spark, data_dir, **options)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace_all(
        national_sales=plan.national_sales, final_sales=plan.final_sales
    )
    return warehouse


def analog_treatment_days(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return treatment days per tracked brand, regimen, line and starting quarter."""
    return build_study_plan(spark, data_dir, **options).treatment_days


def share_of_days_sales(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Allocate each brand's quarterly sales to its regimens in proportion to treatment days."""
    plan = build_study_plan(spark, data_dir, **options).keep("national_sales")
    quality.enforce_checks([quality.check_sales_keys(plan.national_sales)])
    return plan.claim_based_sales


def calendar_spread_sales(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Allocate sales by treatment days in each calendar quarter rather than by starting quarter."""
    plan = build_study_plan(spark, data_dir, **options)
    return allocation.allocate_by_calendar_days(
        plan.lines, plan.brands, plan.brand_sales
    )


def combined_sales(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Combine claim-based and historical sales into one time series with a common schema."""
    return _get_sales_plan_with_branches(spark, data_dir, **options).combined_sales


def attributed_sales(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Enrich each sales row with its route of administration and mechanism of action."""
    plan = _get_sales_plan_with_branches(spark, data_dir, **options)
    routes = plan.inputs["routes"]
    mechanisms = plan.inputs["mechanisms"]
    quality.enforce_checks(
        [quality.check_route_keys(routes), quality.check_mechanism_keys(mechanisms)]
    )
    return plan.attributed_sales


def multi_indication_split(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Split the sales of multi-indication regimens by epidemiological proportions."""
    return _get_sales_plan_with_branches(spark, data_dir, **options).split_sales


def sales_export(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Export the labelled rows of the final sales table as one CSV file, and read it back."""
    return export_sales(_get_warehouse(spark, data_dir, **options))


def market_share_pivot(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Export average market share pivoted by quarter, and return the exported data unpivoted."""
    exported = export_pivot(_get_warehouse(spark, data_dir, **options), "market_share")
    return reports.unpivot_quarters(exported, "avg_market_share")


def sales_pivot(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Export average sales pivoted by quarter, and return the exported data unpivoted."""
    exported = export_pivot(_get_warehouse(spark, data_dir, **options), "sales")
    return reports.unpivot_quarters(exported, "avg_sales")


def peak_share_benchmarks(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute peak share and time to peak for each brand's regimen in a market."""
    return reports.peak_share_benchmarks(
        _get_sales_plan_with_branches(spark, data_dir, **options).exported_sales
    )


def mechanism_sales_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute yearly sales, share and growth of each mechanism of action within a tumor."""
    return reports.mechanism_trend(
        _get_sales_plan_with_branches(spark, data_dir, **options).exported_sales
    )


def reference_key_checks(
    spark: SparkSession, data_dir: str, strict: bool = False, **options
) -> DataFrame:
    """Check that each lookup table has one value per key. If `strict`, raise on harmful failures."""
    plan = build_study_plan(spark, data_dir, **options)
    checks = [
        quality.check_diagnosis_keys(plan.wordings),
        quality.check_supply_keys(plan.supply_reference),
        quality.check_regimen_keys(plan.approved_regimens),
        quality.check_sales_keys(plan.national_sales),
        quality.check_route_keys(plan.inputs["routes"]),
        quality.check_mechanism_keys(plan.inputs["mechanisms"]),
        quality.check_drug_code_keys(plan.inputs["ndc_ref"]),
        quality.check_incidence_keys(plan.inputs["incidence"]),
    ]
    if strict:
        quality.enforce_checks(checks, strict)
    return union_all(checks)


def missing_mechanisms(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return labelled sales keys that have no class in the mechanism lookup table."""
    return quality.missing_mechanisms(
        _get_sales_plan_with_branches(spark, data_dir, **options).attributed_sales
    )


def split_conservation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Check that the multi-indication split preserves per-tumor and overall sales totals."""
    plan = _get_sales_plan_with_branches(spark, data_dir, **options).keep(
        "attributed_sales"
    )
    return quality.split_totals(plan.attributed_sales, plan.split_sales)


def sales_reconciliation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Reconcile allocated against national sales to find unallocated or double-counted amounts."""
    plan = _get_sales_plan_with_branches(spark, data_dir, **options)
    return quality.reconcile_sales(plan.split_sales, plan.brand_sales)


def misread_sales_amounts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find amounts in the long extract that stripping minus signs and decimal points inflates."""
    return audits.find_misparsed_amounts(
        build_study_plan(spark, data_dir, **options).inputs["sales_long"]
    )


def repeated_history_sales(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find historical sales that are duplicated across tumors sharing a biomarker."""
    plan = build_study_plan(spark, data_dir, **options)
    return audits.find_duplicated_history(
        plan.historical_sales, plan.inputs["analog_ref"]
    )


def sales_extract_overlap(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the wide and long extracts over their six overlapping quarters."""
    plan = build_study_plan(spark, data_dir, **options)
    wide_extracts = plan.inputs.wide_extracts()
    long_extract = plan.inputs["sales_long"]
    return national_sales.compare_extract_overlap(
        wide_extracts, long_extract, plan.rules
    )


def sales_restatement(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare the current batch's sales and shares with those published from the previous batch."""
    current_plan = _get_sales_plan_with_branches(spark, data_dir, **options).keep(
        "historical_sales"
    )
    if (previous_batch := current_plan.inputs.previous_batch) is None:
        return comparisons.compare_restated_sales(
            current_plan.final_sales.limit(0), current_plan.final_sales
        )
    shared_tables = {
        "national_sales": current_plan.national_sales,
        "historical_sales": current_plan.historical_sales,
    }
    previous_plan = SalesPlan(
        current_plan.inputs.using(previous_batch), current_plan.rules, **shared_tables
    ).keep("regimen_table")
    return comparisons.compare_restated_sales(
        previous_plan.final_sales, current_plan.final_sales
    )


# SQL equivalent of `sales_restatement`, over `final_sales` and its previous version `old_sales`.
RESTATED_SALES_SQL = """
SELECT analog, calendar_quarter, tumor, biomarker, lot_tag,
       if(count(DISTINCT side) = 2, 'both', min(side)) AS found_in,
       sum(sales) FILTER (side = 'old') AS old_sales, sum(sales) FILTER (side = 'new') AS new_sales,
       sum(market_share) FILTER (side = 'old') AS old_share,
       sum(market_share) FILTER (side = 'new') AS new_share
FROM (SELECT 'old' AS side, * FROM old_sales UNION ALL SELECT 'new', * FROM final_sales)
WHERE origin = 'claims'
  AND calendar_quarter IN (SELECT calendar_quarter FROM old_sales WHERE origin = 'claims')
GROUP BY ALL
"""


def history_model_validation(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compare each brand's last modelled sales split with the split observed in claims."""
    return comparisons.compare_modelled_to_observed(
        _get_sales_plan_with_branches(spark, data_dir, **options).split_sales
    )


def tolerant_sales_load(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load the sales files, skipping malformed lines, and account for every input line."""
    plan = build_study_plan(spark, data_dir, **options)
    return load_sales(plan.inputs, Warehouse.temporary(spark), plan.rules)


def sales_line_repairs(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load the sales files with repair enabled and report the outcome for each malformed line."""
    plan = build_study_plan(spark, data_dir, **options)
    warehouse = Warehouse.temporary(spark)
    load_sales(plan.inputs, warehouse, plan.rules, repair=True)
    return build_repair_report(warehouse)


def results_publish(
    spark: SparkSession, data_dir: str, namespace: str = "therapyflow", **options
) -> DataFrame:
    """Run a refresh, publish its tables to a SQL namespace, and summarize them by tumor."""
    plan = build_study_plan(spark, data_dir, **options)
    refresh(
        Run(plan.inputs, Warehouse.temporary(spark), plan.rules, namespace=namespace)
    )
    return summarize_tumors(spark, namespace)


def sales_ledger(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Allocate each brand's quarterly sales to regimens and indications, exact to the cent."""
    plan = build_study_plan(spark, data_dir, **options)
    warehouse = Warehouse.temporary(spark)
    warehouse.replace("regimens", plan.regimen_table)
    return build_sales_ledger(plan.inputs, warehouse, plan.rules)


def sales_ledger_restatement(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Post the previous batch's ledger, close its quarters, then post the current batch's ledger."""
    plan = build_study_plan(spark, data_dir, **options)
    warehouse = Warehouse.temporary(spark)
    last_closed_quarter = None
    previous_batch = plan.inputs.previous_batch
    previous_inputs = (
        [] if previous_batch is None else [plan.inputs.using(previous_batch)]
    )
    for inputs in [*previous_inputs, plan.inputs]:
        warehouse.replace("regimens", SalesPlan(inputs, plan.rules).regimen_table)
        build_sales_ledger(inputs, warehouse, plan.rules)
        journal = post_journal(warehouse, last_closed_quarter)
        last_closed_quarter = journal.selectExpr("max(calendar_quarter)").first()[0]
    return journal


# SQL equivalent of `sales_ledger_restatement`, over `sales_ledger` and its previous version
# `old_ledger`.
LEDGER_RESTATEMENT_SQL = """
WITH earlier AS (
    SELECT analog, calendar_quarter, tumor, regimen, lot_tag, biomarker, sales_cents
    FROM old_ledger WHERE sales_cents <> 0
), later AS (
    SELECT * EXCLUDE (national_cents) FROM sales_ledger WHERE sales_cents <> 0
), entries AS (
    SELECT *, 'booking' AS entry_type, 1 AS version_key FROM earlier
    UNION ALL
    SELECT * REPLACE (-sales_cents AS sales_cents), 'reversal', 2
    FROM (FROM earlier EXCEPT FROM later)
    UNION ALL
    SELECT *, NULL, 2 FROM (FROM later EXCEPT FROM earlier)
), opening AS (
    SELECT max(4 * calendar_quarter[:4]::INT + calendar_quarter[-1]::INT) AS quarters FROM earlier
)
SELECT analog, calendar_quarter, tumor, regimen, lot_tag, biomarker,
       greatest(calendar_quarter, (SELECT concat(quarters // 4, ' Q', quarters % 4 + 1)
                                   FROM opening WHERE version_key = 2)) AS posting_quarter,
       coalesce(entry_type, if(count(*) OVER account > 1, 'correction', 'booking')) AS entry_type,
       sales_cents AS cents, version_key
FROM entries
WINDOW account AS (PARTITION BY analog, calendar_quarter, tumor, regimen, lot_tag, biomarker)
"""


def lookup_suggestions(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each unmatched lookup key with all reference keys within an edit distance of two."""
    plan = _get_sales_plan_with_branches(spark, data_dir, **options)
    inputs = plan.inputs
    missing_mechanism_keys = quality.missing_mechanisms(plan.attributed_sales)
    return spelling.suggest_corrections(
        spelling.get_required_lookup_keys(
            missing_mechanism_keys,
            plan.entries,
            inputs["launches"],
            inputs["analog_ref"],
        ),
        spelling.listed_keys(
            inputs["mechanisms"], inputs["incidence"], plan.national_sales
        ),
    )


def incidence_calibration(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Reallocate sales across biomarkers to match both brand totals and incidence shares."""
    plan = _get_sales_plan_with_branches(spark, data_dir, **options)
    return calibration.calibrate_to_incidence(
        plan.split_sales, plan.inputs["incidence"]
    )


def allocation_uncertainty(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the patient count and jackknife standard error for each claim-based sales figure."""
    plan = build_study_plan(spark, data_dir, **options).keep("labelled_runs")
    sales = plan.claim_based_sales
    return uncertainty.allocation_uncertainty(sales, plan.labelled_runs, plan.brands)
