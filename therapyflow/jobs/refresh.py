"""Job registry and the refresh pipeline, which runs jobs in order from raw inputs to exports."""

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from therapyflow.concurrency import run_concurrently
from therapyflow.jobs import patients, sales, treatment
from therapyflow.jobs.deliveries import merge_claims, merge_regimens, quarantine_claims
from therapyflow.jobs.exports import export_pivot, export_sales, read_export
from therapyflow.jobs.intake import load_sales, with_validated_lists
from therapyflow.jobs.journal import post_journal
from therapyflow.jobs.publishing import publish_results
from therapyflow.jobs.references import load_references
from therapyflow.rules import Rules
from therapyflow.sources.files import Location
from therapyflow.sources.inputs import Inputs
from therapyflow.sources.schemas import SALES_EXPORT_SCHEMA
from therapyflow.sources.scratch import scratch_scope
from therapyflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """Inputs, warehouse and options passed to every job.

    If `strict`, a failed key check fails its job. `name` distinguishes otherwise identical runs.
    If `tolerant`, malformed records in sales files and lists are quarantined. With `repair`,
    malformed sales records are repaired where that is safe, and quarantined otherwise. A refresh
    publishes its results to the SQL `namespace`, if set. `tumors` selects what `tumor_refresh`
    rebuilds, and `closed_through` is the last quarter closed to `sales_journal` postings.
    """

    inputs: Inputs
    warehouse: Warehouse
    rules: Rules = field(default_factory=Rules)
    strict: bool = False
    name: str | None = None
    single_file: bool = True
    tolerant: bool = False
    namespace: str | None = None
    tumors: list[str] | None = None
    closed_through: str | None = None
    repair: bool = False


def _with_validated_inputs(run: Run) -> Run:
    if not run.tolerant:
        return run
    return replace(
        run, inputs=with_validated_lists(run.inputs, run.warehouse, run.strict)
    )


def _ingest_sales(run: Run) -> DataFrame:
    if run.tolerant or run.repair:
        return load_sales(run.inputs, run.warehouse, run.rules, run.strict, run.repair)
    return sales.ingest_sales(run.inputs, run.warehouse, run.rules)


REFRESH_JOBS: dict[str, Callable[[Run], object]] = {
    "load_reference_tables": lambda run: load_references(
        run.inputs, run.warehouse, run.rules
    ),
    "sales_ingest": _ingest_sales,
    "patient_selection": lambda run: treatment.append_cohort(
        run.inputs, run.warehouse, run.name
    ),
    "claims_selection": lambda run: treatment.select_claims(run.inputs, run.warehouse),
    "regimen_output": lambda run: treatment.build_regimens(
        run.inputs, run.warehouse, run.rules, run.strict
    ),
    "historical_sales_split": lambda run: sales.split_historical_sales(
        run.inputs, run.warehouse, run.rules
    ),
    "sales_allocation": lambda run: sales.allocate_sales(
        run.inputs, run.warehouse, run.rules, run.strict
    ),
    "sales_export": lambda run: export_sales(run.warehouse, run.single_file),
    "market_share_pivot": lambda run: export_pivot(
        run.warehouse, "market_share", run.single_file
    ),
    "sales_pivot": lambda run: export_pivot(run.warehouse, "sales", run.single_file),
}
# Jobs at which a refresh forks into parallel chains. No chain reads another chain's output.
PARALLEL_JOB_CHAINS = {
    "patient_selection": [
        ["patient_selection", "claims_selection", "regimen_output"],
        ["historical_sales_split"],
    ],
    "market_share_pivot": [["market_share_pivot"], ["sales_pivot"]],
}
JOBS = REFRESH_JOBS | {
    "cohort_backfill": lambda run: treatment.backfill_cohort(run.inputs, run.warehouse),
    "claim_quarantine": lambda run: quarantine_claims(run.inputs, run.warehouse),
    "claims_upsert": lambda run: merge_claims(run.inputs, run.warehouse),
    "regimen_merge": lambda run: merge_regimens(run.inputs, run.warehouse, run.rules),
    "tumor_refresh": lambda run: treatment.refresh_tumors(
        run.inputs, run.warehouse, run.tumors, run.rules, run.strict
    ),
    "patient_claims": lambda run: patients.store_patient_claims(
        run.inputs, run.warehouse
    ),
    "observation_periods": lambda run: patients.infer_observation_periods(
        run.warehouse, run.rules
    ),
    "line_outcomes": lambda run: patients.compute_line_outcomes(
        run.inputs, run.warehouse, run.rules
    ),
    "sales_ledger": lambda run: sales.build_sales_ledger(
        run.inputs, run.warehouse, run.rules
    ),
    "sales_journal": lambda run: post_journal(run.warehouse, run.closed_through),
    "incidence_calibration": lambda run: sales.calibrate_sales(
        run.inputs, run.warehouse
    ),
    "lookup_suggestions": lambda run: sales.suggest_lookup_corrections(
        run.inputs, run.warehouse
    ),
}
# The output table whose metrics are reported for each main job.
MAIN_TABLES = {
    "sales_ingest": "national_sales",
    "patient_selection": "cohort",
    "claims_selection": "cohort_claims",
    "regimen_output": "regimens",
    "historical_sales_split": "historical_sales",
    "sales_allocation": "final_sales",
}


def run_job(name: str, run: Run) -> None:
    """Run one of `JOBS`. Sales ingest reads no lists, so it leaves their validation report as is."""
    with scratch_scope():
        JOBS[name](run if name == "sales_ingest" else _with_validated_inputs(run))


def _get_run_config(run: Run) -> dict:
    """Return all that determines a run's results, JSON round-tripped to match stored metadata."""
    config = {
        "name": run.name,
        "delivery": run.inputs.batch,
        "inputs": run.inputs.fingerprint(),
        "rules": asdict(run.rules),
        "options": {
            opt: getattr(run, opt)
            for opt in ("strict", "single_file", "tolerant", "repair")
        },
    }
    return json.loads(json.dumps(config, default=str))


def _start_or_resume_run(run: Run) -> int:
    """Return the run number. Only the latest run can resume, as it may have replaced any table."""
    runs_dir = run.warehouse.root / "runs"
    config = _get_run_config(run)
    run_numbers = [
        int(name.removesuffix(".json"))
        for name in runs_dir.names()
        if name.endswith(".json")
    ]
    latest_run = max(run_numbers, default=0)
    if latest_run:
        previous_config = (runs_dir / f"{latest_run}.json").read_note()
        changed_keys = [key for key in config if config[key] != previous_config[key]]
        if not changed_keys:
            return latest_run
        if run.name is not None and "name" not in changed_keys:
            raise ValueError(
                f"run {run.name!r} was begun with other {', '.join(changed_keys)}"
            )
        log.info("redoing all jobs, as these have changed: %s", ", ".join(changed_keys))
    (runs_dir / f"{latest_run + 1}.json").write_note(config)
    return latest_run + 1


def _get_pending_jobs(job_names: Iterable[str], notes: Location) -> list[str]:
    return [name for name in job_names if not (notes / f"{name}.json").exists()]


def _run_pending_jobs(chain: list[str], run: Run, notes: Location) -> None:
    for name in _get_pending_jobs(chain, notes):
        log.info("%s: running", name)
        with scratch_scope():
            REFRESH_JOBS[name](run)
        (notes / f"{name}.json").write_note({})


def refresh(run: Run) -> DataFrame:
    """Run the refresh jobs still pending for this run, and return `summarize_results`.

    Restarting a run skips its completed jobs. If the delivery, any input, the rules or the options
    have changed, all jobs are rerun; a named run raises an error instead.
    Results are published to `run.namespace` only after all jobs have completed.
    """
    inputs = run.inputs.listed_anew()
    run = replace(run, inputs=inputs.using(inputs.batch))
    run_number = _start_or_resume_run(run)
    run = replace(run, name=f"refresh-{run_number}")
    markers_dir = run.warehouse.root / "runs" / str(run_number)
    if pending := _get_pending_jobs(REFRESH_JOBS, markers_dir):
        with scratch_scope():
            run = _with_validated_inputs(run)
            for name in pending:
                chains = PARALLEL_JOB_CHAINS.get(name, [[name]])
                run_concurrently(
                    inputs.spark,
                    [
                        partial(_run_pending_jobs, chain, run, markers_dir)
                        for chain in chains
                    ],
                )
    if run.namespace is not None:
        publish_results(run.warehouse, run.namespace)
    return summarize_results(run.warehouse)


def summarize_results(warehouse: Warehouse) -> DataFrame:
    """Return each main job's output row count and its total sales or days.

    Table metrics were collected at write time. Only the export is read again.
    """
    table_metrics = [
        {"job": job} | warehouse.measures(name) for job, name in MAIN_TABLES.items()
    ]
    export_metrics_df = read_export(warehouse, "sales", SALES_EXPORT_SCHEMA).selectExpr(
        "'sales_export' AS job", "count(*) AS row_count", "sum(sales) AS total"
    )
    table_metrics_df = warehouse.spark.createDataFrame(
        table_metrics, "job string, row_count long, total double"
    )
    return table_metrics_df.unionByName(export_metrics_df)
