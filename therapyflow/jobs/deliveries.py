"""Jobs that validate a delivery or merge it into a persistent table."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.jobs.references import with_stored_references
from therapyflow.operators import deliveries
from therapyflow.operators.claims import filter_batch
from therapyflow.plans import TreatmentPlan
from therapyflow.rules import DEFAULT_RULES, Rules
from therapyflow.sources.fingerprints import fingerprint
from therapyflow.sources.inputs import Inputs
from therapyflow.sources.scratch import materialize, scratch_scope
from therapyflow.sources.warehouse import Warehouse

REGIMEN_RUN_KEY = ["hvid", "regimen_start"]


def quarantine_claims(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Split the current claims into accepted and quarantine tables, and return the latter."""
    flagged_claims = deliveries.with_rejection_reasons(TreatmentPlan(inputs).claims)
    warehouse.replace_all(
        accepted_claims=flagged_claims.filter("reasons IS NULL"),
        quarantined_claims=flagged_claims.filter("reasons IS NOT NULL"),
    )
    return warehouse.read("quarantined_claims")


def fingerprint_recent_deliveries(
    feeds: DataFrame, last_applied: dict[str, list[str]]
) -> DataFrame:
    """Compute a `content` fingerprint per feed and delivery, starting at the last applied one."""
    for source, (batch_id, _) in last_applied.items():
        feeds = feeds.filter(
            (F.col("source") != source) | (F.col("pt_batch_id") >= batch_id)
        )
    return feeds.groupBy("pt_batch_id", "source").agg(
        fingerprint(feeds.columns).alias("content")
    )


def merge_claims(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Upsert pending deliveries into `standing_claims`, oldest first.

    Each version's metadata records the last delivery of each feed and a fingerprint of its rows.
    This picks up pharmacy claims that arrive after the medical claims, as well as additions or
    corrections to the last delivery. An unchanged redelivery does not create a new version.
    """
    table = warehouse.versioned("standing_claims")
    feeds = TreatmentPlan(inputs).feeds
    last_applied = table.latest_note()
    pending = defaultdict(dict)
    for batch_id, source, content_hash in fingerprint_recent_deliveries(
        feeds, last_applied
    ).collect():
        if [batch_id, content_hash] != last_applied.get(source):
            pending[batch_id][source] = [batch_id, content_hash]
    for batch_id, source_updates in sorted(pending.items()):
        delivery = filter_batch(feeds, batch_id).filter(
            feeds["source"].isin(*source_updates)
        )
        last_applied |= source_updates
        with scratch_scope():
            table.append(
                deliveries.upsert_delivery(table.latest(), delivery), last_applied
            )
    return table.latest()


def merge_regimens(
    inputs: Inputs, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge the current delivery into the patient-level regimen table and return a change report.

    The merged table is committed last, as a new version, so an interrupted merge leaves the previous
    version active and is safe to retry. `patient_regimen_changes` holds the report from the last
    merge that made changes.
    """
    table = warehouse.versioned("patient_regimens")
    inputs = with_stored_references(inputs, warehouse)
    existing = table.latest()
    changes = deliveries.diff_rows(
        existing, TreatmentPlan(inputs, rules).labelled_runs, REGIMEN_RUN_KEY
    )
    changes = materialize(changes, "regimen-changes")
    report = changes.selectExpr(
        *REGIMEN_RUN_KEY,
        "action",
        "old.regimen AS old_regimen",
        "old.regimen_days AS old_days",
        "old.lot AS old_lot",
        "new.regimen AS new_regimen",
        "new.regimen_days AS new_days",
        "new.lot AS new_lot",
    )
    if not changes.isEmpty():
        warehouse.replace("patient_regimen_changes", report)
        table.append(
            deliveries.apply_changes(existing, changes, REGIMEN_RUN_KEY),
            {"batch": inputs.batch},
        )
    return report
