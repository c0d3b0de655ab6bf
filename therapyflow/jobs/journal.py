"""Post ledger changes to the sales journal and close quarters."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.operators.journal import due_entries, compute_period_totals
from therapyflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _total(column: str) -> str:
    return f"coalesce(sum({column}::decimal(38)), 0)"


def post_journal(warehouse: Warehouse, closed_through: str | None = None) -> DataFrame:
    """Append entries that reconcile `sales_journal` with `sales_ledger`, and return all entries.

    Quarters through `closed_through`, such as '2017 Q4', are closed first. They stay closed for
    all later postings; passing an earlier quarter raises an error. Each posting is one version,
    committed only if its entries sum to the change in total sales. Entries are computed against the
    journal itself, so an interrupted job is safe to retry and a no-op run creates no version.
    `journal_periods` is overwritten with the totals for each posting quarter.
    """
    table = warehouse.versioned("sales_journal")
    ledger = warehouse.read("sales_ledger")
    journal = table.read()
    previous_cutoff = table.latest_note().get("closed_through")
    cutoff = previous_cutoff if closed_through is None else closed_through
    entries = due_entries(journal, ledger, cutoff)
    if previous_cutoff is not None and cutoff < previous_cutoff:
        raise ValueError(
            f"quarters are closed through {previous_cutoff} and cannot be reopened"
        )

    balance_cents = int(ledger.selectExpr(_total("sales_cents")).first()[0])
    delta_cents = balance_cents - table.latest_note().get("balance_cents", 0)
    version = table.append(
        entries,
        {"closed_through": cutoff, "balance_cents": balance_cents},
        skip_empty=cutoff == previous_cutoff,
        checks={"entries_add_up": F.expr(f"{_total('cents')} = {delta_cents}BD")},
    )
    if version is not None:
        log.info(
            "posting %d has %d entries", version, table.measures(version)["row_count"]
        )
    warehouse.replace("journal_periods", compute_period_totals(table.read()))
    return table.read()
