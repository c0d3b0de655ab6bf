"""An append-only journal of allocated sales.

Every claim delivery reallocates sales between regimens, even in quarters that were already
reported. The journal is reconciled to the ledger by reversing and rebooking outdated balances.
Entries for a closed quarter are posted in the first open one, so closed quarters keep their totals.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.operators.allocation import BRAND_QUARTER_KEY, USAGE_KEY

ACCOUNT_KEY = [*BRAND_QUARTER_KEY, *USAGE_KEY, "biomarker"]


def next_quarter(quarter: str) -> str:
    """Return the next quarter, e.g. '2018 Q1' for '2017 Q4'. Raise ValueError on other formats."""
    if not (match := re.fullmatch(r"([0-9]{4}) Q([1-4])", quarter)):
        raise ValueError(f"{quarter!r} is no quarter like '2017 Q4'")
    year_offset, quarter_index = divmod(int(match[2]), 4)
    return f"{int(match[1]) + year_offset:04d} Q{quarter_index + 1}"


def compute_balances(journal: DataFrame) -> DataFrame:
    """Sum the journal entries per account into `sales_cents`, dropping zero balances."""
    balances = journal.groupBy(ACCOUNT_KEY).agg(F.sum("cents").alias("sales_cents"))
    return balances.filter("sales_cents != 0")


def due_entries(
    journal: DataFrame, ledger: DataFrame, closed_through: str | None
) -> DataFrame:
    """Compute the entries that reconcile the `journal` balances to `ledger`.

    An account without a balance gets a 'booking'. One with an incorrect balance gets a full
    'reversal' and a 'correction' for the ledger amount, unless that is 0. Keys are compared
    null-safely, null amounts count as 0, and ledger rows for the same account are summed.
    """
    combined = journal.selectExpr(
        *ACCOUNT_KEY, "cents AS held", "0L AS owed"
    ).unionByName(
        ledger.selectExpr(
            *ACCOUNT_KEY, "0L AS held", "coalesce(sales_cents, 0) AS owed"
        )
    )
    balances = combined.groupBy(ACCOUNT_KEY).agg(
        F.sum("held").alias("held"), F.sum("owed").alias("owed")
    )
    first_open_quarter = F.lit(
        None if closed_through is None else next_quarter(closed_through)
    )
    return (
        balances.filter("held != owed")
        .withColumn(
            "posting_quarter", F.greatest("calendar_quarter", first_open_quarter)
        )
        .selectExpr(
            *ACCOUNT_KEY,
            "posting_quarter",
            "stack(2, 'reversal', -held, if(held = 0, 'booking', 'correction'), owed)"
            " AS (entry_type, cents)",
        )
        .filter("cents != 0")
    )


def compute_period_totals(journal: DataFrame) -> DataFrame:
    """Sum current-period sales and prior-period adjustments by brand, tumor and posting quarter."""
    is_current_period = "calendar_quarter <=> posting_quarter"
    return journal.groupBy("analog", "tumor", "posting_quarter").agg(
        F.expr(f"sum(if({is_current_period}, cents, 0)) AS own_cents"),
        F.expr(f"sum(if({is_current_period}, 0, cents)) AS prior_period_cents"),
    )
