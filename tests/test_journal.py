"""Test that the append-only journal tracks ledger changes without modifying posted entries."""

import random
from collections import Counter

import duckdb
import pyarrow.compute as pc
import pytest

from tests.support.frames import assert_df_equal, table, values
from therapyflow.cli import main
from therapyflow.jobs import journal as job
from therapyflow.jobs.journal import post_journal
from therapyflow.jobs.retention import find_superseded_folders
from therapyflow.operators.journal import (
    ACCOUNT_KEY,
    compute_balances,
    due_entries,
    next_quarter,
)
from therapyflow.queries.sales import LEDGER_RESTATEMENT_SQL, sales_ledger_restatement
from therapyflow.sources.observed import FailedCheckError

ENTRY_COLUMNS = [
    "version_key",
    "calendar_quarter",
    "regimen",
    "posting_quarter",
    "entry_type",
    "cents",
]


def write_ledger(warehouse, rows: list[tuple]) -> None:
    """Overwrite the ledger with (quarter, regimen, cents) rows, leaving other account keys null."""
    records = [
        dict(zip(["calendar_quarter", "regimen", "sales_cents"], row)) for row in rows
    ]
    warehouse.replace("sales_ledger", table(warehouse.spark, "sales_ledger", records))


def test_closed_quarter_changes_post_to_first_open_quarter(spark, odd_dir, warehouse):
    closed_qtr, open_qtr = "2017 Q4", "2018 Q2"
    write_ledger(
        warehouse,
        [(closed_qtr, "a", 70), (closed_qtr, "b", 30), (closed_qtr, "same", 5)],
    )
    post_journal(warehouse)
    revised = [
        (closed_qtr, "a", 60),
        (closed_qtr, None, 45),
        (closed_qtr, "same", 5),
        (open_qtr, "a", -9),
    ]
    write_ledger(
        warehouse, [*revised, (open_qtr, "nothing", 0), (open_qtr, "unknown", None)]
    )
    path_args = ["--tables", odd_dir, "--output", str(warehouse.root)]
    main(["run", "sales_journal", *path_args, "--closed-through", closed_qtr])

    warehouse.register("sales_journal")
    assert values(spark.table("sales_journal"), *ENTRY_COLUMNS) == [
        (1, closed_qtr, "a", closed_qtr, "booking", 70),
        (1, closed_qtr, "b", closed_qtr, "booking", 30),
        (1, closed_qtr, "same", closed_qtr, "booking", 5),
        (2, closed_qtr, None, "2018 Q1", "booking", 45),
        (2, closed_qtr, "a", "2018 Q1", "correction", 60),
        (2, closed_qtr, "a", "2018 Q1", "reversal", -70),
        (2, closed_qtr, "b", "2018 Q1", "reversal", -30),
        (2, open_qtr, "a", open_qtr, "booking", -9),
    ]
    periods = warehouse.read("journal_periods").drop("analog", "tumor")
    assert values(periods) == [
        (closed_qtr, 105, 0),
        ("2018 Q1", 0, 5),
        (open_qtr, -9, 0),
    ]
    assert not any(
        "sales_journal" in str(folder) for folder in find_superseded_folders(warehouse)
    )

    post_journal(warehouse)
    assert warehouse.versioned("sales_journal").versions() == [1, 2]
    with pytest.raises(ValueError, match="cannot be reopened"):
        post_journal(warehouse, "2017 Q3")


def test_ledger_versions_can_be_reconstructed_and_closed_quarters_stay_closed(
    warehouse,
):
    rng = random.Random(0)
    quarters = ["2019 Q3", "2019 Q4", "2020 Q1"]
    ledgers = []
    for num_rows, closed_through in [
        (30, None),
        (30, "2019 Q4"),
        (0, None),
        (30, None),
    ]:
        choices = (quarters, "abcdef", [-1, 0, 1, 2**55])
        ledgers.append([tuple(map(rng.choice, choices)) for _ in range(num_rows)])
        write_ledger(warehouse, ledgers[-1])
        journal = post_journal(warehouse, closed_through)
    for version, rows in enumerate(ledgers, 1):
        ledger_totals = Counter()
        for quarter, regimen, cents in rows:
            ledger_totals[quarter, regimen] += cents
        balances_df = compute_balances(journal.filter(f"version_key <= {version}"))
        expected = sorted(
            (*account, cents) for account, cents in ledger_totals.items() if cents
        )
        assert (
            values(balances_df, "calendar_quarter", "regimen", "sales_cents")
            == expected
        )
    assert set(values(journal.filter("version_key > 1"), "posting_quarter")) == {
        ("2020 Q1",)
    }


def test_posting_with_missing_entry_is_not_committed(warehouse, monkeypatch):
    write_ledger(warehouse, [("2020 Q1", "a", 1), ("2020 Q1", "b", 2)])
    with monkeypatch.context() as patch:
        patch.setattr(
            job, "due_entries", lambda *args: due_entries(*args).filter("cents = 1")
        )
        with pytest.raises(FailedCheckError, match="entries_add_up"):
            post_journal(warehouse, "2020 Q1")
    assert values(
        post_journal(warehouse), "version_key", "posting_quarter", "cents"
    ) == [
        (1, "2020 Q1", 1),
        (1, "2020 Q1", 2),
    ]


@pytest.mark.parametrize("quarter", ["", "Q4 2017", "2017 Q5"])
def test_next_quarter_rejects_invalid_quarter(quarter):
    with pytest.raises(ValueError, match="no quarter"):
        next_quarter(quarter)


def test_ledger_restatement_matches_reference_sql(spark, data_dir, expected):
    journal = sales_ledger_restatement(spark, data_dir)
    old_ledger_df = journal.filter("version_key = 1").selectExpr(
        *ACCOUNT_KEY, "cents AS sales_cents"
    )
    with duckdb.connect() as conn:
        conn.register("old_ledger", old_ledger_df.toArrow())
        conn.register("sales_ledger", expected["sales_ledger"])
        expected_journal = conn.sql(LEDGER_RESTATEMENT_SQL).to_arrow_table()
    assert set(expected_journal["entry_type"].to_pylist()) == {
        "booking",
        "reversal",
        "correction",
    }
    assert_df_equal(journal, expected_journal)


def test_restatement_of_dirty_inputs_reconciles_with_ledger(
    spark, odd_dir, odd_expected
):
    ledger = odd_expected["sales_ledger"].drop_columns("national_cents")
    journal = sales_ledger_restatement(spark, odd_dir)
    assert_df_equal(
        compute_balances(journal), ledger.filter(pc.field("sales_cents") != 0)
    )
