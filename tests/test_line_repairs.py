"""Test repair of malformed CSV lines. All test data is synthetic and deliberately corrupted."""

import csv
import random
import re

import pytest

from tests.support.frames import values
from therapyflow import Inputs
from therapyflow.cli import main
from therapyflow.jobs.intake import build_repair_report
from therapyflow.sources import schemas
from therapyflow.sources.csv_lines import SortedLines, sort_lines
from therapyflow.sources.csv_repairs import repair_lines

VALID_LINES = ['1,US,A,Q3 2017,"$1,000"', '2,US,"B, Jr",Q4 2017,30', "3,US,B,Q4 2017,1"]
EXPECTED_REPAIRS = {
    "4,Korea, South,A,Q3 2017,5": ("country", '4,"Korea, South",A,Q3 2017,5'),
    "5,US,A,Q3 2017,$2,000,000": ("usd_mnf", '5,US,A,Q3 2017,"$2,000,000"'),
    "6,US,B, Jr,Q4 2017,7": ("product", '6,US,"B, Jr",Q4 2017,7'),
    "US,A,Q3 2017,20": ("pack_id", ",US,A,Q3 2017,20"),
    # Ambiguous: the extra comma could belong to either the product or the quarter.
    "7,US,B, Sr,Q4 2017,7": (None, None),
    '8,US,"A,Q3 2017,7': (None, None),
    "9,US,A": (None, None),
    "End, of, the, report": (None, None),
}


def test_ingest_applies_only_unambiguous_repairs(odd_dir, tmp_path, warehouse):
    lines = [
        "Pack ID,Country,Product,Calendar Quarter,USD MNF",
        *VALID_LINES,
        *EXPECTED_REPAIRS,
        *EXPECTED_REPAIRS,
    ]
    (tmp_path / "drop" / "sales_wide").mkdir(parents=True)
    (tmp_path / "drop" / "sales_long.csv").write_text("\n".join(lines))
    (tmp_path / "drop" / "sales_wide" / "a.csv").write_text(
        "country,product,usd_mnf_q1_2017\n"
    )
    path_args = [
        "--tables",
        odd_dir,
        "--files",
        tmp_path / "drop",
        "--output",
        warehouse.root,
    ]
    main(["run", "sales_ingest", "--repair", *map(str, path_args)])

    report = build_repair_report(warehouse)
    actual = values(report, "raw_line", "column_name", "repaired_line", "line_count")
    assert actual == sorted(
        (line, *repair, 2) for line, repair in EXPECTED_REPAIRS.items()
    )
    assert values(warehouse.read("national_sales")) == [
        ("A", "2017 Q3", 1000 + 2 * (2_000_000 + 20)),
        ("B", "2017 Q4", 1),
        ("B, Jr", "2017 Q4", 30 + 2 * 7),
    ]


def normalize_field(text: str) -> str:
    return "0" if re.fullmatch(r"[-$]*[0-9][0-9.,]*", text) else text


def reference_repair(line: str, known_values: dict[int, set], width: int) -> str | None:
    """Try a repair at every column, parsing each candidate with Python's CSV reader.

    Return the repaired line, or None if there is no unambiguous repair.
    """
    fields = re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', line)
    span = len(fields) - width + 1
    plausible = set()
    confirmed = set()
    for pos in range(width if span >= 0 else 0):
        joined = ",".join(fields[pos : pos + span])
        candidate = ",".join(
            [*fields[:pos], f'"{joined}"' if span else "", *fields[pos + span :]]
        )
        cells = next(csv.reader([candidate]))
        if '"' not in joined and all(
            normalize_field(cells[i]) in known_values[i]
            for i in known_values
            if i != pos
        ):
            (
                confirmed
                if span and normalize_field(joined) in known_values.get(pos, ())
                else plausible
            ).add(candidate)
    candidates = confirmed or plausible
    return candidates.pop() if len(candidates) == 1 else None


@pytest.mark.usefixtures("as_if_large")
def test_repairs_match_brute_force_reference(spark, tmp_path):
    rng = random.Random(0)
    amounts = ["", "7", "1,250", "n/a"]
    choices = [
        ["US", "Korea, South", ""],
        ["A", "B,C", 'D"'],
        ["x", "y,z"],
        amounts,
        amounts,
    ]

    def quote_randomly(text: str) -> str:
        is_quoted = '"' in text or rng.random() < (0.7 if "," in text else 0.1)
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    rows = (
        [rng.choice(options) for options in choices if rng.random() < 0.95]
        for _ in range(900)
    )
    lines = [",".join(map(quote_randomly, row)) for row in rows]
    (tmp_path / "in.csv").write_text("\n".join(["key,known,unread,line,cells", *lines]))
    valid_rows = [row for row in csv.reader(lines) if len(row) == 5]
    known_values = {
        pos: {normalize_field(row[pos]) for row in valid_rows} for pos in (0, 1, 3, 4)
    }
    malformed_lines = [
        line for line, row in zip(lines, csv.reader(lines)) if len(row) != 5
    ]
    expected = [
        (line, reference_repair(line, known_values, 5))
        for line in sorted(malformed_lines)
    ]
    expected_repairs = [pair for pair in expected if pair[1]]
    assert 50 < len(expected_repairs) < len(expected) - 50

    parsed = sort_lines(
        spark, tmp_path / "in.csv", schemas.columns("key known line cells")
    )
    result, repairs_df = repair_lines(parsed)
    assert values(repairs_df, "raw_line", "repaired_line") == expected_repairs
    assert values(result.rejected, "raw_line") == [
        (line,) for line, repaired in expected if not repaired
    ]
    expected_rows = [
        *valid_rows,
        *csv.reader(repaired for _, repaired in expected_repairs),
    ]
    assert values(result.loaded.fillna("")) == sorted(
        (*row[:2], *row[3:]) for row in expected_rows
    )


def test_repair_is_noop_for_non_csv_input(spark, odd_dir):
    lines = SortedLines.of_table(Inputs(spark, odd_dir)["sales_long"])
    result, repairs_df = repair_lines(lines)
    assert result is lines and repairs_df.isEmpty()
