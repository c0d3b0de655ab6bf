"""Test reference list ingestion with malformed lines and multiline values, using synthetic data."""

import csv
import random
import re
from pathlib import Path

import pytest

from tests.support.frames import assert_df_equal, values
from therapyflow import Inputs
from therapyflow.cli import main
from therapyflow.jobs import refresh as jobs
from therapyflow.jobs.intake import MalformedLineError, with_validated_lists
from therapyflow.sources import csv_records, schemas
from therapyflow.sources.csv_files import read_csv
from therapyflow.sources.csv_lines import sort_lines

NOTES_SCHEMA = schemas.columns("code note more")
FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^,"\n]*)'


def reference_parse_records(
    lines: list[str], max_lines: int
) -> tuple[list[tuple], list[tuple]]:
    """Parse records sequentially, rejecting the current line if no valid record starts there."""
    loaded, rejected, pos = [], [], 0
    while pos < len(lines):
        candidates = (
            "\n".join(lines[pos : pos + offset + 1]) for offset in range(max_lines)
        )
        record = next(
            (
                text
                for text in candidates
                if re.fullmatch(",".join([FIELD_PATTERN] * 3), text)
            ),
            None,
        )
        if record is None:
            rejected.append((lines[pos],))
        else:
            loaded.append(tuple(next(csv.reader([record]))))
        pos += (record or "").count("\n") + 1
    return sorted(loaded), sorted(rejected)


def test_parallel_parsing_matches_sequential_reference(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", "1500")
    monkeypatch.setattr(csv_records, "STRETCH_LINES", 16)
    sample_lines = ["1,a,b", '2,"open', 'shut",c', "within", "", 'x,",y', '",z,"']
    sample_lines += ['3,"a ""b""",c', '5" vial']
    rng = random.Random(0)
    files = {
        name: rng.choices(sample_lines, k=700) + ['x,",y'] * 7
        for name in ("a.csv", "b.csv")
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(["code,note,more", *lines]))
    expected_per_file = [reference_parse_records(lines, 4) for lines in files.values()]
    loaded, rejected = (
        sorted(first + second) for first, second in zip(*expected_per_file)
    )

    result = sort_lines(spark, tmp_path, NOTES_SCHEMA, max_lines=4)
    assert {"".join(row).count("\n") for row in loaded} == {0, 1, 2, 3}
    assert (
        values(result.loaded) == loaded
        and values(result.rejected, "raw_line") == rejected
    )
    assert result.delivered == len(loaded) + len(rejected)


def test_tolerant_reader_matches_strict_reader_on_valid_file(
    spark, tmp_path, as_if_large
):
    lines = [
        'code,note,"more',
        '"',
        '1,"a',
        "",
        'b,c,d",""',
        '2,,"x ""y""',
        'z"',
        "3,4,5",
    ]
    (tmp_path / "in.csv").write_bytes("\r\n".join(lines).encode())
    result = sort_lines(spark, tmp_path / "in.csv", NOTES_SCHEMA, max_lines=3)
    assert_df_equal(result.loaded, read_csv(spark, tmp_path / "in.csv", NOTES_SCHEMA))
    assert result.delivered == 3 and result.rejected.isEmpty()


def test_tolerant_job_loads_valid_rows_and_rejects_malformed_lines(
    spark, odd_dir, warehouse, tmp_path
):
    files = {
        "icd_ref.csv": [
            "Code,Tumor Group",
            '"C50,breast',
            'C34,"lung,',
            'small"',
            "C61,a,b",
        ],
        "dos_ref.csv": [
            "product_name,days_supply,grace_period",
            "a,21,",
            "b,three weeks,30",
            "c",
        ],
    }
    (csv_dir := tmp_path / "drop").mkdir()
    for name, lines in files.items():
        (csv_dir / name).write_text("\n".join(lines))
    path_args = [
        "--tables",
        odd_dir,
        "--files",
        str(csv_dir),
        "--output",
        str(warehouse.root),
    ]
    main(["run", "load_reference_tables", *path_args, "--tolerant"])

    codes = values(
        warehouse.read("icd_ref"), "code_system", "code", "tumor_group", "product"
    )
    assert codes == [("ICD10", "C34", "lung,\nsmall", None)]
    assert values(warehouse.read("dos_ref"), "product_name", "days_supply") == [
        ("a", 21)
    ]
    rejected = values(warehouse.read("rejected_list_lines"))
    assert [(name, Path(file).name, *rest) for name, file, *rest in rejected] == [
        ("dos_ref", "dos_ref.csv", "bad_value", "b,three weeks,30"),
        ("dos_ref", "dos_ref.csv", "too_few", "c"),
        ("icd_ref", "icd_ref.csv", "bad_quote", '"C50,breast'),
        ("icd_ref", "icd_ref.csv", "too_many", "C61,a,b"),
    ]


def test_refresh_jobs_share_validated_lists(
    spark, odd_dir, warehouse, tmp_path, monkeypatch
):
    (tmp_path / "routes.csv").write_text(
        "analog_brand_name,route_of_administration\na,Oral\nb\n"
    )
    inputs = Inputs(spark, odd_dir, str(tmp_path))
    captured_routes = []
    with pytest.raises(MalformedLineError, match="routes.csv has a broken line"):
        with_validated_lists(inputs, warehouse, strict=True)
    assert not warehouse.exists("rejected_list_lines")

    stub_jobs = dict.fromkeys(
        "ab", lambda run: captured_routes.append(values(run.inputs["routes"]))
    )
    monkeypatch.setattr(jobs, "REFRESH_JOBS", stub_jobs)
    monkeypatch.setattr(jobs, "summarize_results", lambda _: None)
    jobs.refresh(jobs.Run(inputs, warehouse, tolerant=True))
    assert captured_routes == [[("a", "Oral")]] * 2
    assert values(warehouse.read("rejected_list_lines"), "raw_line") == [("b",)]

    with_validated_lists(Inputs(spark, odd_dir), warehouse)
    assert warehouse.read("rejected_list_lines").isEmpty()
