"""Small, dense and deliberately corrupted input tables. All data is synthetic.

Cardinality is kept low to force key collisions, tied dates and entrants with the same approval
date. The data is also skewed: one patient, one brand and one market each account for about a third
of their table.
"""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from therapyflow.sources import schemas

NAN, INFINITY = float("nan"), float("inf")
SPECIAL_CHARS_TEXT = 'say "a, b"\r\n\\ é≥ '

BATCHES = ["20191231", "20201015", "20220415"]
TUMORS = ["Lung Cancer", "lung cancer", "MYELOMA", "myeloma", "Sarcoma", "Outside"]
BRANDS = ["Alpha", "ALPHA", "Béta", "Gam-ma", "Delta", "Eps, Jr"]
COMPANION_DRUGS = [
    "Chemo",
    "Dexamethasone",
    "AI",
    "Radiation Therapy",
    "Delta",
    None,
    None,
    None,
]
PRODUCTS = [*BRANDS, "Dexamethasone", "Radiation Therapy", "Other"]
INDICATIONS = ["X1+", "X1+", "x1+", "Y2", "Multi"]
SEGMENTS = ["Frail,  older", "Frail,  older", "Naïve", SPECIAL_CHARS_TEXT, ""]
THERAPY_LINES = ["1L", "1L", "2L+", "2L+", "Adjuvant"]
MOLECULES = ["mab", "mab  +   nib", "nib"]
DRUG_CLASSES = ["Blocker", "β binder", SPECIAL_CHARS_TEXT]
CODES = {
    "NDC": [*map(str, range(11, 23)), "00000000011", "0000000001234", "1-1", " 12", ""],
    "HCPCS": ["J1", "J2", "J.2", "J3", "J4", "j4", "J5", ""],
    "ICD10": ["C1", "C.1", "C2", "C3", "C4", "C5", "C6", "c1", "Z9", " ", ""],
}
DAYS_SUPPLY_VALUES = [
    "30",
    "30",
    "7",
    "90",
    "0",
    " 28.5 ",
    "030",
    "-30",
    "1000",
    "30\n",
    "３０",
    "UNK",
    "",
]
AMOUNTS = [
    "1000",
    "250",
    "73",
    " 40 ",
    "-12",
    "2.5",
    "1,250",
    "$-3.50",
    "7\n",
    "1e3",
    "n/a",
    "",
]
WIDE_COLUMNS = [
    *(
        f"sales_usd_mnf_{month:02d}_{year}"
        for year in range(2008, 2012)
        for month in (3, 6, 9, 12)
    ),
    *(
        f"usd_mnf_q{quarter}_{year}"
        for year in range(2012, 2019)
        for quarter in (1, 2, 3, 4)
    ),
]
WIDE_SCHEMA = schemas.columns(
    ["pack_id", "extract_name", "country", "product", *WIDE_COLUMNS],
    pack_id=schemas.LONG,
)
NON_NULL_COLUMNS = {"claim_id", "pt_batch_id", "code_system", "extract_name"}


def write_table(path: Path, rows: list[dict], schema: StructType) -> None:
    """Write rows to a single Parquet file; columns missing from a row are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_table(
            folder / f"{name}.parquet", rows, schemas.INPUTS.get(name, WIDE_SCHEMA)
        )
    return str(folder)


def _days(start: date, count: int, step_days: int) -> list[date]:
    return [start + timedelta(step_days * index) for index in range(count)]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def random_value(column: str, options: list) -> object:
        return (
            rng.choice(options)
            if column in NON_NULL_COLUMNS or rng.random() > 0.04
            else None
        )

    def make_rows(count: int, **choices: list) -> list[dict]:
        """Generate random rows, including some nulls and exact duplicates."""
        rows = [
            {column: random_value(column, choices[column]) for column in choices}
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 10)

    def sample_into_batches(rows: list[dict], batches: list[str]) -> list[dict]:
        return [
            r | {"pt_batch_id": b} for b in batches for r in rows if rng.random() < 0.85
        ]

    def make_claims(batches: list[str], **choices: list) -> list[dict]:
        rows = make_rows(
            700,
            claim_id=[f"c{i}" for i in range(400)] + ["c0"] * 200,
            hvid=[f"p{i}" for i in range(80)] + ["", " "] + ["catch-all"] * 40,
            date_service=_days(date(2020, 1, 1), 50, 15)
            + _days(date(2020, 3, 2), 8, 61),
            diagnosis_code=CODES["ICD10"],
            procedure_code=CODES["HCPCS"] + [None] * 8,
            **choices,
        )
        rows.append(rows[0] | {"hvid": "p1", "date_service": date(1900, 1, 1)})
        delete_reasons = [None] * 20 + ["", SPECIAL_CHARS_TEXT]
        rows = sample_into_batches(rows, batches)
        return [
            row | {"logical_delete_reason": rng.choice(delete_reasons)} for row in rows
        ]

    def make_code_rows(rows_per_code: int, **choices: list) -> list[dict]:
        return [
            row
            for code_system, codes in CODES.items()
            for row in make_rows(
                rows_per_code * len(codes),
                code_system=[code_system],
                code=codes,
                **choices,
            )
        ]

    market_choices = {
        "tumor_group": TUMORS,
        "indication": INDICATIONS,
        "line_of_therapy_approved": THERAPY_LINES,
        "patient_segment": SEGMENTS,
    }
    approval_choices = market_choices | {
        "analog_molecule_name": MOLECULES,
        "class_of_moa": DRUG_CLASSES,
    }
    sales_brands = BRANDS + [f"Brand {i}" for i in range(12)]
    sales_choices = {
        "country": ["US"] * 6 + ["us", "US "],
        "product": sales_brands + ["BÉTA", ""],
    }
    sales_choices["pack_id"] = [1, 2, 3]
    catalog = make_code_rows(
        2,
        level3=MOLECULES,
        level4=BRANDS,
        short_description=["Growth", "GROWTH", "Tumeur É", "A Secondary growth"],
        long_description=[SPECIAL_CHARS_TEXT, "long", ""],
    )
    curves = [
        {"uptake_curve": curve_id}
        | {
            point: rng.choice([index / 13] * 6 + [rng.random(), None, NAN, INFINITY])
            for index, point in enumerate(schemas.CURVE_POINTS)
        }
        for curve_id in (1, 2, 5, 7)
    ]
    return {
        "medical_claims": make_claims(
            [*BATCHES, "20220715"],
            diagnosis_priority=["1", "2", "10"],
            ndc_code=CODES["NDC"] + [None] * 40,
        ),
        "pharmacy_claims": make_claims(
            BATCHES, ndc_code=CODES["NDC"], days_supply=DAYS_SUPPLY_VALUES
        ),
        "code_catalog": sample_into_batches(catalog, BATCHES),
        "code_ref": make_code_rows(
            1,
            product=PRODUCTS,
            molecule_name=[*MOLECULES, SPECIAL_CHARS_TEXT, ""],
            chemo_non_chemo=["NonChemo"] * 6 + ["Chemo", "chemo"],
            aromatase_inhibitor=["No"] * 8 + ["Yes"],
            tumor_group=TUMORS * 2 + ["", " "],
        ),
        "analogs": make_rows(
            120,
            analog_brand_name=BRANDS,
            drug2=COMPANION_DRUGS,
            drug3=COMPANION_DRUGS + [None] * 8,
            route_of_administration=["Oral", "IV"],
            **approval_choices,
        ),
        "tumor_scope": [
            {"tumor_group": "lung cancer", "min_reg_len": 15, "new_lot_days": 30},
            {"tumor_group": "myeloma", "min_reg_len": 1},
            {"tumor_group": "sarcoma", "new_lot_days": 30},
            {"tumor_group": "without data", "min_reg_len": 15, "new_lot_days": 30},
        ],
        "launches": make_rows(
            90,
            analog_brand_name=sales_brands + ["Alpha"] * 9,
            efficacy_vs_previous_entrant=[
                "Better",
                "Lower",
                "Comparable",
                "-",
                "better",
            ],
            mono_doublet_triplet=["MONO", "doublet", "two-drug  MIX"],
            approval_date=_days(date(2010, 1, 1), 8, 20)
            + _days(date(2011, 3, 31), 8, 150)
            + [date(1997, 12, 31), date(2015, 1, 1), date(2015, 1, 2)],
            **approval_choices,
        ),
        "incidence": make_rows(
            400, incidence=[10.0, 250.0, 3000.0, 0.0, NAN, INFINITY], **market_choices
        ),
        "uptake_curves": [
            *curves,
            {"uptake_curve": 3, "p05": 1.0},
            {"uptake_curve": 4, "p00": 0.5, "p01": 0.5},
        ],
        "epi_split": make_rows(
            60,
            tumor_group=TUMORS,
            regimen=["alpha", "béta", "delta", "gam-ma", "alpha-delta", "mab"],
            line_of_therapy_approved=THERAPY_LINES,
            biomarker=INDICATIONS,
            patient_segment=SEGMENTS,
            split=[0.25, 0.5, 0.75, NAN, INFINITY],
            patient_segment_epi_prevalence=[0.0, -0.0, 0.5, NAN],
        ),
        "sales_wide": make_rows(
            50,
            extract_name=["early", "late"],
            **sales_choices,
            **dict.fromkeys(WIDE_COLUMNS, AMOUNTS),
        ),
        "sales_long": make_rows(
            600,
            calendar_quarter=[
                f"Q{q} {year}" for q in (1, 2, 3, 4) for year in range(2018, 2022)
            ]
            + ["Total", "Q5 2020", "Q1 2030\n", "2021-Q3"],
            usd_mnf=AMOUNTS,
            **sales_choices,
        ),
    }
