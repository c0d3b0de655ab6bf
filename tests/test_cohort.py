"""Tests for cohorts, indications and product claims, using hand-computed cases."""

import pytest

from tests.support.frames import make_df, table, values
from therapyflow import Rules
from therapyflow.operators import cohort, indication, products

COHORT_SCHEMA = "hvid string, tumor_group string, source string"
CODES_SCHEMA = "code_system string, code string, tumor_group string"


def claims(spark, *rows):
    defaults = {"hvid": "p", "source": "MX", "date_service": "2020-01-01"}
    return table(spark, "accepted_claims", [defaults | row for row in rows])


def test_each_feed_matches_its_own_code_systems_without_normalization(spark):
    code_rows = [("NDC", "01", "lung"), ("NDC", "01", "skin"), ("ICD10", "C1", "lung")]
    codes_df = make_df(spark, CODES_SCHEMA, [*code_rows, ("HCPCS", "J", "skin")])
    all_codes = {"ndc_code": "01", "diagnosis_code": "C1", "procedure_code": "J"}
    claims_df = claims(
        spark,
        {"hvid": "medical"} | all_codes,
        {"hvid": None, "source": "RX"} | all_codes,
        {"hvid": "misspelt", "diagnosis_code": "C.1", "procedure_code": "j"},
    )
    assert values(cohort.select_patients(cohort.evidence(claims_df, codes_df))) == [
        (None, "lung", "RX"),
        (None, "skin", "RX"),
        ("medical", "lung", "MX"),
        ("medical", "skin", "PX"),
    ]


def test_claims_fan_out_per_tumor_but_not_per_source(spark):
    members = [
        ("p", "lung", "MX"),
        ("p", "lung", "RX"),
        ("p", "skin", "PX"),
        (None, "lung", "MX"),
    ]
    claims_df = claims(
        spark, {"diagnosis_code": "C.1"}, {"hvid": None}, {"hvid": "outsider"}
    )
    result_df = cohort.cohort_claims(claims_df, make_df(spark, COHORT_SCHEMA, members))
    assert values(result_df, "tumor_group", "diagnosis_code") == [
        ("lung", "C1"),
        ("skin", "C1"),
    ]


def test_version_diff_reports_added_removed_and_changed_patients(spark):
    old_members = [("gone", "MX"), ("same", "RX"), ("more", "RX")]
    new_members = [
        ("new", "PX"),
        ("same", "RX"),
        ("more", "RX"),
        ("more", "MX"),
        (None, "MX"),
    ]
    rows = [
        (p, "t", s, version)
        for version, members in ((1, old_members), (2, new_members))
        for p, s in members
    ]
    changes_df = cohort.diff_cohort_versions(
        make_df(spark, f"{COHORT_SCHEMA}, version_key int", rows), 2
    )
    assert values(changes_df, "hvid", "change", "old_sources", "new_sources") == [
        ("gone", "left", "MX", None),
        ("more", "changed", "RX", "MX+RX"),
        ("new", "entered", None, "PX"),
    ]


@pytest.mark.parametrize("numeric, tumor", [(False, "skin"), (True, "lung")])
def test_earliest_primary_diagnosis_determines_indication(spark, numeric, tumor):
    icd_rows = [
        ("L.1", "Lung"),
        ("S1", "skin"),
        ("S2", "skin"),
        ("S3", "skin"),
        ("B1", " "),
    ]
    icd_ref = table(
        spark, "icd_ref", [{"code": code, "tumor_group": t} for code, t in icd_rows]
    )
    descriptions_df = make_df(
        spark,
        "diagnosis_code string, short_description string, long_description string",
        [
            ("L1", "growth"),
            ("S1", "growth"),
            ("B1", "growth"),
            ("S2", "a secondary"),
            ("S3", None),
        ],
    )
    claims_df = claims(
        spark,
        *[
            {"diagnosis_code": code, "date_service": "2019-01-01"}
            for code in ("S2", "S3", "B1")
        ],
        {"diagnosis_code": "L1", "diagnosis_priority": "2"},
        {"diagnosis_code": "S.1", "diagnosis_priority": "10"},
        {"hvid": "undated", "diagnosis_code": "L1"},
        {"hvid": "undated", "diagnosis_code": "S1", "date_service": None},
        {"hvid": "elsewhere", "diagnosis_code": "L.1"},
        {"hvid": "elsewhere", "diagnosis_code": "S2"},
        {"hvid": None, "diagnosis_code": "L1"},
    )
    code_rows = [
        ("ICD10", "L1", "lung"),
        ("ICD10", "S1", "skin"),
        ("ICD10", "S2", "skin"),
    ]
    codes_df = make_df(spark, CODES_SCHEMA, code_rows)
    primary_df = indication.primary_diagnoses(icd_ref, descriptions_df)
    result_df = indication.assign_indication(
        claims_df, codes_df, primary_df, Rules(numeric_priority=numeric)
    )
    assert values(result_df, "hvid", "tumor") == [("p", tumor), ("undated", "skin")]


def test_product_lookup_prefers_drug_code_over_procedure_code(spark):
    ndc_ref = table(
        spark,
        "ndc_ref",
        [
            {"code": "1", "product": "A"},
            {"code": "001", "product": "a"},
            {"code": "1", "product": "B", "aromatase_inhibitor": "Yes"},
            {"code": "2", "chemo_non_chemo": "Chemo", "aromatase_inhibitor": "Yes"},
            {"code": "3"},
        ],
    )
    hcpcs_ref = table(spark, "hcpcs_ref", [{"code": "J", "molecule_name": "Mab"}])
    rows_with_both_codes = [
        {"ndc_code": code, "procedure_code": "J"} for code in ("01", "2", "3")
    ]
    claims_df = claims(
        spark,
        *rows_with_both_codes,
        {"ndc_code": "4"},
        {"ndc_code": "1", "date_service": None},
    )
    result_df = products.resolve_product_names(claims_df, ndc_ref, hcpcs_ref)
    assert values(result_df, "ndc_code", "product") == [
        ("01", "a"),
        ("01", "ai"),
        ("2", "chemo"),
        ("3", "mab"),
    ]


def test_days_supply_falls_back_from_claim_to_product_to_default(spark):
    product_claims_df = make_df(
        spark,
        "product string, days_supply string, date_service date",
        [
            ("a", "10", "2020-01-01"),
            ("a", "UNK", "2020-01-01"),
            ("b", None, "2020-01-01"),
        ],
    )
    supply_ref = table(
        spark, "dos_ref", [("A", 21, 5), ("a", 14, None), ("b", -1, None)]
    )
    coverage_df = products.with_supply_coverage(product_claims_df, supply_ref)
    assert values(coverage_df, "product", "days_supply", "grace_period", "svc_end") == [
        ("a", 10, 5, "2020-01-16"),
        ("a", 21, 5, "2020-01-27"),
        ("b", 30, 30, "2020-03-01"),
    ]
