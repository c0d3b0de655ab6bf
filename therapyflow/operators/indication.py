"""Assign each patient's tumor indication from their earliest primary cancer diagnosis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.functions.codes import strip_dots
from therapyflow.operators.claims import filter_batch
from therapyflow.operators.codes import DESCRIPTION_COLUMNS
from therapyflow.operators.cohort import EVIDENCE_CODE_EXPRS, match_codes
from therapyflow.operators.frames import union_all
from therapyflow.operators.skew import broadcast_if_small
from therapyflow.rules import DEFAULT_RULES, Rules

PRIORITY_COLUMN = "diagnosis_priority"


def get_diagnosis_descriptions(catalog: DataFrame, batch: str | None) -> DataFrame:
    """Return the lowercased descriptions of each diagnosis code in a batch, keeping duplicates."""
    diagnoses = filter_batch(catalog, batch).filter("code_system = 'ICD10'")
    lowercase_cols = [F.lower(name).alias(name) for name in DESCRIPTION_COLUMNS]
    return diagnoses.select(strip_dots("code").alias("diagnosis_code"), *lowercase_cols)


def _deduplicate_descriptions(descriptions: DataFrame) -> DataFrame:
    min_exprs = [F.min(name).alias(name) for name in DESCRIPTION_COLUMNS]
    return descriptions.groupBy("diagnosis_code").agg(*min_exprs)


def _build_diagnosis_tumor_lookup(icd_ref: DataFrame) -> DataFrame:
    return icd_ref.filter("tumor_group IS NOT NULL").select(
        strip_dots("code").alias("diagnosis_code"),
        F.lower("tumor_group").alias("diagnosis_tumor"),
    )


def label_diagnoses(
    claims: DataFrame, icd_ref: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Add diagnosis descriptions to claims, with one row per tumor that the diagnosis maps to."""
    return (
        claims.withColumn("diagnosis_code", strip_dots("diagnosis_code"))
        .join(
            broadcast_if_small(_build_diagnosis_tumor_lookup(icd_ref).distinct()),
            "diagnosis_code",
            "left",
        )
        .join(
            broadcast_if_small(_deduplicate_descriptions(descriptions)),
            "diagnosis_code",
            "left",
        )
    )


def primary_diagnoses(icd_ref: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Return primary cancer codes; secondary codes identify metastases, not the site of origin."""
    primary_codes = _deduplicate_descriptions(descriptions).filter(
        "NOT contains(short_description, 'secondary')"
    )
    tumor_lookup = _build_diagnosis_tumor_lookup(icd_ref).filter(
        "diagnosis_tumor NOT IN ('', ' ')"
    )
    return primary_codes.join(tumor_lookup, "diagnosis_code").select(
        "diagnosis_code", "diagnosis_tumor"
    )


def _select_indicated_patients(matches: DataFrame, rules: Rules) -> DataFrame:
    """Return each patient's first primary diagnosis if they are in the cohort for that tumor.

    Each row of `matches` holds a patient's cohort (`tumor_group`), a primary diagnosis, or both.
    Diagnoses are ordered by date, priority, code and tumor, nulls first. Using `min` instead of a
    ranking window allows partial aggregation before each shuffle.
    """
    if rules.numeric_priority:
        matches = matches.withColumn(
            PRIORITY_COLUMN, F.col(PRIORITY_COLUMN).try_cast("int")
        )
    diagnosis_cols = [PRIORITY_COLUMN, "diagnosis_code", "diagnosis_tumor"]
    sort_key = F.when(
        F.col("diagnosis_code").isNotNull(), F.struct("since", *diagnosis_cols)
    )
    return (
        matches.groupBy("hvid", "tumor_group", *diagnosis_cols)
        .agg(
            F.expr(
                "if(bool_or(date_service IS NULL), NULL, min(date_service)) AS since"
            )
        )
        .groupBy("hvid")
        .agg(
            F.min(sort_key).alias("first"),
            F.collect_set("tumor_group").alias("cohorts"),
        )
        .filter("hvid IS NOT NULL AND array_contains(cohorts, first.diagnosis_tumor)")
        .selectExpr(
            "hvid",
            "first.diagnosis_tumor AS tumor",
            "first.since AS diagnosis_date",
            "first.diagnosis_code",
        )
    )


def assign_indication(
    claims: DataFrame,
    evidence_codes: DataFrame,
    primary_codes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assign each patient's tumor, matching cohorts and diagnoses in one pass over the claims."""
    origin_codes = primary_codes.selectExpr(
        "'origin' AS code_system",
        "diagnosis_code AS code",
        "diagnosis_code",
        "diagnosis_tumor",
    )
    code_exprs = EVIDENCE_CODE_EXPRS | {"origin": "replace(diagnosis_code, '.')"}
    matches = match_codes(claims, union_all([evidence_codes, origin_codes]), code_exprs)
    # Null out the priority on evidence rows: it is unused there and would only split their groups.
    priority = F.expr(f"if(code_system = 'origin', {PRIORITY_COLUMN}, NULL)")
    return _select_indicated_patients(
        matches.withColumn(PRIORITY_COLUMN, priority), rules
    )


def assign_indication_within_cohort(
    cohort_claims: DataFrame, primary_codes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign each patient's tumor from claims already tagged with their cohort's tumor."""
    matches = cohort_claims.join(broadcast_if_small(primary_codes), "diagnosis_code")
    return _select_indicated_patients(matches, rules)
