"""Map codes to tumors using manually maintained code lists and the supplier's catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.functions.codes import normalize_code
from therapyflow.operators.claims import filter_batch
from therapyflow.rules import DEFAULT_RULES, Rules

CODE_KEY = ["code_system", "code"]
DESCRIPTION_COLUMNS = ["short_description", "long_description"]


def standardize_codes(codes: DataFrame) -> DataFrame:
    """Normalize `code` to the standard format of its `code_system`."""
    return codes.withColumn("code", normalize_code(F.col("code_system"), "code"))


def filter_in_scope(df: DataFrame, scope: DataFrame) -> DataFrame:
    """Lowercase `tumor_group` and keep only rows for in-scope tumors."""
    normalized = df.withColumn("tumor_group", F.lower("tumor_group"))
    return normalized.join(scope, "tumor_group", "left_semi")


def get_tumor_brands(analogs: DataFrame) -> DataFrame:
    """Return the tracked (`tumor_group`, `brand`) pairs in lowercase, without deduplicating."""
    return analogs.selectExpr(
        "lower(tumor_group) AS tumor_group", "lower(analog_brand_name) AS brand"
    )


def brand_catalog(
    code_lists: DataFrame,
    catalog: DataFrame,
    brands: DataFrame,
    scope: DataFrame,
    batch_id: str | None,
) -> DataFrame:
    """Return the batch's catalog rows for the drug and procedure codes of each tumor's brands."""
    brand_codes = standardize_codes(code_lists).selectExpr(
        *CODE_KEY, "lower(product) AS brand"
    )
    matched = standardize_codes(filter_batch(catalog, batch_id)).join(
        brand_codes, CODE_KEY
    )
    return filter_in_scope(matched.join(brands, "brand"), scope)


def diagnosis_catalog(
    icd_ref: DataFrame, catalog: DataFrame, scope: DataFrame
) -> DataFrame:
    """Return each tumor's diagnosis catalog rows, keeping retired codes as old claims use them."""
    icd_codes = standardize_codes(icd_ref.filter("code NOT IN ('', ' ')")).select(
        *CODE_KEY, "tumor_group"
    )
    return filter_in_scope(standardize_codes(catalog).join(icd_codes, CODE_KEY), scope)


def get_drug_codes(brand_rows: DataFrame) -> DataFrame:
    """Return the distinct drug codes in `brand_catalog`, with generic and brand names."""
    name_exprs = ["lower(level3) AS generic_name", "lower(level4) AS brand_name"]
    drugs = brand_rows.filter("code_system = 'NDC'")
    return drugs.selectExpr("tumor_group", "code AS ndc_code", *name_exprs).distinct()


def get_procedure_codes(brand_rows: DataFrame) -> DataFrame:
    """Return the distinct procedure codes in `brand_catalog`, with their descriptions."""
    procedures = brand_rows.filter("code_system = 'HCPCS'")
    return procedures.selectExpr(
        "tumor_group", "code AS procedure_code", *DESCRIPTION_COLUMNS
    ).distinct()


def get_diagnosis_codes(diagnosis_rows: DataFrame) -> DataFrame:
    """Return the distinct codes in `diagnosis_catalog`, with one row per description variant."""
    diagnoses = diagnosis_rows.selectExpr(
        "tumor_group", "code AS diagnosis_code", *DESCRIPTION_COLUMNS
    )
    return diagnoses.distinct()


def evidence_codes(brand_rows: DataFrame, diagnosis_rows: DataFrame) -> DataFrame:
    """Return the codes that qualify a patient for a tumor's cohort, deduplicated per tumor."""
    columns = [*CODE_KEY, "tumor_group"]
    return (
        brand_rows.select(*columns)
        .unionByName(diagnosis_rows.select(*columns))
        .distinct()
    )


def supply_reference(catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return default days of supply and grace period for all brand and generic catalog names."""
    names = catalog.filter("code_system = 'NDC'").selectExpr(
        "explode(array(lower(level4), lower(level3))) AS product_name"
    )
    return names.distinct().withColumns(
        {
            "days_supply": F.lit(rules.days_supply),
            "grace_period": F.lit(rules.grace_period),
        }
    )
