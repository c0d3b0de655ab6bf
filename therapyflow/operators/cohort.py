"""Select patient cohorts and their claims for all tumors in a single pass."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.functions.codes import strip_dots
from therapyflow.operators.bloom import build_bloom_predicate
from therapyflow.operators.codes import CODE_KEY
from therapyflow.operators.frames import union_all
from therapyflow.operators.skew import broadcast_if_small, bloom_filtered_join
from therapyflow.sources.schemas import CLAIM_FIELDS

COHORT_KEY = ["hvid", "tumor_group", "source"]

# SQL expression for a claim row's evidence code, by code system. Codes are not normalized.
EVIDENCE_CODE_EXPRS = {
    "NDC": "if(source = 'RX', ndc_code, NULL)",
    "ICD10": "if(source = 'MX', diagnosis_code, NULL)",
    "HCPCS": "if(source = 'MX', procedure_code, NULL)",
}


def match_codes(
    claims: DataFrame, codes: DataFrame, code_exprs: dict[str, str]
) -> DataFrame:
    """Join claims to `codes` on each code system's expression, scanning the claims once."""
    # Unlike `unpivot`, `stack` preserves the output partitioning of claims bucketed by patient.
    stack_args = ", ".join(f"'{system}', {expr}" for system, expr in code_exprs.items())
    stack_expr = f"stack({len(code_exprs)}, {stack_args}) AS ({', '.join(CODE_KEY)})"
    claim_codes = claims.selectExpr(
        "hvid", "date_service", "diagnosis_priority", stack_expr
    )
    return claim_codes.join(broadcast_if_small(codes), CODE_KEY)


def evidence(claims: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one row per claim row, matched tumor and evidence type (`source`).

    'RX' is the drug on a pharmacy claim; 'MX' and 'PX' are the diagnosis and the procedure on a
    medical claim. Also supports streaming DataFrames.
    """
    return match_codes(claims, codes, EVIDENCE_CODE_EXPRS).selectExpr(
        "hvid",
        "tumor_group",
        "CASE code_system WHEN 'NDC' THEN 'RX' WHEN 'ICD10' THEN 'MX' ELSE 'PX' END AS source",
        "date_service",
    )


def select_patients(evidence_rows: DataFrame) -> DataFrame:
    """Build the cohort, with one row per patient, tumor and evidence type."""
    return evidence_rows.select(*COHORT_KEY).distinct()


def cohort_claims(claims: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return each cohort patient's claim rows, repeated for each of the patient's tumors."""
    members = cohort.filter("hvid IS NOT NULL").select("hvid", "tumor_group").distinct()
    return (
        bloom_filtered_join(claims, members, ["hvid"])
        .withColumn("diagnosis_code", strip_dots("diagnosis_code"))
        .select(*CLAIM_FIELDS, "tumor_group", "source")
    )


def drop_redundant_copies(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Filter `cohort_claims` output to each patient's indicated tumor using a Bloom filter.

    A few false positives may remain. All claims for a patient and tumor are kept or dropped
    together, without a shuffle. `patients` is read twice and should be materialized.
    """
    indication_keys = patients.selectExpr("hvid", "tumor AS tumor_group")
    return claims.filter(
        build_bloom_predicate(indication_keys, indication_keys.columns)
    )


def diff_cohort_versions(versions: DataFrame, last_version: int) -> DataFrame:
    """Return the patients whose evidence for a tumor changed between consecutive versions."""
    # Emit each row twice: as the new side of its own version and the old side of the next one.
    exploded = versions.filter("hvid IS NOT NULL").selectExpr(
        *COHORT_KEY,
        "posexplode(array(version_key, version_key + 1)) AS (age, version_key)",
    )

    def collect_sources(version_offset: int) -> Column:
        sources = F.collect_set(F.when(F.col("age") == version_offset, F.col("source")))
        return F.nullif(F.array_join(F.sort_array(sources), "+"), F.lit(""))

    compared = (
        exploded.filter(F.col("version_key").between(2, last_version))
        .groupBy("version_key", "hvid", "tumor_group")
        .agg(
            collect_sources(1).alias("old_sources"),
            collect_sources(0).alias("new_sources"),
        )
    )
    return compared.filter("old_sources IS DISTINCT FROM new_sources").selectExpr(
        "version_key",
        "hvid",
        "tumor_group",
        """CASE WHEN old_sources IS NULL THEN 'entered'
                WHEN new_sources IS NULL THEN 'left' ELSE 'changed' END AS change""",
        "old_sources",
        "new_sources",
    )


def compute_attrition(
    scope: DataFrame,
    cohort: DataFrame,
    patients: DataFrame,
    runs: DataFrame,
    labelled: DataFrame,
) -> DataFrame:
    """Count each tumor's patients at every stage from selection to a labelled regimen."""
    stage_flags = union_all(
        [
            scope.selectExpr("tumor_group AS tumor"),
            cohort.filter("hvid IS NOT NULL").selectExpr(
                "tumor_group AS tumor",
                "hvid",
                "true AS selected",
                "source = 'RX' AS by_rx",
                "source = 'MX' AS by_mx",
                "source = 'PX' AS by_px",
            ),
            patients.selectExpr("tumor", "hvid", "true AS indicated"),
            runs.selectExpr(
                "tumor", "hvid", "true AS treated", "long_enough AS with_regimen"
            ),
            labelled.selectExpr(
                "tumor",
                "hvid",
                "lot IS NOT NULL AS with_match",
                "match_tag = 'match' AS with_label",
            ),
        ]
    )
    stages = stage_flags.drop("tumor", "hvid").columns
    return (
        stage_flags.groupBy("tumor", "hvid")
        .agg(*[F.bool_or(stage).alias(stage) for stage in stages])
        .groupBy("tumor")
        .agg(*[F.count_if(stage).alias(stage) for stage in stages])
    )


def count_version_sizes(versions: DataFrame) -> DataFrame:
    """Count rows and patients per cohort version and tumor."""
    source_by_flag = {"by_rx": "RX", "by_mx": "MX", "by_px": "PX"}
    group_keys = ["version_key", "tumor_group", "pt_batch_id"]
    patients = versions.groupBy(*group_keys, "hvid").agg(
        F.count("*").alias("row_count"),
        *[
            F.bool_or(F.col("source") == source).alias(flag)
            for flag, source in source_by_flag.items()
        ],
    )
    sizes = patients.groupBy(*group_keys).agg(
        F.sum("row_count").alias("row_count"),
        F.count("hvid").alias("patients"),
        *[
            F.count(F.when(F.col(flag), F.col("hvid"))).alias(flag)
            for flag in source_by_flag
        ],
    )
    # Only one row per version and tumor remains, so an unpartitioned window is safe.
    latest_version = F.max("version_key").over(Window.partitionBy())
    return sizes.withColumn("is_latest", F.col("version_key") == latest_version)
