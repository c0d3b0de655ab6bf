"""Explicit schemas for all inputs and stored tables. Nothing is inferred from the data."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

DATE = DateType()
DOUBLE = DoubleType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()


def columns(names: str | list[str], **types: DataType) -> StructType:
    """Build a schema from column names. Columns are strings unless overridden in `types`."""
    names = names.split() if isinstance(names, str) else names
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types. Fail on a missing column."""
    return df.selectExpr(*schema.names).to(schema)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).limit(0).to(schema)


MARKET_KEY = ["indication", "line_of_therapy_approved", "patient_segment"]
ENTRY_KEY = ["analog_brand_name", *MARKET_KEY]
CURVE_POINTS = [f"p{point:02d}" for point in range(14)]

CODE_LIST_SCHEMA = columns(
    "code_system code product molecule_name chemo_non_chemo aromatase_inhibitor tumor_group"
)
# Required columns for each code list when it is supplied as a standalone file.
CODE_LIST_COLUMNS = {
    "ndc_ref": ["code", "product", "chemo_non_chemo", "aromatase_inhibitor"],
    "hcpcs_ref": ["code", "product", "molecule_name", "chemo_non_chemo"],
    "icd_ref": ["code", "tumor_group"],
}
ANALOGS_SCHEMA = columns(
    "analog_brand_name analog_molecule_name drug1 drug2 drug3 drug4 drug5 tumor_group indication "
    "patient_segment line_of_therapy_approved class_of_moa route_of_administration"
)

REFERENCE_TABLES = {
    "ndc_ref": CODE_LIST_SCHEMA,
    "hcpcs_ref": CODE_LIST_SCHEMA,
    "icd_ref": CODE_LIST_SCHEMA,
    "analog_ref": ANALOGS_SCHEMA,
    "dos_ref": columns(
        "product_name days_supply grace_period", days_supply=INT, grace_period=INT
    ),
}

INPUTS = REFERENCE_TABLES | {
    "medical_claims": columns(
        "claim_id hvid date_service diagnosis_code diagnosis_priority procedure_code ndc_code "
        "logical_delete_reason pt_batch_id part_mth_alt",
        date_service=DATE,
    ),
    "pharmacy_claims": columns(
        "claim_id hvid date_service diagnosis_code procedure_code ndc_code dispensed_quantity "
        "days_supply logical_delete_reason pt_batch_id part_mth_alt",
        date_service=DATE,
    ),
    "code_catalog": columns(
        "code_system code level3 level4 short_description long_description pt_batch_id"
    ),
    "code_ref": CODE_LIST_SCHEMA,
    "analogs": ANALOGS_SCHEMA,
    "tumor_scope": columns(
        "tumor_group min_reg_len new_lot_days", min_reg_len=INT, new_lot_days=INT
    ),
    "sales_long": columns(
        "pack_id country product calendar_quarter usd_mnf", pack_id=LONG
    ),
    "launches": columns(
        "analog_brand_name analog_molecule_name drug1 drug2 drug3 drug4 drug5 tumor_group "
        "indication tumor_type line_of_therapy_approved patient_segment "
        "efficacy_vs_previous_entrant per_patient_segment_epi_prevalence company "
        "mono_doublet_triplet class_of_moa biomarker_test_required order_of_entry "
        "patient_segment_epi_prevalence approval_date",
        per_patient_segment_epi_prevalence=DOUBLE,
        order_of_entry=INT,
        patient_segment_epi_prevalence=DOUBLE,
        approval_date=DATE,
    ),
    "incidence": columns(["tumor_group", *MARKET_KEY, "incidence"], incidence=DOUBLE),
    "uptake_curves": columns(
        ["uptake_curve", *CURVE_POINTS],
        uptake_curve=LONG,
        **dict.fromkeys(CURVE_POINTS, DOUBLE),
    ),
    "routes": columns("analog_brand_name route_of_administration"),
    "mechanisms": columns(
        ["tumor_group", "analog_molecule_name", *MARKET_KEY, "class_of_moa"]
    ),
    "epi_split": columns(
        "tumor_group regimen line_of_therapy_approved biomarker patient_segment split "
        "patient_segment_epi_prevalence",
        split=DOUBLE,
        patient_segment_epi_prevalence=DOUBLE,
    ),
}

CLAIM_FIELDS = (
    "claim_id hvid date_service diagnosis_code diagnosis_priority procedure_code ndc_code "
    "dispensed_quantity days_supply"
).split()

TABLES = REFERENCE_TABLES | {
    "cohort_claims": columns(
        [*CLAIM_FIELDS, "tumor_group", "source"], date_service=DATE
    ),
    "accepted_claims": columns(
        [*CLAIM_FIELDS, "source", "pt_batch_id"], date_service=DATE
    ),
    "quarantined_claims": columns(
        [*CLAIM_FIELDS, "source", "pt_batch_id", "reasons"], date_service=DATE
    ),
    "regimens": columns(
        "tumor regimen yr_mnth lot regimen_start biomarker patient_segment analog_molecule_name "
        "regimen_days",
        lot=INT,
        regimen_start=DATE,
        regimen_days=LONG,
    ),
    "patient_regimen_changes": columns(
        "hvid regimen_start action old_regimen old_days old_lot new_regimen new_days new_lot",
        regimen_start=DATE,
        **dict.fromkeys(["old_days", "old_lot", "new_days", "new_lot"], INT),
    ),
    "national_sales": columns("product calendar_quarter sales", sales=DOUBLE),
    "share_change_log": columns(
        [*ENTRY_KEY, "change_date", "market_share", "uptake_curve", "time_to_peak"]
        + ["epi_proportion", "share_changed"],
        change_date=DATE,
        market_share=DOUBLE,
        uptake_curve=LONG,
        time_to_peak=INT,
        epi_proportion=DOUBLE,
        share_changed=FLAG,
    ),
    "monthly_uptake": columns(
        [*ENTRY_KEY, "month_number", "month_start", "share", "weighted_share"],
        month_number=INT,
        month_start=DATE,
        share=DOUBLE,
        weighted_share=DOUBLE,
    ),
    "historical_sales": columns(
        [
            "analog_brand_name",
            "analog_molecule_name",
            "mono_doublet_triplet",
            *MARKET_KEY,
        ]
        + ["quarter", "sales_final"],
        sales_final=DOUBLE,
    ),
    "missing_mechanisms": columns(
        "tumor analog_molecule_name biomarker patient_segment lot_tag"
    ),
    "split_totals": columns(
        "is_total tumor rows_before rows_after unsplit_rows sales_before sales_after conserved",
        **dict.fromkeys(["is_total", "conserved"], FLAG),
        **dict.fromkeys(["rows_before", "rows_after", "unsplit_rows"], LONG),
        **dict.fromkeys(["sales_before", "sales_after"], DOUBLE),
    ),
    "final_sales": columns(
        "origin analog calendar_quarter tumor regimen lot_tag mono_doublet_triplet biomarker "
        "patient_segment analog_molecule_name regimen_days tot_days prop tot_sales sales "
        "route_of_administration class_of_moa ms_ref market_share peak_share year",
        **dict.fromkeys(["regimen_days", "tot_days"], LONG),
        **dict.fromkeys(["prop", "tot_sales", "sales"], DOUBLE),
        **dict.fromkeys(["ms_ref", "market_share", "peak_share"], DOUBLE),
    ),
    "rejected_sales_lines": columns("source_table file status raw_line"),
    "repaired_sales_lines": columns(
        "source_table file status raw_line column_name repaired_line"
    ),
    "rejected_list_lines": columns("source_table file status raw_line"),
    "journal_periods": columns(
        "analog tumor posting_quarter own_cents prior_period_cents",
        own_cents=LONG,
        prior_period_cents=LONG,
    ),
    "sales_ledger": columns(
        "analog calendar_quarter tumor regimen lot_tag biomarker sales_cents national_cents",
        sales_cents=LONG,
        national_cents=LONG,
    ),
    "calibrated_sales": columns(
        "tumor calendar_quarter analog biomarker start_sales target_sales fitted_sales balanced",
        **dict.fromkeys(["start_sales", "target_sales", "fitted_sales"], DOUBLE),
        balanced=FLAG,
    ),
    "lookup_suggestions": columns(
        "lookup missed_key suggestion distance", distance=INT
    ),
    "observation_periods": columns(
        "hvid period_no period_start period_end service_days mx_claims rx_claims is_open",
        **dict.fromkeys(["period_no", "service_days"], INT),
        **dict.fromkeys(["period_start", "period_end"], DATE),
        **dict.fromkeys(["mx_claims", "rx_claims"], LONG),
        is_open=FLAG,
    ),
    "line_outcomes": columns(
        "tumor hvid lot line_start lookback_days outcome outcome_date",
        **dict.fromkeys(["lot", "lookback_days"], INT),
        **dict.fromkeys(["line_start", "outcome_date"], DATE),
    ),
    "mean_shapes": columns(
        "cluster_no cluster_size mean_shape",
        cluster_no=INT,
        cluster_size=LONG,
        mean_shape=ArrayType(DOUBLE),
    ),
}

# The column whose sum is recorded with each version of a table.
TOTAL_COLUMNS = {
    "national_sales": "sales",
    "regimens": "regimen_days",
    "historical_sales": "sales_final",
    "final_sales": "sales",
    "calibrated_sales": "fitted_sales",
}
# The partition column of each partitioned table. Partitions can be overwritten independently.
PARTITION_COLUMNS = {"regimens": "tumor"}

VERSIONED_TABLES = {
    "patient_claims": TABLES["accepted_claims"],
    "cohort": columns("hvid tumor_group source pt_batch_id"),
    "standing_claims": columns(
        ["source", *CLAIM_FIELDS, "pt_batch_id"], date_service=DATE
    ),
    "patient_regimens": columns(
        "tumor hvid regimen_start regimen regimen_days lot lot_tag biomarker patient_segment "
        "analog_molecule_name match_tag",
        regimen_start=DATE,
        regimen_days=INT,
        lot=INT,
    ),
    "sales_journal": columns(
        "analog calendar_quarter tumor regimen lot_tag biomarker posting_quarter entry_type cents",
        cents=LONG,
    ),
    "live_cohort": columns(
        "hvid tumor_group source evidence_rows first_date last_date",
        evidence_rows=LONG,
        first_date=DATE,
        last_date=DATE,
    ),
    "live_monthly_claims": columns(
        "pt_batch_id source product month_start claims", month_start=DATE, claims=LONG
    ),
    "live_seen_claims": columns(
        "pt_batch_id source product month_start claim_id", month_start=DATE
    ),
    "live_episodes": columns(
        "hvid product episode_start episode_end claim_rows",
        episode_start=DATE,
        episode_end=DATE,
        claim_rows=LONG,
    ),
    "live_national_sales": columns(
        "product calendar_quarter sales row_count unreadable_rows",
        sales=DOUBLE,
        row_count=LONG,
        unreadable_rows=LONG,
    ),
}

SALES_EXPORT_SCHEMA = columns(
    "analog analog_molecule_name regimen tumor lot_tag mono_doublet_triplet calendar_quarter "
    "biomarker patient_segment sales year route_of_administration class_of_moa market_share "
    "peak_share",
    **dict.fromkeys(["sales", "market_share", "peak_share"], DOUBLE),
)

# Amount columns in wide extracts are named after either the quarter's last month or its number.
MONTH_COLUMN = re.compile(r"sales_usd_mnf_(03|06|09|12)_([0-9]{4})", re.IGNORECASE)
QUARTER_COLUMN = re.compile(r"usd_mnf_q([1-4])_([0-9]{4})", re.IGNORECASE)


def parse_column_quarter(column_name: str) -> str | None:
    """Parse a wide sales column name into a quarter such as '2017 Q3', or None if it isn't one."""
    if match := MONTH_COLUMN.fullmatch(column_name):
        return f"{match[2]} Q{int(match[1]) // 3}"
    if match := QUARTER_COLUMN.fullmatch(column_name):
        return f"{match[2]} Q{match[1]}"
    return None


def build_wide_extract_schema(header: list[str]) -> StructType:
    """Build a wide sales extract's schema, with any quarter and `pack_id` columns in `header`."""
    extra_columns = [
        name
        for name in dict.fromkeys(header)
        if name == "pack_id" or parse_column_quarter(name)
    ]
    return columns(["country", "product", *extra_columns], pack_id=LONG)
