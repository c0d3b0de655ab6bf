"""Assign lines of therapy, label regimen runs and build the regimen table for sales allocation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.functions.regimens import therapy_line_label
from therapyflow.operators.skew import broadcast_if_small

RUN_COLUMNS = ["tumor", "hvid", "regimen_start", "regimen", "regimen_days"]
LABEL_COLUMNS = ["biomarker", "patient_segment", "analog_molecule_name"]


def number_lines(matches: DataFrame, scope: DataFrame) -> DataFrame:
    """Assign a line of therapy number (`lot`) to each patient's matched runs.

    A new line starts on a complete switch, or when a product is added to a regimen that lasted at
    least the tumor's `new_lot_days`. Unmatched runs are skipped and get a null `lot`.
    """
    patient_window = Window.partitionBy("hvid", "matched").orderBy("regimen_start")
    thresholds = scope.selectExpr("tumor_group AS tumor", "new_lot_days")
    new_line_flag = F.expr("""CASE WHEN NOT matched THEN NULL
                WHEN NOT arrays_overlap(products, before.products) THEN 1
                WHEN before.regimen_days >= new_lot_days
                     AND size(array_except(products, before.products)) > 0 THEN 1
                ELSE 0 END""")
    return (
        matches.join(broadcast_if_small(thresholds), "tumor", "left")
        .withColumn(
            "before", F.lag(F.struct("products", "regimen_days")).over(patient_window)
        )
        .withColumn("new_lot_flag", new_line_flag)
        .withColumn("lot", (F.sum("new_lot_flag").over(patient_window) + 1).cast("int"))
        .select(
            *RUN_COLUMNS,
            "new_lot_flag",
            "lot",
            therapy_line_label(F.col("lot")).alias("lot_tag"),
        )
    )


def label_runs(lines: DataFrame, regimens: DataFrame) -> DataFrame:
    """Join each run to the approval labels for its regimen and line, if any."""
    labels = regimens.withColumnRenamed("line_of_therapy_approved", "lot_tag")
    labelled_runs = lines.join(
        broadcast_if_small(labels), ["tumor", "regimen", "lot_tag"], "left"
    )
    return labelled_runs.selectExpr(
        *RUN_COLUMNS,
        "lot",
        "lot_tag",
        *LABEL_COLUMNS,
        "if(biomarker IS NULL OR patient_segment IS NULL, 'other', 'match') AS match_tag",
    )


def regimen_table(labelled_runs: DataFrame) -> DataFrame:
    """Sum treatment days by tumor, regimen, line and start date, dropping the patient token."""
    return (
        labelled_runs.groupBy(
            "tumor", "regimen", "lot", "regimen_start", *LABEL_COLUMNS
        )
        .agg(F.expr("sum(regimen_days) AS regimen_days"))
        .selectExpr(
            "tumor",
            "regimen",
            "date_format(regimen_start, 'yyyy-MM') AS yr_mnth",
            "lot",
            "regimen_start",
            *LABEL_COLUMNS,
            "regimen_days",
        )
    )


def patient_lines(lines: DataFrame) -> DataFrame:
    """Return the dates, first regimen, treated days and next line start per patient and line."""
    next_line_start = F.lead("line_start").over(
        Window.partitionBy("hvid").orderBy("lot")
    )
    return (
        lines.filter("lot IS NOT NULL")
        .groupBy("tumor", "hvid", "lot", "lot_tag")
        .agg(
            F.expr("min(regimen_start) AS line_start"),
            F.expr("max(date_add(regimen_start, regimen_days - 1)) AS line_end"),
            F.expr("min_by(regimen, regimen_start) AS first_regimen"),
            F.expr("count(*) AS runs"),
            F.expr("sum(regimen_days) AS treated_days"),
        )
        .withColumn("next_line_start", next_line_start)
    )
