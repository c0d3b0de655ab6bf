"""Repair CSV lines with the wrong field count when the valid lines imply an unambiguous fix.

Two errors are handled: one unquoted value containing commas, and one omitted empty field. Either
can occur in any column. A column is a candidate if repairing it puts every other field in a column
where some valid line has the same value. A candidate is preferred if the merged value also occurs
in that column. A line is repaired only if all remaining candidates give the same result.

All numbers are treated as the same value, so that a coincidental match cannot decide between
adjacent numeric columns. Such lines stay rejected.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from therapyflow.operators.skew import salted_join
from therapyflow.sources import schemas
from therapyflow.sources.csv_files import column_name
from therapyflow.sources.csv_lines import LineLayout, SortedLines
from therapyflow.sources.scratch import materialize, scratch_scope

REPAIRS_SCHEMA = schemas.columns("file status raw_line column_name repaired_line")
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+),'
NUMBER_PATTERN = r"\A[-$]*+[0-9][0-9.,]*+\z"


def _hash_field_value(position: Column, value: Column) -> Column:
    return F.xxhash64(
        position, F.coalesce(F.regexp_replace(value, NUMBER_PATTERN, "0"), F.lit(""))
    )


def _get_known_values(valid_df: DataFrame, layout: LineLayout) -> DataFrame:
    keys = [
        _hash_field_value(F.lit(i), F.col(name).cast("string"))
        for name, i in layout.places.items()
    ]
    known_values = valid_df.select(F.explode(F.array(*keys)).alias("key")).distinct()
    return known_values.withColumn("known", F.lit(True))


def _fields_to_merge(at: Column) -> Column:
    """Return the merged value for a repair at column index `at`; empty for a missing field."""
    return F.array_join(F.slice("fields", at + 1, F.col("surplus") + 1), ",")


def _compute_repair_evidence(
    malformed_df: DataFrame, known_values: DataFrame, layout: LineLayout
) -> DataFrame:
    """Match the fields of each `line` against the known values, aligning from both ends.

    `head` is the index of the first unknown field when left-aligned, and `tail` of the last when
    right-aligned. `confirmed` lists the columns in which the merged value is known.
    """

    def build_lookups(
        side: str, values: Column | str, offset: Column | int = 0
    ) -> Column:
        def build_lookup(value: Column, at: Column) -> Column:
            fields = {
                "side": F.lit(side),
                "at": at,
                "place": at - offset,
                "text": value,
            }
            return F.struct(*[field.alias(name) for name, field in fields.items()])

        return F.transform(values, build_lookup)

    merged_values = F.transform(
        F.lit(list(range(len(layout.headings)))), _fields_to_merge
    )
    alignments = [
        build_lookups("head", "fields"),
        build_lookups("tail", "fields", F.col("surplus")),
    ]
    lookups = malformed_df.select(
        "line", F.inline(F.concat(*alignments, build_lookups("joined", merged_values)))
    )
    unquoted = F.replace(
        F.regexp_replace("text", r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    # Columns outside the schema are not read, so they accept any value.
    lookups = lookups.filter(F.col("place").isin(*layout.places.values()))
    keyed_df = lookups.select(
        "line", "side", "at", _hash_field_value(F.col("place"), unquoted).alias("key")
    )
    return (
        salted_join(keyed_df, known_values, ["key"], "left")
        .groupBy("line")
        .agg(
            F.expr("min(at) FILTER (WHERE side = 'head' AND known IS NULL) AS head"),
            F.expr("max(at) FILTER (WHERE side = 'tail' AND known IS NULL) AS tail"),
            F.expr(
                "collect_set(at) FILTER (WHERE side = 'joined' AND known) AS confirmed"
            ),
        )
    )


def _select_unambiguous_repairs(
    evidence_df: DataFrame, layout: LineLayout
) -> DataFrame:
    num_columns = len(layout.headings)
    surplus = F.col("surplus")

    def is_candidate(at: Column) -> Column:
        others_match = (at <= F.coalesce("head", at)) & (
            at + surplus >= F.coalesce("tail", F.lit(-1))
        )
        return others_match & ~_fields_to_merge(at).contains('"')

    def build_repaired_line(at: Column) -> Column:
        value = F.when(
            surplus > 0, F.concat(F.lit('"'), _fields_to_merge(at), F.lit('"'))
        ).otherwise("")
        trailing_fields = F.slice("fields", at + surplus + 2, num_columns)
        return F.concat_ws(",", F.slice("fields", 1, at), value, trailing_fields)

    # A column being empty in other rows is not evidence that it was the one omitted here.
    is_confirmed = (surplus > 0) & F.arrays_overlap("columns", "confirmed")
    preferred_columns = F.when(is_confirmed, F.array_intersect("columns", "confirmed"))
    column_names = F.lit(list(map(column_name, layout.headings)))
    return (
        evidence_df.withColumn(
            "columns", F.filter(F.lit(list(range(num_columns))), is_candidate)
        )
        .withColumn("columns", F.coalesce(preferred_columns, "columns"))
        .withColumn(
            "results", F.array_distinct(F.transform("columns", build_repaired_line))
        )
        .select(
            "raw_line",
            column_names[F.array_min("columns")].alias("column_name"),
            F.explode(F.when(F.size("results") == 1, F.col("results"))).alias(
                "repaired_line"
            ),
        )
    )


def repair_lines(lines: SortedLines) -> tuple[SortedLines, DataFrame]:
    """Return `lines` with repairable lines loaded, plus one `REPAIRS_SCHEMA` row per repair.

    Duplicate malformed lines are evaluated once and get the same repair. Blank lines, lines with
    stray quotes and lines missing several fields stay rejected, as they may have lost data.
    Repaired lines are not used as evidence for other repairs.
    """
    layout, raw_line = lines.layout, F.col("raw_line")
    candidates = lines.rejected.filter(
        F.col("status").isin("too_many", "too_few") & (raw_line != "")
    )
    if layout is None or candidates.isEmpty():
        return lines, schemas.empty_dataframe(lines.loaded.sparkSession, REPAIRS_SCHEMA)
    malformed_df = (
        candidates.select("raw_line")
        .distinct()
        .withColumn(
            "fields",
            F.regexp_extract_all(F.concat(raw_line, F.lit(",")), F.lit(FIELD_PATTERN)),
        )
        .withColumn("surplus", F.size("fields") - len(layout.headings))
        .filter("surplus >= -1")
    )
    with scratch_scope() as persist_result:
        malformed_df = materialize(
            malformed_df.withColumn("line", F.monotonically_increasing_id()), "broken"
        )
        evidence_df = _compute_repair_evidence(
            malformed_df, _get_known_values(lines.loaded, layout), layout
        )
        repairs = _select_unambiguous_repairs(
            malformed_df.join(evidence_df, "line"), layout
        )
        repair_results = persist_result(
            salted_join(lines.rejected, repairs, ["raw_line"], "left"), "repairs"
        )
    repaired_df = repair_results.filter("repaired_line IS NOT NULL").select(
        *REPAIRS_SCHEMA.names
    )
    parsed_df = repaired_df.select(layout.cells(F.col("repaired_line")).alias("cells"))
    typed_df = parsed_df.select(
        *[value.alias(name) for name, value in layout.typed(F.col("cells")).items()]
    )
    rejected_df = repair_results.filter("repaired_line IS NULL").select(
        *lines.rejected.columns
    )
    return (
        replace(lines, loaded=lines.loaded.unionByName(typed_df), rejected=rejected_df),
        repaired_df,
    )
