"""Profiling, validating, comparing and merging deliveries of the claim feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from therapyflow.functions.codes import is_drug_code
from therapyflow.functions.dates import month_number
from therapyflow.functions.numbers import supply_days
from therapyflow.operators.claims import filter_batch, drop_withdrawn
from therapyflow.operators.codes import CODE_KEY, standardize_codes
from therapyflow.operators.frames import union_all
from therapyflow.operators.products import DRUG_NAME_EXPR, PROCEDURE_NAME_EXPR
from therapyflow.operators.repeats import split_duplicate_candidates
from therapyflow.operators.skew import anti_join, broadcast_if_small, salted_join
from therapyflow.sources.scratch import materialize

CLAIM_KEY = ["source", "claim_id"]
CODE_SYSTEMS = {"ndc_code": "NDC", "procedure_code": "HCPCS", "diagnosis_code": "ICD10"}

# Earlier dates of service are the supplier's placeholders.
FIRST_PLAUSIBLE_YEAR = 1901


def _to_batch_id(date_col: Column | str) -> Column:
    """Format a date as yyyyMMdd so it can be compared with batch ids."""
    return F.date_format(date_col, "yyyyMMdd")


def is_implausible_date() -> Column:
    """Check if the service date is a placeholder or after the batch date; null if it is missing."""
    is_placeholder = F.year("date_service") < FIRST_PLAUSIBLE_YEAR
    return is_placeholder | (_to_batch_id("date_service") > F.col("pt_batch_id"))


def profile_batches(feeds: DataFrame, current_batch: str | None) -> DataFrame:
    """Profile the size, null counts, duplicates and date range of each feed's batches.

    Each distinct count runs as a separate aggregation, so it shuffles only the values it counts.
    """
    group_keys = ["source", "pt_batch_id"]
    by_batch = feeds.groupBy(*group_keys)
    _, duplicate_candidates = split_duplicate_candidates(feeds)
    duplicate_counts = duplicate_candidates.groupBy(*feeds.columns).agg(
        F.count("*").alias("copies")
    )
    metric_dfs = [
        by_batch.agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(logical_delete_reason) AS deleted_rows"),
            F.expr("count_if(hvid IS NULL) AS no_patient_rows"),
            F.expr("count_if(date_service IS NULL) AS no_date_rows"),
            F.expr("min(date_service) AS first_date"),
            F.expr("max(date_service) AS last_date"),
        ),
        by_batch.agg(F.expr("count(DISTINCT claim_id) AS claims")),
        by_batch.agg(F.expr("count(DISTINCT hvid) AS patients")),
        duplicate_counts.groupBy(*group_keys).agg(
            F.expr("sum(copies - 1) AS repeated_rows")
        ),
    ]
    count_cols = "row_count claims patients deleted_rows no_patient_rows no_date_rows repeated_rows"
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in count_cols.split()]
    date_bounds = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    profile = union_all(metric_dfs).groupBy(*group_keys).agg(*totals, *date_bounds)
    return profile.withColumn(
        "is_current", F.col("pt_batch_id").eqNullSafe(current_batch)
    )


def with_rejection_reasons(claims: DataFrame) -> DataFrame:
    """Add `reasons`: a comma-separated list of failed validation checks, or null for valid rows."""
    rejection_rules = {
        "no_patient": F.expr("hvid IS NULL OR trim(hvid) = ''"),
        "no_date": F.expr("date_service IS NULL"),
        "odd_date": is_implausible_date(),
        "bad_ndc": ~is_drug_code("ndc_code"),
        "bad_supply": F.col("days_supply").isNotNull()
        & supply_days("days_supply").isNull(),
    }
    reasons = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in rejection_rules.items()]
    )
    return claims.withColumn("reasons", F.nullif(reasons, F.lit("")))


def _flag_catalog_codes(catalog: DataFrame, batch: str | None) -> DataFrame:
    batch_id = F.col("pt_batch_id")
    return catalog.select(
        *CODE_KEY,
        (batch_id == batch).alias("current"),
        (batch_id < batch).alias("older"),
    )


def _extract_claim_codes(claims: DataFrame) -> DataFrame:
    codes = claims.withColumnsRenamed(CODE_SYSTEMS).unpivot(
        "hvid", [*CODE_SYSTEMS.values()], *CODE_KEY
    )
    return standardize_codes(codes.filter("code IS NOT NULL"))


def find_unmapped_codes(
    claims: DataFrame, catalog: DataFrame, code_lists: DataFrame, batch: str | None
) -> DataFrame:
    """Find claim codes missing from the batch's catalog; flag any in older batches or code lists."""
    catalog_codes = _flag_catalog_codes(catalog, batch)
    all_codes = standardize_codes(
        union_all([catalog_codes, code_lists.selectExpr(*CODE_KEY, "true AS listed")])
    )
    known_codes = all_codes.groupBy(*CODE_KEY).agg(
        *[F.bool_or(flag).alias(flag) for flag in ("current", "older", "listed")]
    )
    return (
        _extract_claim_codes(claims)
        .join(broadcast_if_small(known_codes), CODE_KEY, "left")
        .filter("current IS NOT TRUE")
        .groupBy(*CODE_KEY)
        .agg(
            F.expr("count(*) AS claim_rows"),
            F.expr("count(DISTINCT hvid) AS patients"),
            F.expr("bool_or(older IS TRUE) AS in_older_batch"),
            F.expr("bool_or(listed IS TRUE) AS in_code_ref"),
        )
    )


def audit_code_lists(
    claims: DataFrame, catalog: DataFrame, code_lists: DataFrame, batch: str | None
) -> DataFrame:
    """Report the `status` and claim volume of each listed code and each missing drug code.

    An unlisted drug code is 'missing' if the batch's catalog maps it to a listed product name.
    """
    meaning_expr = f"""CASE code_system WHEN 'NDC' THEN {DRUG_NAME_EXPR} WHEN 'HCPCS' THEN {PROCEDURE_NAME_EXPR}
                                   ELSE lower(tumor_group) END AS meaning"""
    listed_codes = code_lists.selectExpr(*CODE_KEY, "true AS listed", meaning_expr)
    products = code_lists.filter("code_system = 'NDC'").selectExpr(
        "lower(product) AS name"
    )
    expected_codes = (
        filter_batch(catalog, batch)
        .filter("code_system = 'NDC'")
        .selectExpr(*CODE_KEY, "explode(array(lower(level3), lower(level4))) AS name")
        .join(products, "name", "left_semi")
        .selectExpr(*CODE_KEY, "true AS expected")
    )
    all_codes = standardize_codes(
        union_all([listed_codes, expected_codes, _flag_catalog_codes(catalog, batch)])
    )
    flags = [
        F.bool_or(flag).alias(flag)
        for flag in ("listed", "expected", "current", "older")
    ]
    code_statuses = (
        all_codes.groupBy(*CODE_KEY)
        .agg(F.size(F.collect_set("meaning")).alias("meanings"), *flags)
        .filter("code IS NOT NULL AND (listed OR expected)")
        .selectExpr(
            *CODE_KEY,
            """CASE WHEN listed IS NULL THEN 'missing' WHEN meanings > 1 THEN 'conflict'
                    WHEN current THEN 'ok' WHEN older THEN 'retired'
                    ELSE 'unknown' END AS status""",
            "meanings",
        )
    )
    claim_codes = salted_join(
        _extract_claim_codes(claims),
        code_statuses.select(CODE_KEY),
        CODE_KEY,
        "left_semi",
    )
    claim_volume = claim_codes.groupBy(*CODE_KEY).agg(
        F.expr("count(*) AS claim_rows"), F.expr("count(DISTINCT hvid) AS patients")
    )
    return code_statuses.join(claim_volume, CODE_KEY, "left").fillna(0)


def compute_month_completeness(feeds: DataFrame, batch: str | None) -> DataFrame:
    """Compute the share of claims in `batch` present in each earlier batch, by service month.

    Collecting the batch ids per claim lets the feeds be scanned and shuffled only once.
    """
    batch_id = F.col("pt_batch_id")
    claims = (
        drop_withdrawn(feeds)
        .filter((batch_id <= batch) & F.col("date_service").isNotNull())
        .groupBy(*CLAIM_KEY, F.trunc("date_service", "month").alias("month_start"))
        .agg(
            F.collect_set(batch_id).alias("batches"),
            F.bool_or(batch_id == batch).alias("stays"),
        )
    )
    counts = (
        claims.withColumn("pt_batch_id", F.explode("batches"))
        .groupBy("source", "pt_batch_id", "month_start")
        .agg(
            F.count("*").alias("claims_then"), F.count_if("stays").alias("claims_known")
        )
    )
    counts = materialize(counts, "claims-per-month")

    iso_date = F.regexp_replace(batch_id, r"^(\d{4})(\d\d)", "$1-$2-")
    batch_date = F.when(batch_id.rlike(r"^\d{8}\z"), iso_date.try_cast("date"))
    prior_counts = counts.filter((batch_id < batch) & batch_date.isNotNull())
    prior_batches = prior_counts.groupBy("source").agg(
        F.collect_set(batch_id).alias("batches")
    )
    current_counts = filter_batch(counts, batch).join(
        broadcast_if_small(prior_batches), "source"
    )
    current_counts = current_counts.selectExpr(
        "source",
        "explode(batches) AS pt_batch_id",
        "month_start",
        "claims_then AS claims_now",
    )
    lag_months = (month_number(batch_date) - month_number("month_start")).alias(
        "lag_months"
    )
    measures = ["claims_then", "claims_now", "claims_known"]
    return (
        union_all([prior_counts, current_counts])
        .groupBy("source", "pt_batch_id", "month_start", lag_months)
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in measures])
        .filter("lag_months >= 0")
        .withColumn("completeness", F.try_divide("claims_known", "claims_now"))
    )


def diff_batches(
    feeds: DataFrame, old_batch: str | None, new_batch: str | None
) -> DataFrame:
    """Return the claims whose distinct rows differ between two batches, with the change type.

    Uses a group-by instead of a join: rows are compared on all columns, and a claim with very many
    rows is still distributed across all tasks, which avoids skew.
    """
    batch_id = F.col("pt_batch_id")
    flagged_rows = (
        feeds.filter((batch_id == old_batch) | (batch_id == new_batch))
        .groupBy(*feeds.drop("pt_batch_id").columns)
        .agg(
            F.bool_or(batch_id != new_batch).alias("in_old"),
            F.bool_or(batch_id == new_batch).alias("in_new"),
        )
    )
    claims = flagged_rows.groupBy(*CLAIM_KEY).agg(
        F.expr("count_if(in_old) AS old_rows"),
        F.expr("count_if(in_new) AS new_rows"),
        F.expr("bool_or(in_old != in_new) AS differs"),
        F.expr("bool_or(in_old AND logical_delete_reason IS NULL) AS was_live"),
        F.expr("bool_or(in_new AND logical_delete_reason IS NULL) AS is_live"),
        (_to_batch_id(F.min("date_service")) < old_batch).alias("was_due"),
    )
    return claims.filter("differs").selectExpr(
        *CLAIM_KEY,
        """CASE WHEN new_rows = 0 THEN 'withdrawn'
                WHEN old_rows = 0 THEN if(was_due, 'late', 'new')
                WHEN was_live AND NOT is_live THEN 'deleted'
                ELSE 'changed' END AS change""",
        "old_rows",
        "new_rows",
    )


def upsert_delivery(target: DataFrame, delivery: DataFrame) -> DataFrame:
    """Replace each delivered claim's rows in `target` with its non-deleted delivery rows, if any.

    Unique delivery rows skip the shuffle, so they compress as well as they did in the feed.
    """
    unchanged_rows = anti_join(
        target, delivery.select(*CLAIM_KEY).distinct(), CLAIM_KEY
    )
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        drop_withdrawn(delivery).select(*target.columns)
    )
    return union_all([unchanged_rows, unique_rows, duplicate_candidates.distinct()])


def diff_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Return each changed key with its `action` and `old` and `new` rows. Keys must be unique."""
    joined = old.selectExpr(*keys, "struct(*) AS old").join(
        new.selectExpr(*keys, "struct(*) AS new"), keys, "full"
    )
    action_expr = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return joined.filter("old IS DISTINCT FROM new").withColumn(
        "action", F.expr(action_expr)
    )


def apply_changes(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Apply the inserts, updates and deletes from `diff_rows` to `target`."""
    upserts = changes.filter("action != 'delete'").select("new.*")
    return target.join(changes, keys, "left_anti").unionByName(upserts)
