"""Streaming jobs. Each has the same signature, starts a query and reuses the batch operators.

Claims and sales can arrive months or years late and must all be counted, so there are no
watermarks. Results do not depend on row order or micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from therapyflow.operators import claims, cohort, episodes, national_sales, products
from therapyflow.plans import TreatmentPlan
from therapyflow.rules import DEFAULT_RULES, Rules
from therapyflow.sources.inputs import Inputs
from therapyflow.sources.warehouse import Warehouse
from therapyflow.streaming.landing import Landing
from therapyflow.streaming.upserts import UpsertTable

PRODUCT_MONTH_KEY = ["pt_batch_id", "source", "product", "month_start"]
LIVE_KEYS = {
    "live_cohort": cohort.COHORT_KEY,
    "live_monthly_claims": PRODUCT_MONTH_KEY,
    "live_seen_claims": [*PRODUCT_MONTH_KEY, "claim_id"],
    "live_episodes": episodes.COURSE_KEY,
    "live_national_sales": ["product", "calendar_quarter"],
}
LIVE_PARTITIONS = {"live_seen_claims": ["pt_batch_id", "month_start"]}


def get_live_table(warehouse: Warehouse, name: str, buckets: int = 1) -> UpsertTable:
    """Return a table maintained by the streaming jobs. `buckets` applies only to new tables."""
    table = warehouse.versioned(name)
    return UpsertTable(table, LIVE_KEYS[name], buckets, LIVE_PARTITIONS.get(name))


def _resolve_current_delivery(live_table: UpsertTable, inputs: Inputs) -> str | None:
    """Pin the table to the current delivery and return its ID. Raise if it is pinned to another.

    Each delivery resends the full history, so resuming with a later one would double-count it.
    """
    metadata_path = live_table.table.location / "_delivery.json"
    if not metadata_path.exists():
        metadata_path.write_note({"batch": inputs.batch})
    elif (pinned_batch := metadata_path.read_note()["batch"]) != inputs.batch:
        raise ValueError(
            f"{live_table.table.location} follows delivery {pinned_batch}, not {inputs.batch}"
        )
    return inputs.batch


def follow_cohort(
    landing: Landing, inputs: Inputs, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain `live_cohort`: the evidence count and date range per patient, tumor and source.

    The delivery and code lists are taken from `inputs` when the query starts.
    """
    table = get_live_table(warehouse, "live_cohort", landing.partitions)
    evidence_codes = TreatmentPlan(inputs, rules).keep("evidence_codes").evidence_codes
    active_claims = claims.get_active_claims(
        landing.feeds(), _resolve_current_delivery(table, inputs)
    )
    totals = (
        cohort.evidence(active_claims.filter("hvid IS NOT NULL"), evidence_codes)
        .groupBy(*table.keys)
        .agg(
            F.count("*").alias("evidence_rows"),
            F.min("date_service").alias("first_date"),
            F.max("date_service").alias("last_date"),
        )
    )
    return landing.start(table.writer(totals))


def follow_monthly_claims(
    landing: Landing, inputs: Inputs, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain `live_monthly_claims`: distinct claims per delivery, feed, product, service month.

    The stream is stateless. Each micro-batch is deduplicated against `live_seen_claims`, reading
    only the matching delivery and month partitions. Both tables apply a micro-batch at most once.
    """
    table = get_live_table(warehouse, "live_monthly_claims")
    seen = get_live_table(warehouse, "live_seen_claims")
    active_claims = claims.drop_withdrawn(landing.feeds())
    product_claims = products.resolve_product_names(
        active_claims, inputs["ndc_ref"], inputs["hcpcs_ref"]
    )

    def update_claim_counts(batch_df: DataFrame, batch_id: int) -> DataFrame:
        keys = batch_df.distinct()
        new_claims = seen.upsert(
            batch_id, lambda: keys.join(seen.read(keys), seen.keys, "left_anti")
        )
        new_counts = new_claims.groupBy(*table.keys).agg(F.count("*").alias("claims"))
        combined_counts = new_counts.unionByName(table.read(only_keys=new_counts))
        return combined_counts.groupBy(*table.keys).agg(F.sum("claims").alias("claims"))

    monthly_claims = product_claims.withColumn(
        "month_start", F.trunc("date_service", "month")
    )
    return landing.start(
        table.writer(monthly_claims.select(*seen.keys), update_claim_counts)
    )


def follow_episodes(
    landing: Landing, inputs: Inputs, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain `live_episodes`: pharmacy fills merged into episodes per patient and product.

    An episode summarizes all its fills, so the table itself serves as the state. New fills are
    merged with the stored episodes for the same patient and product, and the result replaces those
    episodes. Only the affected buckets are read.
    """
    table = get_live_table(warehouse, "live_episodes", landing.partitions)
    current_claims = claims.filter_batch(
        landing.stream("pharmacy_claims"), _resolve_current_delivery(table, inputs)
    )
    fills = claims.drop_withdrawn(current_claims).filter("hvid IS NOT NULL")
    product_fills = products.resolve_product_names(
        fills, inputs["ndc_ref"], inputs["hcpcs_ref"]
    )
    fills_with_coverage = products.with_supply_coverage(
        product_fills, inputs.get("dos_ref"), rules
    )

    def merge_with_stored(batch_df: DataFrame, _: int) -> DataFrame:
        service_days = products.service_days(batch_df)
        return episodes.merged_episodes(
            service_days, earlier=table.read(only_keys=service_days)
        )

    supply_intervals = fills_with_coverage.select(
        *table.keys, "date_service", "days_supply", "svc_end"
    )
    return landing.start(table.writer(supply_intervals, merge_with_stored))


def follow_national_sales(
    landing: Landing, inputs: Inputs, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain `live_national_sales`: long-extract sales and row counts per product and quarter."""
    table = get_live_table(warehouse, "live_national_sales")
    totals = (
        national_sales.long_amounts(landing.stream("sales_long"), rules)
        .groupBy(*table.keys)
        .agg(
            F.expr("sum(amount) AS sales"),
            F.expr("count(*) AS row_count"),
            F.expr("count_if(amount IS NULL) AS unreadable_rows"),
        )
    )
    return landing.start(table.writer(totals))
