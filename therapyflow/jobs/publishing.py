"""Publish refresh results as SQL views for analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from therapyflow.operators.frames import union_all
from therapyflow.sources import catalog
from therapyflow.sources.warehouse import Warehouse

# The latest version of `cohort` is published in addition to these tables.
PUBLISHED_TABLES = (
    "national_sales",
    "cohort_claims",
    "regimens",
    "historical_sales",
    "final_sales",
)


def get_publications(warehouse: Warehouse) -> dict[str, dict]:
    """Return the last published `versions`, `row_count` and `total` per namespace and table."""
    log_dir = warehouse.root / "publications"
    entries = (
        (log_dir / name).read_note()
        for name in log_dir.names()
        if name.endswith(".json")
    )
    return {entry["namespace"]: entry["tables"] for entry in entries}


def publish_results(warehouse: Warehouse, namespace: str) -> None:
    """Point the six result views in `namespace` at the current table versions without copying data.

    Later jobs, whether they succeed or fail, do not affect the views until this is called again.
    If a table is missing, no view is updated. An interrupted call leaves each view entirely on
    its old or its new snapshot, and is safe to retry.
    """
    cohort = warehouse.versioned("cohort")
    folders = {name: warehouse.folders(name) for name in PUBLISHED_TABLES}
    folders["cohort"] = [
        (version, cohort.folder(version)) for version in cohort.versions()[-1:]
    ]
    schemas = {name: warehouse.versioned(name).schema for name in PUBLISHED_TABLES}
    schemas["cohort"] = cohort.read([]).drop("pt_batch_id").schema

    catalog.create_namespace(namespace, warehouse.root / "_namespaces" / namespace)
    for name, version_dirs in folders.items():
        catalog.create_or_replace_view(
            warehouse.spark,
            catalog.quote_identifier(namespace, name),
            schemas[name],
            version_dirs,
        )

    versions = {
        name: sorted({version for version, _ in version_dirs})
        for name, version_dirs in folders.items()
    }
    table_metadata = {
        name: {"versions": versions[name]} | warehouse.measures(name)
        for name in folders
    }
    if get_publications(warehouse).get(namespace) != table_metadata:
        log_dir = warehouse.root / "publications"
        entry_path = log_dir / f"{len(log_dir.names()) + 1:08}.json"
        entry_path.write_note({"namespace": namespace, "tables": table_metadata})


def summarize_tumors(spark: SparkSession, namespace: str) -> DataFrame:
    """Aggregate patients, claims, treatment days and sales by tumor from the published views."""

    def aggregate_by_tumor(
        view_name: str, tumor_col: str, *agg_exprs: str
    ) -> DataFrame:
        df = spark.table(catalog.quote_identifier(namespace, view_name))
        return df.groupBy(F.col(tumor_col).alias("tumor")).agg(*map(F.expr, agg_exprs))

    summaries = [
        aggregate_by_tumor("cohort", "tumor_group", "count(DISTINCT hvid) AS patients"),
        aggregate_by_tumor("cohort_claims", "tumor_group", "count(*) AS claim_rows"),
        aggregate_by_tumor("regimens", "tumor", "sum(regimen_days) AS regimen_days"),
        aggregate_by_tumor(
            "final_sales",
            "tumor",
            "count(*) AS sales_rows",
            "sum(sales) FILTER (WHERE origin = 'claims') AS claims_sales",
            "sum(sales) FILTER (WHERE origin = 'history') AS history_sales",
        ),
    ]
    combined = union_all(summaries)
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:]]
    return combined.groupBy("tumor").agg(*sum_exprs)
