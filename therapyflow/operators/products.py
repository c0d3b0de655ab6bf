"""Map claim codes to products and compute their supply coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.functions.codes import pad_drug_code
from therapyflow.functions.numbers import supply_days
from therapyflow.operators.skew import broadcast_if_small
from therapyflow.rules import DEFAULT_RULES, Rules

# Chemotherapies and aromatase inhibitors are tracked by drug class, all other products by name.
DRUG_NAME_EXPR = """CASE WHEN chemo_non_chemo = 'Chemo' THEN 'chemo'
                    WHEN aromatase_inhibitor = 'Yes' THEN 'ai'
                    ELSE lower(product) END"""
PROCEDURE_NAME_EXPR = """CASE WHEN chemo_non_chemo = 'Chemo' THEN 'chemo'
                         ELSE lower(coalesce(product, molecule_name)) END"""


def resolve_product_names(
    claims: DataFrame, ndc_ref: DataFrame, hcpcs_ref: DataFrame
) -> DataFrame:
    """Explode each dated claim row into one row per matching `product`. Supports streaming.

    Match on the drug code first, falling back to the procedure code if it yields no product.
    """
    drug_lookup = ndc_ref.groupBy(pad_drug_code("code").alias("drug_code")).agg(
        F.expr(f"collect_set({DRUG_NAME_EXPR}) AS by_drug")
    )
    procedure_lookup = hcpcs_ref.groupBy(F.col("code").alias("procedure_code")).agg(
        F.expr(f"collect_set({PROCEDURE_NAME_EXPR}) AS by_procedure")
    )
    return (
        claims.filter("date_service IS NOT NULL")
        .withColumn("drug_code", pad_drug_code("ndc_code"))
        .join(broadcast_if_small(drug_lookup), "drug_code", "left")
        .join(broadcast_if_small(procedure_lookup), "procedure_code", "left")
        .selectExpr(
            *claims.columns,
            "explode(if(size(by_drug) > 0, by_drug, by_procedure)) AS product",
        )
    )


def with_supply_coverage(
    product_claims: DataFrame,
    supply_ref: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add `days_supply`, `grace_period` and the last covered day, `svc_end`.

    The claim's own supply takes precedence, followed by `supply_ref` and then `rules`. If
    `supply_ref` has several rows for a product, the maximum is used. Negative values are ignored.
    """
    supply = F.lit(rules.days_supply)
    grace = F.lit(rules.grace_period)
    if supply_ref is not None:
        defaults = supply_ref.groupBy(F.lower("product_name").alias("product")).agg(
            F.expr("max(days_supply) FILTER (WHERE days_supply >= 0) AS usual_supply"),
            F.expr("max(grace_period) FILTER (WHERE grace_period >= 0) AS usual_grace"),
        )
        product_claims = product_claims.join(
            broadcast_if_small(defaults), "product", "left"
        )
        supply = F.coalesce("usual_supply", supply)
        grace = F.coalesce("usual_grace", grace)
    return (
        product_claims.withColumns(
            {
                "days_supply": F.coalesce(supply_days("days_supply"), supply),
                "grace_period": grace,
            }
        )
        .withColumn(
            "svc_end", F.expr("date_add(date_service, days_supply + grace_period)")
        )
        .drop("usual_supply", "usual_grace")
    )


def service_days(product_claims: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate product claims to one row per patient, product and service date.

    Episodes only need this grain, and it protects their windows from skew: even a catch-all token
    has at most one row per product and day downstream. The aggregation itself handles skew through
    map-side partial aggregation and a shuffle key that includes the product and date.
    """
    return product_claims.groupBy("hvid", "product", "date_service", *extra_keys).agg(
        F.expr("min(svc_end) AS first_end"),
        F.expr("max(svc_end) AS last_end"),
        F.expr("max(days_supply) AS days_supply"),
        F.expr("count(*) AS claim_rows"),
    )
