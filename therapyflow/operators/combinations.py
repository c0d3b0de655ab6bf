"""Frequent itemset mining for products that are given together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.functions.regimens import format_regimen
from therapyflow.operators.frames import union_all
from therapyflow.operators.skew import broadcast_if_small, salted_join
from therapyflow.sources.scratch import materialize

ITEMSET_KEY = ["tumor", "products"]


def _count_patients(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(*ITEMSET_KEY).agg(
        F.count_distinct("hvid").alias("patients")
    )


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend each itemset by one item, once per product in its run that sorts after all its items."""
    return candidates.selectExpr(
        "*", "posexplode(rest) AS (position, added)"
    ).selectExpr(
        "tumor",
        "hvid",
        "array_append(products, added) AS products",
        "slice(rest, position + 2, size(rest)) AS rest",
    )


def find_frequent_combinations(
    runs: DataFrame, approved: DataFrame, min_patients: int = 2, min_percent: float = 1
) -> DataFrame:
    """Find sets of two or more products given in one run that meet the minimum support per tumor.

    Uses Apriori: itemsets grow level by level, and only frequent ones are extended. Enumerating all
    subsets is intractable for a catch-all patient token with dozens of concurrent products. MLlib's
    FP-growth is unsuitable because it would count runs rather than distinct patients.
    """
    baskets = (
        runs.filter("long_enough")
        .selectExpr("tumor", "hvid", "products AS rest")
        .distinct()
    )
    empty_itemset = F.array().cast("array<string>")
    baskets = materialize(baskets, "baskets").withColumn("products", empty_itemset)
    totals = _count_patients(baskets).selectExpr("tumor", "patients AS treated")
    totals = broadcast_if_small(materialize(totals, "treated"))
    is_frequent = (
        f"patients >= {min_patients} AND 100 * patients >= {min_percent} * treated"
    )

    def find_frequent_itemsets(candidates: DataFrame) -> DataFrame:
        itemsets = _count_patients(candidates).join(totals, "tumor").filter(is_frequent)
        return materialize(itemsets, "frequent-sets")

    singletons_by_tumor = find_frequent_itemsets(_extend_itemsets(baskets)).groupBy(
        "tumor"
    )
    frequent_items = singletons_by_tumor.agg(
        F.expr("collect_list(products[0]) AS common")
    )
    pruned_items = F.sort_array(F.array_intersect("rest", "common"))
    prefixes = _extend_itemsets(
        salted_join(baskets, frequent_items, ["tumor"]).withColumn("rest", pruned_items)
    )
    levels = [find_frequent_itemsets(_extend_itemsets(prefixes))]
    while not levels[-1].isEmpty():
        extensible = _extend_itemsets(prefixes).filter("size(rest) > 0")
        prefixes = materialize(
            salted_join(extensible, levels[-1], ITEMSET_KEY, "left_semi"), "survivors"
        )
        levels.append(find_frequent_itemsets(_extend_itemsets(prefixes)))

    approved_itemsets = approved.selectExpr(*ITEMSET_KEY, "true AS listed").distinct()
    return (
        union_all(levels)
        .join(broadcast_if_small(approved_itemsets), ITEMSET_KEY, "left")
        .withColumn("combination", format_regimen("products"))
        .selectExpr(
            "tumor",
            "combination",
            "size(products) AS drug_count",
            "patients",
            "patients / treated AS support",
            "listed IS TRUE AS approved",
        )
    )
