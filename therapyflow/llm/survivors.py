"""Apply deduplication verdicts to full document rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.llm.documents import text_or_empty, unnest_columns, nest_columns
from therapyflow.llm.tasks import store
from therapyflow.operators.bloom import build_bloom_predicate
from therapyflow.operators.frames import union_all
from therapyflow.operators.skew import salted_join


def deduplicate_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one row of `docs` for each (`doc_id`, `text_hash`) marked `kept` in `verdicts`.

    `verdicts` has one row per row of `docs`. Most rows are neither dropped nor duplicated. A Bloom
    filter on the dropped or duplicated keys lets them bypass the join, so their text is not
    shuffled.
    """
    grouped_verdicts = verdicts.groupBy(F.struct("doc_id", "text_hash").alias("key"))
    key_stats_df = grouped_verdicts.agg(
        F.bool_or("kept").alias("stays"), F.count("*").alias("rows")
    )
    affected_keys_df = store(
        key_stats_df.filter("rows > 1 OR NOT stays").drop("rows"), "contested"
    )

    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(text_or_empty())
    keyed_df = nest_columns(
        docs, key=F.struct(doc_id.alias("doc_id"), text_hash.alias("text_hash"))
    )
    is_candidate = build_bloom_predicate(affected_keys_df, ["key"])
    joined_df = salted_join(
        store(keyed_df.filter(is_candidate), "doubtful"),
        affected_keys_df,
        ["key"],
        "left",
    )
    retained_dfs = [
        keyed_df.filter(~is_candidate),
        joined_df.filter(F.isnull("stays")),
        joined_df.filter("stays").dropDuplicates(["key"]),
    ]
    return unnest_columns(union_all([df.select("row") for df in retained_dfs]))
