"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a per-node minimum and a join, so a high-degree node is not confined to a single task,
and long chains converge in a number of steps logarithmic in their length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapyflow.llm.tasks import store
from therapyflow.operators.skew import salted_join


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = salted_join(edges_df, min_neighbours_df, ["low"], "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(edges_df, _min_neighbours(edges_df), ["high"])
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(node.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("inner")
    )
    return nodes_df.agg(F.count_if("inner")).first()[0] == 0


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given edges as `left_id` and `right_id`.

    A component is identified by its smallest node, which gets no row of its own. Self-loops and
    edges with a null endpoint are ignored.
    """
    edges_df = pairs_df.filter(F.col("left_id") != F.col("right_id")).select(
        F.greatest("left_id", "right_id").alias("high"),
        F.least("left_id", "right_id").alias("low"),
    )
    edges_df = store(edges_df.distinct(), "edges")
    while not _is_star_forest(edges_df):
        edges_df = store(_small_star(store(_large_star(edges_df), "edges")), "edges")
    return edges_df.toDF("node", "component")
