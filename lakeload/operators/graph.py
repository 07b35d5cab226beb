"""Find connected components and parent-chain roots in a logarithmic number of iterations.

Every iteration is checkpointed to shared storage, which truncates lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
    when,
)

from lakeload.operators.relational import union_all
from lakeload.operators.skew import hot_keys, skew_aware_join
from lakeload.session import pin

_EDGES_PER_TASK = 1_000_000


def linked_groups(df: DataFrame, node_column: str, value_column: str) -> DataFrame:
    """Find the connected components of nodes linked, directly or transitively, by a shared non-null value.

    Returns each node with ``group_id``, the minimum node of its component, and ``group_size``. Nodes that share
    a value are linked only to the minimum among them, never pairwise.
    """
    node_values_df = pin(
        df.select(col(node_column).alias("node"), value_column)
        .dropna(subset=["node"])
        .distinct()
    )
    non_null_df = node_values_df.dropna(subset=[value_column])
    value_stats_df = non_null_df.groupBy(value_column).agg(
        F.min("node").alias("low"), count("*").alias("holders")
    )
    edges_df = skew_aware_join(
        non_null_df, value_stats_df.where(col("holders") > 1), value_column, "inner"
    )
    stars_df = to_star_forest(
        edges_df.select(col("node").alias("high"), "low").where(
            col("high") > col("low")
        )
    )

    sizes_df = stars_df.groupBy("low").agg((count("*") + 1).alias("group_size"))
    components_df = union_all(
        [
            skew_aware_join(stars_df, sizes_df, "low"),
            sizes_df.withColumn("high", col("low")),
        ]
    )
    return (
        node_values_df.select("node")
        .distinct()
        .join(components_df.withColumnRenamed("high", "node"), "node", "left")
        .select(
            col("node").alias(node_column),
            coalesce("low", "node").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def to_star_forest(edges_df: DataFrame) -> DataFrame:
    """Rewire ``high > low`` edges until every node points directly to the minimum node of its component.

    Implements the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), computing each neighbourhood's minimum with an aggregate instead of collecting a list.
    """
    edges_df = pin(edges_df.distinct())
    # The edge count never grows, so one count is enough to size the partitions and samples of every iteration.
    edge_count = edges_df.count()
    num_partitions = max(
        edges_df.sparkSession.sparkContext.defaultParallelism,
        edge_count // _EDGES_PER_TASK,
    )
    edges_df = edges_df.coalesce(num_partitions)
    while not _is_star_forest(edges_df):
        min_neighbours_df = edges_df.groupBy(col("high").alias("low")).agg(
            F.min("low").alias("lowest")
        )
        joined_df = skew_aware_join(
            edges_df,
            min_neighbours_df,
            "low",
            hot=hot_keys(edges_df, "low", edge_count),
        )
        edges_df = pin(
            joined_df.select("high", coalesce("lowest", "low").alias("low")).coalesce(
                num_partitions
            )
        )

        min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
        joined_df = skew_aware_join(
            edges_df,
            min_neighbours_df,
            "high",
            hot=hot_keys(edges_df, "high", edge_count),
        )
        new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
        edges_df = pin(
            joined_df.select(new_high.alias("high"), col("lowest").alias("low"))
            .distinct()
            .coalesce(num_partitions)
        )
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edge."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("points", "node")
    )
    has_extra_edges = (F.max("points") == 1) & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def find_chain_roots(df: DataFrame, node_column: str, parent_column: str) -> DataFrame:
    """Resolve each node's parent chain by pointer jumping, returning ``root_id``, ``depth`` and ``outcome``.

    ``df`` must have one row per node. A chain is 'rooted' if it ends at a null parent and 'broken' if it ends at
    a missing parent. One that never ends is a 'loop', and has no root or depth. Each iteration doubles the
    distance covered; if an iteration resolves no new chain, the remaining chains must be loops.
    """
    is_root = col(parent_column).isNull()
    chains_df = pin(
        df.select(
            col(node_column).alias("node"),
            col(node_column).alias("last"),
            col(parent_column).alias("next"),
            lit(0).cast("long").alias("depth"),
            when(is_root, "rooted").alias("outcome"),
        )
    )
    is_pending = col("outcome").isNull()
    previous_count = None
    pending_count = chains_df.where(is_pending).count()
    while pending_count not in (0, previous_count):
        chains_df = pin(
            chains_df.where(~is_pending).unionByName(
                _jump_pointers(chains_df.where(is_pending), chains_df, pending_count)
            )
        )
        previous_count = pending_count
        pending_count = chains_df.where(is_pending).count()
    return chains_df.select(
        col("node").alias(node_column),
        when(~is_pending, col("last")).alias("root_id"),
        when(~is_pending, col("depth")).cast("int").alias("depth"),
        coalesce("outcome", lit("loop")).alias("outcome"),
    )


def _jump_pointers(
    pending_df: DataFrame, chains_df: DataFrame, pending_count: int
) -> DataFrame:
    """Extend each pending chain with the path already traversed from its ``next`` node."""
    hops_df = chains_df.select(
        col("node").alias("next"),
        struct("last", "next", "depth", "outcome").alias("hop"),
    )
    joined_df = skew_aware_join(
        pending_df, hops_df, "next", hot=hot_keys(pending_df, "next", pending_count)
    )
    return joined_df.select(
        "node",
        coalesce("hop.last", "last").alias("last"),
        col("hop.next").alias("next"),
        (col("depth") + coalesce(col("hop.depth") + 1, lit(0))).alias("depth"),
        when(col("hop").isNull(), "broken")
        .otherwise(col("hop.outcome"))
        .alias("outcome"),
    )
