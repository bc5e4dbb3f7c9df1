"""Iterative graph algorithms on DataFrames. Progress is checkpointed in the shared directory."""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from viewloom.operators.joins import lookup_join
from viewloom.session import materialise, through_files

STEPS_PER_CHECKPOINT = 5
MAX_CHECKPOINTS = 200


def pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` to within a relative ``tolerance``.

    ``nodes_df`` has the column ``node``; ``edges_df`` has ``source``, ``target`` and a positive
    ``weight``. A sink (a node with no outgoing edges) distributes its score evenly to all nodes.
    """
    node_stats = Observation()
    out_weights_df = edges_df.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("out")
    )
    nodes_df = nodes_df.join(out_weights_df, "node", "left")
    nodes_df = materialise(
        nodes_df.observe(node_stats, count("*").alias("all"), count("out").alias("out"))
    )
    node_count = node_stats.get.get("all", 0)
    if not node_count:
        return nodes_df.select("node", lit(0.0).alias("score"))

    # A zero-weight self-loop keeps each node in the result and carries its previous score forward.
    links_df = lookup_join(
        edges_df.withColumnRenamed("source", "node"), nodes_df, "node", "inner"
    ).selectExpr(
        "node",
        "target",
        "weight / out AS share",
        "false AS is_loop",
        "false AS is_sink",
    )
    links_df = materialise(
        links_df.union(nodes_df.selectExpr("node", "node", "0D", "true", "out IS NULL"))
    )

    scores_df = nodes_df.select("node", lit(1 / node_count).alias("score"))
    total_score = 1.0
    sink_score = 1 - node_stats.get["out"] / node_count
    convergence_threshold = tolerance / (2 * _error_bound_factor(node_count, damping))
    for _ in range(MAX_CHECKPOINTS):
        teleport_score = (
            (1 - damping) * total_score + damping * sink_score
        ) / node_count
        aggregates = [
            expr(f"{teleport_score!r}D + {damping!r}D * sum(share * score) AS score"),
            expr("max(score) FILTER (WHERE is_loop) AS previous"),
            expr("max(is_sink) AS is_sink"),
        ]
        for _ in range(STEPS_PER_CHECKPOINT):
            # Every link matches a score. The left join only stops Spark broadcasting the links.
            contributions_df = lookup_join(
                links_df, scores_df.select("node", "score"), "node", "left"
            )
            scores_df = contributions_df.groupBy(expr("target AS node")).agg(
                *aggregates
            )
        score_stats = Observation()
        scores_df = materialise(
            scores_df.observe(
                score_stats,
                expr("sum(score) AS total"),
                expr("sum(if(is_sink, score, 0)) AS in_sinks"),
                expr("max(abs(score - previous) / previous) AS change"),
            )
        )
        total_score = score_stats.get["total"]
        sink_score = score_stats.get["in_sinks"]
        if score_stats.get["change"] <= convergence_threshold:
            return scores_df.select("node", (col("score") / total_score).alias("score"))
    raise RuntimeError("PageRank did not converge")


def _error_bound_factor(node_count: int, damping: float) -> float:
    """Bound the ratio of the relative error to the last iteration's largest relative change.

    No later iteration changes a score by more than that, and the remaining contribution decays by
    ``damping`` per iteration. Count the iterations until it falls below the minimum possible
    score, then add the tail of the geometric series.
    """
    return math.log((1 - damping) / node_count, damping) + 1 / (1 - damping)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``source``-``target`` edges with a ``component``.

    The label is one of the component's nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each iteration merges every node into its neighbour with the smallest hash, which
    removes at least a quarter of the nodes on average, even in a path graph.
    """
    edges_df = materialise(edges_df.select("source", "target"))
    mappings = []
    while not edges_df.isEmpty():
        mapping_df = materialise(
            _find_min_hash_neighbours(edges_df, seed=len(mappings))
        )
        edges_df = _relabel(
            _relabel(edges_df, "source", mapping_df), "target", mapping_df
        )
        edges_df = through_files(edges_df.filter("source != target").distinct())
        mappings.append(mapping_df)

    # Compose the mappings in reverse, smallest first, so each join is only as large as its mapping.
    labels_df = edges_df.selectExpr("source AS node", "target AS component")
    for mapping_df in reversed(mappings):
        labels_df = _relabel(mapping_df, "component", labels_df)
    return labels_df.select("node", "component")


def _find_min_hash_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the node with the smallest hash among itself and its neighbours."""
    endpoints_sql = ", ".join(
        f"struct(xxhash64({endpoint}, {seed}), {endpoint} AS id)"
        for endpoint in edges_df.columns
    )
    return (
        edges_df.selectExpr(
            "explode(array(source, target)) AS node",
            f"least({endpoints_sql}) AS smallest",
        )
        .groupBy("node")
        .agg(expr("min(smallest).id AS component"))
    )


def _relabel(df: DataFrame, col_name: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``col_name`` with the node it was merged into, if any."""
    joined_df = lookup_join(
        df,
        mapping_df.selectExpr(f"node AS {col_name}", "component AS into"),
        col_name,
        "left",
    )
    return joined_df.withColumn(col_name, coalesce("into", col_name)).drop("into")
