"""Graph analysis of series, based on audience overlap and viewer transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from viewloom.operators.graphs import connected_components, pagerank
from viewloom.operators.joins import lookup_join
from viewloom.operators.ordered import with_previous
from viewloom.operators.overlap import Overlaps
from viewloom.session import materialise

MIN_SHARED_VIEWERS = 5


def similar_series(
    views: DataFrame, count: int = 5, min_shared: int = MIN_SHARED_VIEWERS
) -> DataFrame:
    """Return each series' top ``count`` matches by Jaccard similarity of their audiences."""
    top_matches = Overlaps(_series_viewer_pairs(views), min_shared).closest(count)
    return top_matches.selectExpr(
        "first AS series_name",
        "rank AS overlap_rank",
        "second AS other_series",
        "shared AS shared_viewers",
        "similarity",
    )


def series_communities(
    views: DataFrame, min_shared: int = MIN_SHARED_VIEWERS, min_similarity: float = 0.2
) -> DataFrame:
    """Assign each watched series to its connected component in the audience similarity graph."""
    audiences = _series_viewer_pairs(views)
    similar_pairs = Overlaps(audiences, min_shared).at_least(min_similarity)
    edges = materialise(similar_pairs.selectExpr("first AS source", "second AS target"))
    degrees = (
        edges.selectExpr("explode(array(source, target)) AS node")
        .groupBy("node")
        .count()
    )
    series = materialise(
        audiences.selectExpr("group AS node")
        .distinct()
        .join(degrees, "node", "left")
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "node",
            "coalesce(component, node) AS component",
            "coalesce(count, 0) AS links",
        )
    )
    communities = series.groupBy("component").agg(
        F.min("node").alias("community"), F.count("*").alias("community_size")
    )
    return lookup_join(series, communities, "component", "inner").selectExpr(
        "node AS series_name", "community", "community_size", "links"
    )


def series_flow_rank(views: DataFrame) -> DataFrame:
    """Count viewer transitions into and out of each watched series, and run PageRank on them."""
    order_by = ["start_timestamp", "session_id"]
    series_views = views.select(
        "user_id", *order_by, col("series_name").alias("target")
    ).dropna()
    transitions = materialise(
        with_previous(series_views, ["user_id"], order_by, "source", "target")
        .groupBy("source", "target")
        .agg(expr("count_if(source != target) AS weight"))
    )
    series = (
        transitions.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, into, out_of)"
        )
        .dropna()
        .groupBy("node")
        .agg(F.sum("into").alias("moves_in"), F.sum("out_of").alias("moves_out"))
    )
    scores = pagerank(series.select("node"), transitions.filter("weight > 0"))
    return series.join(scores, "node").selectExpr(
        "node AS series_name", "moves_in", "moves_out", "score AS flow_score"
    )


def _series_viewer_pairs(views: DataFrame) -> DataFrame:
    pairs = views.selectExpr("series_name AS group", "user_id AS member")
    return materialise(pairs.dropna().distinct())
