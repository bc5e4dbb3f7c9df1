"""Viewer drop-off between consecutive episodes of a series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from viewloom.operators.joins import lookup_join
from viewloom.operators.ordered import Ordering, apply_ordered_by_key
from viewloom.session import materialise

_EPISODE_ORDER = ["season_number", "episode_number", "content_id"]


def with_episode_order(contents: DataFrame) -> DataFrame:
    """Return numbered episodes with their ``episode_position`` and ``previous_id`` per series."""

    def add_order_columns(episodes: DataFrame, ordering: Ordering) -> DataFrame:
        episodes = ordering.with_running_total(episodes, "episode_position", lit(1))
        return ordering.with_previous(episodes, "previous_id", "content_id")

    numbered = contents.select("series_name", *_EPISODE_ORDER).dropna()
    return apply_ordered_by_key(
        numbered, ["series_name"], _EPISODE_ORDER, add_order_columns
    )


def episode_drop_off(views: DataFrame, contents: DataFrame) -> DataFrame:
    """Count each episode's viewers and how many of them later started the next episode.

    Each view is emitted twice: for its own episode and as a follow-up to the previous one. A single
    aggregation by episode and user then covers both, which avoids a self-join on the views.
    """
    episodes = materialise(with_episode_order(contents))
    view_starts = views.select("content_id", "user_id", "start_timestamp")
    viewer_counts = (
        lookup_join(
            view_starts,
            episodes.select("content_id", "previous_id"),
            "content_id",
            "inner",
        )
        .selectExpr(
            "user_id",
            "stack(2, content_id, start_timestamp, NULL, previous_id, NULL, start_timestamp)"
            " AS (content_id, own_start, next_start)",
        )
        .filter("content_id IS NOT NULL")
        .groupBy("content_id", "user_id")
        .agg(
            expr("min(own_start) AS first_start"),
            expr("max(next_start) AS last_follow_up"),
        )
        .groupBy("content_id")
        .agg(
            expr("count(first_start) AS viewers"),
            expr("count_if(last_follow_up > first_start) AS continued"),
        )
    )
    successors = episodes.selectExpr(
        "previous_id AS content_id", "content_id AS next_content_id"
    )
    return (
        episodes.join(successors.dropna(), "content_id", "left")
        .join(viewer_counts, "content_id", "left")
        .fillna(0, ["viewers", "continued"])
        .selectExpr(
            "content_id",
            "series_name",
            "episode_position",
            "next_content_id",
            "viewers",
            "if(next_content_id IS NULL, NULL, continued) AS continued_viewers",
            "try_divide(continued_viewers, viewers) AS continuation_rate",
        )
    )
