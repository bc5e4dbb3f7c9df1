"""Item-to-item series recommendations based on the order in which users start series.

Two series are neighbours when users start them consecutively, and a user's candidates are the
neighbours of the series they have watched. The model is not pruned. Scoring uses only as many of
each series' nearest neighbours as are needed to fill the user's list with unseen series, which
avoids scoring every user against every series.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, monotonically_increasing_id

from viewloom.operators.joins import broadcast_if_small, lookup_join, union_all
from viewloom.operators.ordered import (
    Ordering,
    apply_ordered_by_key,
    with_running_total,
)
from viewloom.operators.ranking import top_per_group
from viewloom.session import materialise, through_files
from viewloom.storage.warehouse import Warehouse

# Added to a series' total link count to down-weight series with few viewers.
SHRINKAGE = 10
# Votes are scaled to integers so that sums, and therefore ties, do not depend on summation order.
VOTES_PER_SERIES = 1_000_000
# Neighbours are joined in pages of this size to avoid shuffling one row per user and neighbour.
NEIGHBOURS_PER_PAGE = 64

_USER_SERIES_KEY = ["user_id", "series_name"]


def publish_recommendations(
    warehouse: Warehouse, views: DataFrame, cut_off: date, count: int = 5
) -> DataFrame:
    """Train on views before ``cut_off`` and publish the top ``count`` unseen series per user.

    Later views are a holdout set, used only to log the hit rate against a popularity baseline.
    User IDs and series names are encoded as integers during processing to reduce shuffle size.
    """
    first_views = through_files(
        views.filter("series_name IS NOT NULL")
        .groupBy(*_USER_SERIES_KEY)
        .agg(
            F.min("start_timestamp").alias("first_start"),
            (F.min("viewing_date") < cut_off).alias("in_history"),
        )
    )
    indexes = {
        name: _build_ordinal_index(first_views, name) for name in _USER_SERIES_KEY
    }
    first_views = _remap_columns(first_views, indexes, "value", "number")
    history = materialise(build_watch_sequence(first_views.filter("in_history")))
    popular = materialise(recommend_popular_unseen(history, count))
    recommendations = through_files(recommend(history, popular, count))
    decoded = _remap_columns(recommendations, indexes, "number", "value")
    published = warehouse.publish("ml", "series_recommendations", decoded)
    holdout = first_views.filter("NOT in_history")
    warehouse.run_log("recommend_series").finish(
        True, **_compute_hit_rates(history, holdout, recommendations, popular)
    )
    return published


def build_watch_sequence(first_views: DataFrame) -> DataFrame:
    """Return each user's series with its sequence number (``nth``) and previous series (``before``)."""

    def add_sequence_columns(df: DataFrame, ordering: Ordering) -> DataFrame:
        df = ordering.with_running_total(df, "nth", lit(1))
        return ordering.with_previous(df, "before", "series_name").select(
            *_USER_SERIES_KEY, "nth", "before"
        )

    return apply_ordered_by_key(
        first_views, ["user_id"], ["first_start", "series_name"], add_sequence_columns
    )


def recommend(history: DataFrame, popular: DataFrame, count: int) -> DataFrame:
    """Return each user's top unseen series by neighbour votes, falling back to ``popular``.

    For a user with n watched series, each series votes for its n + ``count`` nearest neighbours.
    """
    neighbours, totals = compute_item_neighbours(history)
    seen_counts = history.groupBy("user_id").agg(F.count("*").alias("seen"))
    seed_items = lookup_join(
        lookup_join(history, seen_counts, "user_id", "inner"),
        totals,
        "series_name",
        "inner",
    )
    seed_items = seed_items.withColumn("places", expr(f"least(seen + {count}, degree)"))
    explode_pages_expr = (
        f"explode(sequence(0L, (places - 1) div {NEIGHBOURS_PER_PAGE})) AS page"
    )
    seed_items = seed_items.selectExpr(
        *_USER_SERIES_KEY, "all_links", "places", explode_pages_expr
    )
    page = expr(f"(place - 1) div {NEIGHBOURS_PER_PAGE}").alias("page")
    neighbour_pages = neighbours.groupBy("series_name", page).agg(
        expr("collect_list(struct(place, neighbour, links)) AS closest")
    )
    seed_neighbours = lookup_join(
        seed_items, neighbour_pages, ["series_name", "page"], "inner"
    )
    seed_neighbours = seed_neighbours.select(
        "user_id", "all_links", "places", inline("closest")
    )
    votes = seed_neighbours.filter("place <= places").selectExpr(
        "user_id",
        "neighbour AS series_name",
        f"links * {VOTES_PER_SERIES} div (all_links + {SHRINKAGE}) AS votes",
    )
    candidates = votes.unionByName(
        popular.select(*_USER_SERIES_KEY, "votes", "place"), allowMissingColumns=True
    )
    return _rank_unseen_candidates(candidates, history, count).selectExpr(
        "user_id",
        "recommendation_rank",
        "series_name",
        f"votes / {VOTES_PER_SERIES} AS score",
    )


def compute_item_neighbours(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each series' neighbours ranked by ``place``, nearest first, and per-series totals."""
    links = (
        history.filter("before IS NOT NULL")
        .selectExpr(
            "stack(2, before, series_name, series_name, before) AS (series_name, neighbour)"
        )
        .groupBy("series_name", "neighbour")
        .agg(expr("count(*) AS links"), expr("-count(*) AS fewer_links"))
    )
    order_by = ["fewer_links", "neighbour"]
    ranked = with_running_total(links, ["series_name"], order_by, "place", lit(1))
    totals = ranked.groupBy("series_name").agg(
        F.sum("links").alias("all_links"), F.count("*").alias("degree")
    )
    return ranked, totals


def recommend_popular_unseen(history: DataFrame, count: int) -> DataFrame:
    """Return each user's top unseen series by viewer count.

    For a user with n watched series, these are always among the n + ``count`` most popular, so
    each watched series extends the candidate range by one rank.
    """
    popularity = history.groupBy("series_name").agg(expr("-count(*) AS fewer_viewers"))
    ranked_series = with_running_total(
        popularity, [], ["fewer_viewers", "series_name"], "place", lit(1)
    )
    candidate_ranks = history.selectExpr(
        "user_id",
        f"explode(sequence(if(nth = 1, 1, nth + {count}), nth + {count})) AS place",
    )
    candidates = lookup_join(
        candidate_ranks, ranked_series, "place", "inner"
    ).selectExpr(*_USER_SERIES_KEY, "0L AS votes", "place")
    return _rank_unseen_candidates(candidates, history, count)


def _build_ordinal_index(df: DataFrame, name: str) -> DataFrame:
    """Map each distinct ``value`` to an order-preserving ``number``, so tie-breaking is unchanged."""
    values = df.select(col(name).alias("value")).distinct()
    return broadcast_if_small(
        through_files(
            values.orderBy("value").withColumn("number", monotonically_increasing_id())
        )
    )


def _remap_columns(
    df: DataFrame, indexes: dict[str, DataFrame], from_col: str, to_col: str
) -> DataFrame:
    """Encode or decode each column that has a lookup table in ``indexes``."""
    columns = df.columns
    for name, index in indexes.items():
        joined = lookup_join(df, index.withColumnRenamed(from_col, name), name, "left")
        df = joined.withColumn(name, col(to_col)).select(*columns)
    return df


def _rank_unseen_candidates(
    candidates: DataFrame, history: DataFrame, count: int
) -> DataFrame:
    """Rank candidates by total votes. History is unioned in with null votes to exclude watched series."""
    unseen = (
        candidates.unionByName(
            history.select(*_USER_SERIES_KEY), allowMissingColumns=True
        )
        .groupBy(*_USER_SERIES_KEY)
        .agg(
            expr("sum(votes) AS votes"),
            expr("min(place) AS place"),
            expr("every(votes IS NOT NULL) AS is_unseen"),
        )
        .filter("is_unseen")
    )
    order_by = ["votes DESC", "place NULLS LAST", "series_name"]
    return top_per_group(unseen, ["user_id"], order_by, count, "recommendation_rank")


def _compute_hit_rates(
    history: DataFrame, holdout: DataFrame, offered: DataFrame, popular: DataFrame
) -> dict:
    """Compute the share of users who started a recommended series, for the model and the baseline.

    Only users with recommendations and a holdout view of a series in the training data are evaluated.
    """
    ground_truth = lookup_join(
        holdout, history.select("series_name").distinct(), "series_name", "left_semi"
    )
    sources = {"taken_up": ground_truth, "offered": offered, "popular": popular}
    return (
        union_all(
            df.select(*_USER_SERIES_KEY, lit(name).alias("list"))
            for name, df in sources.items()
        )
        .groupBy(*_USER_SERIES_KEY)
        .agg(*(expr(f"any(list = '{name}') AS {name}") for name in sources))
        .groupBy("user_id")
        .agg(
            expr("any(taken_up) AND any(offered) AS is_evaluated"),
            expr("any(taken_up AND offered) AS hit"),
            expr("any(taken_up AND popular) AS baseline_hit"),
        )
        .filter("is_evaluated")
        .selectExpr(
            "count(*) AS evaluated_users",
            "avg(double(hit)) AS hit_rate",
            "avg(double(baseline_hit)) AS baseline_hit_rate",
        )
        .first()
        .asDict()
    )
