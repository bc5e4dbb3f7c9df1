"""Audits and utilities for catalogue maintenance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr, lit, xxhash64

from viewloom.functions.catalogue import episode_id, episode_title, series_key
from viewloom.operators.joins import lookup_join
from viewloom.operators.ordered import with_running_total
from viewloom.operators.ranking import top_rows


def audit_episode_ids(contents: DataFrame) -> DataFrame:
    """Check ids and titles against the naming convention, and count episodes per expected id."""
    key_columns = ("series_name", "season_number", "episode_number")
    expected = contents.withColumns(
        {
            "expected_id": episode_id(*key_columns),
            "expected_title": episode_title(*key_columns),
        }
    )
    id_counts = expected.groupBy("expected_id").count()
    return lookup_join(expected, id_counts, "expected_id", "left").selectExpr(
        "content_id",
        "expected_id",
        "expected_title",
        "(content_id = expected_id) IS TRUE AS id_matches",
        "(title = expected_title) IS TRUE AS title_matches",
        "coalesce(count, 0) AS episodes_with_id",
    )


def episodes_by_series_key(
    contents: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Collect episode ids into sorted arrays, grouped by the series key parsed from each id.

    Each array must fit in a single task's memory. If one key has millions of ids, set
    ``page_size`` to split each array into numbered pages of at most that many ids.
    """
    ids = contents.select(series_key("content_id").alias("series_key"), "content_id")
    group_keys = ["series_key"]
    if page_size:
        ids = with_running_total(ids, group_keys, ["content_id"], "position", lit(1))
        group_keys = [*group_keys, ceil(col("position") / page_size).alias("page")]
    return ids.groupBy(*group_keys).agg(
        expr("count(*) AS episode_count"),
        expr("sort_array(collect_list(content_id)) AS content_ids"),
    )


def sample_shows(titles: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample shows uniformly from a title list, without replacement.

    Rows are ordered by a seeded hash of their id, so the sample does not depend on file layout.
    """
    shows = titles.filter("title_type = 'SHOW' AND title IS NOT NULL")
    sample = top_rows(
        shows, [xxhash64(lit(seed), "title_id"), "title_id"], size, "draw_no"
    )
    eligible_count = shows.selectExpr("count(*)").scalar()
    return sample.select(
        "draw_no", "title_id", "title", eligible_count.alias("eligible_titles")
    )
