"""Exact and fuzzy matching of mentions to episodes by title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from viewloom.functions.text import normalise_title
from viewloom.operators.joins import lookup_join
from viewloom.operators.near_text import find_one_edit_pairs
from viewloom.session import run_in_parallel, materialise


def match_by_title(mentions: DataFrame, contents: DataFrame) -> DataFrame:
    """Match mentions to episodes on normalised title. A match requires exactly one candidate."""
    joined_df = lookup_join(
        _normalise_mention_titles(mentions),
        _aggregate_catalogue_titles(contents),
        "normalised_title",
        "left",
    )
    return joined_df.selectExpr(
        "mention_id",
        "normalised_title",
        "coalesce(episodes, 0) AS candidates",
        "if(episodes = 1, first_id, NULL) AS matched_content_id",
        "matched_content_id = content_id AS agrees_with_id",
    )


def match_with_typos(mentions: DataFrame, contents: DataFrame) -> DataFrame:
    """Fuzzy-match mentions with no exact title match to episodes at edit distance 1.

    Titles are deduplicated before comparison, however many mentions or episodes share them.
    """
    input_dfs = [
        _normalise_mention_titles(mentions).filter("normalised_title != ''"),
        _aggregate_catalogue_titles(contents),
    ]
    mention_titles, catalogue_titles = run_in_parallel(
        mentions.sparkSession, materialise, input_dfs
    )
    unmatched_df = lookup_join(
        mention_titles, catalogue_titles, "normalised_title", "left_anti"
    )
    catalogue_titles = catalogue_titles.withColumnRenamed("normalised_title", "known")
    title_pairs = find_one_edit_pairs(
        unmatched_df.selectExpr("normalised_title AS typed").distinct(),
        catalogue_titles.select("known"),
    )
    fuzzy_matches = (
        lookup_join(title_pairs, catalogue_titles, "known", "inner")
        .groupBy(col("typed").alias("normalised_title"))
        .agg(F.sum("episodes").alias("episodes"), F.min("first_id").alias("first_id"))
    )
    return lookup_join(
        unmatched_df, fuzzy_matches, "normalised_title", "left"
    ).selectExpr(
        "mention_id",
        "normalised_title",
        "coalesce(episodes, 0) AS near_episodes",
        "if(episodes = 1, first_id, NULL) AS suggested_content_id",
    )


def _normalise_mention_titles(mentions: DataFrame) -> DataFrame:
    title = normalise_title("content_title_mentioned").alias("normalised_title")
    return mentions.select("mention_id", "content_id", title)


def _aggregate_catalogue_titles(contents: DataFrame) -> DataFrame:
    return (
        contents.select(
            "content_id", normalise_title("title").alias("normalised_title")
        )
        .filter("normalised_title != ''")
        .groupBy("normalised_title")
        .agg(count("*").alias("episodes"), F.min("content_id").alias("first_id"))
    )
