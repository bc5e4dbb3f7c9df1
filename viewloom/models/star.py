"""Dashboard-style queries over the star schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from viewloom.functions.keys import surrogate_key
from viewloom.models.facts import find_duplicate_series_keys
from viewloom.operators.joins import lookup_join

DIMENSION_BY_FOREIGN_KEY = {
    "user_fk": "dim_users",
    "content_fk": "dim_content",
    "date_fk": "dim_date",
    "device_fk": "dim_devices",
}
SERIES_LISTING_COLUMNS = ("series_name", "genre", "target_age_group")


def star_join(
    tables: Mapping[str, DataFrame], measures: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Join fact ``measures`` to dimension ``attributes``, returning one row per view.

    Only dimensions with a requested attribute are joined. Duplicate series keys produce duplicate
    fact rows. Only those rows are deduplicated, and they use their own episode's series listing.
    """
    dimensions = [(key, tables[name]) for key, name in DIMENSION_BY_FOREIGN_KEY.items()]
    dimensions.append(("content_fk", _get_series_by_content_key(tables)))
    required_dimensions = [
        (key, dim_df.select(col(dim_df.columns[0]).alias(key), *dim_attributes))
        for key, dim_df in dimensions
        if (
            dim_attributes := [
                name for name in dim_df.columns[1:] if name in attributes
            ]
        )
    ]
    columns = dict.fromkeys(
        ["viewing_sk", *measures, *(key for key, _ in required_dimensions)]
    )
    fact_df = tables["fct_viewings"]
    duplicate_keys_df = find_duplicate_series_keys(tables["dim_series"]).selectExpr(
        "series_sk AS series_fk"
    )
    deduplicated_df = (
        lookup_join(fact_df, duplicate_keys_df, "series_fk", "left_semi")
        .select(*columns)
        .distinct()
    )
    joined_df = (
        lookup_join(fact_df, duplicate_keys_df, "series_fk", "left_anti")
        .select(*columns)
        .union(deduplicated_df)
    )
    for key, dim_df in required_dimensions:
        joined_df = lookup_join(joined_df, dim_df, key, "inner")
    return joined_df.select(*measures, *attributes)


def star_report(tables: Mapping[str, DataFrame], *attributes: str) -> DataFrame:
    """Aggregate the fact table's measures by the given dimension attributes."""
    return (
        star_join(
            tables, ["user_fk", "view_duration_minutes", "completion_rate"], attributes
        )
        .groupBy(*attributes)
        .agg(
            expr("count(*) AS views"),
            expr("count(DISTINCT user_fk) AS unique_viewers"),
            expr("coalesce(sum(view_duration_minutes), 0) / 60 AS hours"),
            expr("avg(completion_rate) AS avg_completion_rate"),
        )
    )


def _get_series_by_content_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the series dimension keyed by ``content_sk``."""
    listing_key = struct(*SERIES_LISTING_COLUMNS).alias("listing")
    series_df = tables["dim_series"].drop("series_sk")
    episodes_df = tables["base_contents"].select(
        surrogate_key("content_id").alias("content_sk"), listing_key
    )
    joined_df = lookup_join(
        episodes_df, series_df.select("*", listing_key), "listing", "inner"
    )
    return joined_df.select("content_sk", *series_df.columns)
