"""Label standardisation using a mapping table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lower

from viewloom.operators.joins import lookup_join

VIEWING_LABELS = ("device_type", "os", "country")


def standardise_label(df: DataFrame, mappings: DataFrame, kind: str) -> DataFrame:
    """Standardise the ``kind`` column using its mappings, and add a ``<kind>_mapped`` flag.

    Matching is case-insensitive, and unmapped labels are left unchanged. Mappings are deduplicated
    so that the join cannot fan out.
    """
    lookup = (
        mappings.filter(col("label_kind") == kind)
        .groupBy("raw_label")
        .agg(F.min("standard_label").alias("standard_label"))
    )
    return (
        lookup_join(
            df.withColumn("raw_label", lower(kind)), lookup, "raw_label", "left"
        )
        .withColumn(f"{kind}_mapped", col("standard_label").isNotNull())
        .withColumn(kind, coalesce("standard_label", kind))
        .drop("raw_label", "standard_label")
    )


def standard_viewing_labels(enriched_df: DataFrame, mappings: DataFrame) -> DataFrame:
    """Standardise each session's device, OS and country, and count its unmapped labels."""
    labels = enriched_df.selectExpr(
        "session_id", "device_type", "os", "user_country AS country"
    )
    for kind in VIEWING_LABELS:
        labels = standardise_label(labels, mappings, kind)
    unmapped_flags = (
        f"bigint({kind} IS NOT NULL AND NOT {kind}_mapped)" for kind in VIEWING_LABELS
    )
    return labels.selectExpr(
        "session_id",
        *VIEWING_LABELS,
        f"{' + '.join(unmapped_flags)} AS unmapped_labels",
    )


def standard_catalogue(contents: DataFrame, mappings: DataFrame) -> DataFrame:
    """Standardise genres, fill missing series names, and add each series' distinct genre count."""
    episodes = standardise_label(contents, mappings, "genre").selectExpr(
        "content_id",
        "coalesce(nullif(series_name, ''), title) AS series_name",
        "genre",
        "genre_mapped",
        "coalesce(series_name, '') = '' AS series_filled",
    )
    genre_counts = episodes.groupBy("series_name").agg(
        expr("count(DISTINCT genre) AS series_genres")
    )
    joined_df = lookup_join(episodes, genre_counts, "series_name", "left")
    return joined_df.select(*episodes.columns, "series_genres")
