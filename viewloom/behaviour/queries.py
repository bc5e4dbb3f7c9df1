"""Predefined viewing behaviour queries over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from viewloom.behaviour import concurrency, drop_off, series_graph
from viewloom.workspace import open_models


def episode_drop_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's continuation rate, to identify episodes that lose viewers."""
    models = open_models(spark, data_dir)
    return drop_off.episode_drop_off(models.views, models.base_contents)


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent views per day, for capacity planning."""
    return concurrency.peak_concurrency(open_models(spark, data_dir).views)


def series_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' top five matches by audience overlap, for acquisition and promotion."""
    return series_graph.similar_series(open_models(spark, data_dir).views)


def series_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series into communities by audience overlap."""
    return series_graph.series_communities(open_models(spark, data_dir).views)


def series_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each series by PageRank over viewer transitions between series."""
    return series_graph.series_flow_rank(open_models(spark, data_dir).views)
