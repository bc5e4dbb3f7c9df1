"""Predefined KPI queries over the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from viewloom.sources.dataset import Dataset
from viewloom.sources.feeds import IN_HOUSE_PRODUCTION_TYPE
from viewloom.workspace import OBSERVED_PERIOD, open_models
