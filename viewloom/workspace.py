"""Defaults for the predefined queries, which take only a session and a folder of Parquet tables.

These queries write their output under the shared folder configured by ``spark.checkpoint.dir``.
Scheduled jobs specify their own lake and warehouse instead; see ``viewloom.cli``.
"""

from datetime import date

from pyspark.sql import SparkSession

from viewloom.models.graph import Models
from viewloom.session import get_shared_folder
from viewloom.sources.dataset import Dataset
from viewloom.sources.lake import Lake
from viewloom.storage.files import generate_unique_name
from viewloom.storage.warehouse import Warehouse

DEFAULT_ENV = "dev"
DEFAULT_RUN_DATE = date(2025, 11, 30)
# Inclusive date range for which the viewing logs are complete.
OBSERVED_PERIOD = (date(2025, 9, 1), date(2025, 11, 29))


def open_models(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    as_of: date | None = None,
) -> Models:
    """Return the models built on the raw tables in ``data_dir``."""
    return Models(spark, Dataset(spark, data_dir).read, run_date, as_of)


def get_session_warehouse(spark: SparkSession, env: str = DEFAULT_ENV) -> Warehouse:
    """Return the warehouse shared by all queries in the Spark application."""
    return Warehouse(spark, f"{_get_application_folder(spark)}/warehouse", env)


def create_warehouse(spark: SparkSession, env: str = DEFAULT_ENV) -> Warehouse:
    """Create an empty warehouse to isolate a job whose result depends on previously stored data."""
    return Warehouse(spark, generate_folder_path(spark, "warehouse"), env)


def new_lake(spark: SparkSession, env: str = DEFAULT_ENV) -> Lake:
    """Create an empty data lake."""
    return Lake(spark, generate_folder_path(spark, "lake"), env)


def generate_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the application folder."""
    return f"{_get_application_folder(spark)}/{generate_unique_name(f'{prefix}-')}"


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark).rstrip('/')}/viewloom-{spark.sparkContext.applicationId}"
