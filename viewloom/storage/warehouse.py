"""Per-environment warehouse of tables and views, organised by layer."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from viewloom.session import apply_runtime_settings
from viewloom.storage.files import Location, generate_unique_name
from viewloom.storage.runs import RunLog
from viewloom.storage.tables import Table, Version

ENVIRONMENTS = ("dev", "prod")


def get_environment_folder(spark: SparkSession, root: str, env: str) -> Location:
    """Return the environment's directory under ``root``. Raise ValueError if ``env`` is unknown."""
    if env not in ENVIRONMENTS:
        raise ValueError(f"environment must be one of {ENVIRONMENTS}, not {env!r}")
    return Location(apply_runtime_settings(spark), root) / env


def get_view_name(env: str, layer: str, name: str) -> str:
    """Return a model's temporary view name, such as ``dev_marts__dim_users``."""
    return f"{env}_{layer}__{name}"


class Warehouse:
    """Manages the tables under ``<root>/<env>/<layer>/<name>`` and their temporary views.

    With ``use_catalog``, published tables are also registered in the metastore as
    ``<env>_<layer>.<name>``, so dashboards and other applications can query them.
    """

    def __init__(
        self, spark: SparkSession, root: str, env: str, use_catalog: bool = False
    ):
        self.spark = spark
        self.env = env
        self.location = get_environment_folder(spark, root, env)
        self.use_catalog = use_catalog

    def table(
        self,
        layer: str,
        name: str,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(self.location / layer / name, partition_by, rebalance)

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return all existing tables keyed by (layer, name), inferring partitioning from paths."""
        tables = {}
        for layer in self.location.names():
            for name in (self.location / layer).names():
                if (table := self.table(layer, name)).exists():
                    folder = next(iter(table.current().folders), "")
                    partition_col = folder.partition("/")[2].partition("=")[0]
                    tables[layer, name] = self.table(layer, name, partition_col or None)
        return tables

    def define_view(self, layer: str, name: str, query: str) -> str:
        """Create or replace a view in the metastore and return its qualified name."""
        database = f"{self.env}_{layer}"
        database_uri = (self.location / layer).absolute_uri()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {database_uri!r}"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
        return f"{database}.{name}"

    def register(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a lazily evaluated temporary view of ``df``."""
        df.createOrReplaceTempView(get_view_name(self.env, layer, name))
        return df

    def publish(self, layer: str, name: str, df: DataFrame, **progress) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame of the committed version."""
        return self.release(layer, name, self.table(layer, name).draft(df, **progress))

    def release(self, layer: str, name: str, staged_version: Version) -> DataFrame:
        """Commit a staged overwrite and point the table's views at the new version."""
        table = self.table(layer, name)
        table.commit(staged_version)
        if self.use_catalog:
            path = Location(self.spark, table.paths(staged_version)[0]).absolute_uri()
            self.define_view(layer, name, f"FROM parquet.`{path}`")
        return self.register(layer, name, table.read(version=staged_version))

    def run_log(self, job: str, run_id: str | None = None) -> RunLog:
        """Return the log for ``run_id``, or for a new run if no ID is given."""
        run_id = run_id or generate_unique_name(
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-"
        )
        return RunLog(self.location / "runs" / job / run_id)

    def runs(self, job: str) -> list[RunLog]:
        """Return all run logs for a job, sorted by run ID."""
        return [
            self.run_log(job, run_id)
            for run_id in (self.location / "runs" / job).names()
        ]
