"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode clears the directory before writing, so readers can see an empty table and a
crash can lose data. Instead, each write goes to a new directory, and a small JSON manifest then
lists the directories that make up the table. The manifest also stores the writer's progress, so
data and progress are committed atomically. Each table supports only one writer at a time.
"""

import dataclasses
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from viewloom.storage.files import Location

MAX_WRITES_PER_PARTITION = 100


@dataclass(frozen=True)
class Version:
    """A table snapshot: directories ``kept`` from earlier versions plus those newly ``written``."""

    number: int = 0
    schema: dict | None = None
    kept: list[str] = field(default_factory=list)
    written: list[str] = field(default_factory=list)
    progress: dict = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        """All data directories in this version."""
        return self.kept + self.written

    def successor(
        self,
        schema: StructType,
        retained_dirs: list[str],
        written_dirs: list[str],
        progress: dict,
    ) -> "Version":
        """Build the next version, inheriting any progress entries that are not overridden."""
        return Version(
            self.number + 1,
            schema.jsonValue(),
            retained_dirs,
            written_dirs,
            self.progress | progress,
        )


def get_partition_values(folders: Iterable[str]) -> list[str]:
    """Return the sorted, distinct partition values of the given directories as strings."""
    return sorted({_parse_partition_value(folder) for folder in folders})


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class Table:
    """A versioned table, optionally partitioned by one date, integer or path-safe string column.

    With ``rebalance``, a partitioned write coalesces each small partition into one file and splits
    large ones across tasks. Disable it to skip the shuffle if rows are already grouped by partition.
    """

    def __init__(
        self,
        location: Location,
        partition_by: str | None = None,
        rebalance: bool = True,
    ):
        self.location = location
        self.partition_by = partition_by
        self._rebalance = rebalance
        self._data = location / "data"

    def current(self) -> Version:
        """Return the latest committed version, or version 0 before the first commit."""
        number = self._latest_number()
        return (
            Version(**self._version_file(number).read_json()) if number else Version()
        )

    def exists(self) -> bool:
        """Return whether at least one version has been committed."""
        return self._version_file(1).exists()

    def read(
        self, partitions: Iterable | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or of selected partitions, isolated from later writes."""
        version = version or self.current()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self.location.uri}")
        schema = StructType.fromJson(version.schema)
        reader = self.location.spark.read.schema(schema)
        if paths := self.paths(version, partitions):
            reader = reader.option("basePath", self._data.uri)
        return reader.parquet(*paths).select(*schema.names)

    def read_last_write(self) -> DataFrame:
        """Read the rows added by the latest commit."""
        return self.read(version=dataclasses.replace(self.current(), kept=[]))

    def partitions_in(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df`` as strings."""
        partitions_df = df.select(self.partition_by).distinct()
        return [
            value
            for (value,) in partitions_df.selectExpr(
                f"string({self.partition_by})"
            ).collect()
        ]

    def paths(self, version: Version, partitions: Iterable | None = None) -> list[str]:
        """Return a version's data directory paths, optionally filtered by partition."""
        folders = version.folders
        if partitions is not None:
            partition_values = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        return [(self._data / folder).uri for folder in folders]

    def create_if_absent(self, schema: str | StructType) -> None:
        """Create an empty table with the given schema if the table does not exist."""
        if not self.exists():
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self.commit(Version(1, struct_type.toNullable().jsonValue()))

    def replace(self, df: DataFrame, **progress) -> Version:
        """Overwrite the entire table with ``df``."""
        return self.commit(self.draft(df, **progress))

    def append(self, df: DataFrame, **progress) -> Version:
        """Append ``df`` without rewriting existing files."""
        return self.replace_partitions(df, [], **progress)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable, **progress
    ) -> Version:
        """Overwrite the given partitions with ``df``, clearing those for which it has no rows."""
        base_version = self.current()
        replaced_values = set(map(str, partitions))
        retained_dirs = [
            folder
            for folder in base_version.folders
            if _parse_partition_value(folder) not in replaced_values
        ]
        return self.commit(
            base_version.successor(df.schema, retained_dirs, self._write(df), progress)
        )

    def compact(self, most_writes: int = MAX_WRITES_PER_PARTITION) -> None:
        """Compact partitions spread over more than ``most_writes`` writes. Data is unchanged."""
        write_counts = Counter(map(_parse_partition_value, self.current().folders))
        if fragmented := [
            value for value, count in write_counts.items() if count > most_writes
        ]:
            self.replace_partitions(self.read(fragmented), fragmented)

    def draft(
        self, df: DataFrame, rows_per_file: int | None = None, **progress
    ) -> Version:
        """Stage a full overwrite of the table. It is not visible to readers until committed."""
        written_dirs = self._write(df, rows_per_file)
        return self.current().successor(df.schema, [], written_dirs, progress)

    def commit(self, version: Version) -> Version:
        """Commit a staged version. Fails if another version was committed since it was staged."""
        self._version_file(version.number).write_json(dataclasses.asdict(version))
        return version

    def superseded_paths(self) -> list[str]:
        """List directories not referenced by the current version, for retention cleanup."""
        referenced_dirs = {
            folder.partition("/")[0] for folder in self.current().folders
        }
        return [
            (self._data / name).uri
            for name in self._data.names()
            if name not in referenced_dirs
        ]

    def expire(self) -> list[str]:
        """Delete superseded directories written by this run and return those from other runs."""
        spark = self.location.spark
        return [
            path
            for path in self.superseded_paths()
            if not Location(spark, path).discard()
        ]

    def _version_file(self, number: int) -> Location:
        return self.location / "versions" / f"{number:010d}.json"

    def _latest_number(self) -> int:
        """Find the latest version number by exponential search.

        Long-running streams create too many versions to list.
        """
        number, step = 0, 1
        while step:
            if self._version_file(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def _write(self, df: DataFrame, rows_per_file: int | None = None) -> list[str]:
        """Write to a new directory, named like a partition so one scan can read all writes."""
        target = self._data.new_child("write=w")
        dir_name = target.uri.rpartition("/")[2]
        options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        if not self.partition_by:
            df.write.options(**options).parquet(target.uri)
            return [dir_name]
        if self._rebalance:
            df = df.hint("rebalance", self.partition_by)
        df.write.options(**options).partitionBy(self.partition_by).parquet(target.uri)
        return [f"{dir_name}/{partition}" for partition in target.names()]
