"""Path utilities for any file system supported by Spark."""

import json
import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession

# Paths created by this run. The library never deletes any other path.
_made_in_this_run: set[str] = set()


def generate_unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix to avoid collisions across runs."""
    return f"{prefix}{uuid.uuid4().hex[:16]}"


@dataclass(frozen=True)
class Location:
    """A file or directory accessed via the Hadoop FileSystem API with the session's credentials."""

    spark: SparkSession = field(repr=False, compare=False)
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def absolute_uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """List sorted child names starting with ``prefix``, except hidden ones ('_x' and '.x')."""
        if not self.exists():
            return []
        child_names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )
        return sorted(
            name
            for name in child_names
            if name.startswith(prefix) and name[0] not in "_."
        )

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._file_system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(
            self.spark, self.uri.rpartition("/")[0]
        ) / generate_unique_name("_draft-")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def write_json(self, document: dict) -> None:
        """Create a small JSON file."""
        self.write_bytes(json.dumps(document, default=str).encode())

    def new_child(self, prefix: str) -> "Location":
        """Return a unique child path, registered so that this run can ``discard`` it."""
        child = self / generate_unique_name(prefix)
        _made_in_this_run.add(child.uri)
        return child

    def scratch(self, prefix: str) -> "Location":
        """Create a temporary subdirectory that is deleted when the application exits."""
        scratch_dir = self.new_child(prefix)
        scratch_dir.make_folder()
        scratch_dir._file_system.deleteOnExit(scratch_dir._path)
        return scratch_dir

    def discard(self) -> bool:
        """Delete this path only if it came from ``new_child`` in this run. Return True if deleted."""
        if self.uri not in _made_in_this_run:
            return False
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)
        _made_in_this_run.remove(self.uri)
        return not self.exists()

    def read_json(self) -> dict:
        """Read a file written by ``write_json``."""
        stream = self._file_system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
