"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores them in its ``sql`` directory. They favour clarity over scalability, and the
tests compare Spark results against them. ``{{ name }}`` includes another statement as a subquery.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def sql_definition(name: str) -> str:
    """Load the SQL statement ``name`` with includes expanded. Table names match ``Dataset``."""
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL definition is called {name!r}")
    template = path.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{sql_definition(match[1])})", template
    )
