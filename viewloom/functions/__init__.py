"""Column expressions. All run in the JVM, and none depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value
