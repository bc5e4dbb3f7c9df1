"""Surrogate keys and pseudonyms."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, md5, sha2

from viewloom.functions import ColumnOrName, column

# Placeholder for nulls in a surrogate key. Existing keys depend on this exact value.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Return the MD5 of the parts joined by '-', so any table can derive it without a lookup."""
    string_parts = [
        coalesce(column(part).cast("string"), lit(NULL_KEY_TEXT)) for part in parts
    ]
    return md5(concat_ws("-", *string_parts))


def pseudonymise_id(identifier: ColumnOrName, salt: str) -> Column:
    """Return an id's salted SHA-256 hash: deterministic, but not reproducible without the salt."""
    return sha2(concat(lit(salt), identifier), 256)
