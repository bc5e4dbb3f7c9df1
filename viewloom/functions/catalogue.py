"""Column expressions for the catalogue naming conventions."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, regexp_replace, translate, when

from viewloom.functions import ColumnOrName, column


def _zero_pad(number: ColumnOrName) -> Column:
    number = column(number)
    return concat(when(number.between(0, 9), "0").otherwise(""), number.cast("string"))


def episode_id(
    series: ColumnOrName, season: ColumnOrName, episode: ColumnOrName
) -> Column:
    """Build the canonical id, such as ``petit_renard_s01e02``, or null if any input is null."""
    slug = translate(lower(series), " ,:", "_")
    return concat(slug, lit("_s"), _zero_pad(season), lit("e"), _zero_pad(episode))


def episode_title(
    series: ColumnOrName, season: ColumnOrName, episode: ColumnOrName
) -> Column:
    """Build the canonical title, such as ``Petit Renard - S01E02``, or null if any input is null."""
    return concat(series, lit(" - S"), _zero_pad(season), lit("E"), _zero_pad(episode))


def series_key(content_id: ColumnOrName) -> Column:
    """Extract the id prefix before the first '_'-delimited season token, such as ``s01e02``."""
    return regexp_replace(content_id, r"(?s)(?:\A|_)s[0-9]{2}.*", "")
