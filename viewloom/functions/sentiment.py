"""Keyword-based sentiment scoring for French text."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from viewloom.functions import ColumnOrName, column
from viewloom.functions.text import contains_any


@dataclass(frozen=True)
class Lexicon:
    """Positive and negative keywords, matched as case-insensitive substrings."""

    positive: tuple[str, ...] = (
        "ador",
        "super",
        "incroyable",
        "magnifique",
        "excellent",
        "bravo",
    )
    negative: tuple[str, ...] = ("déçu", "nul", "mauvais", "décevant")


FRENCH_LEXICON = Lexicon()


def sentiment_score(text: ColumnOrName, lexicon: Lexicon = FRENCH_LEXICON) -> Column:
    """Return 1 if the text contains a positive keyword, else -1 for a negative one, else 0."""
    lower_text = lower(text)
    return (
        when(contains_any(lower_text, map(str.lower, lexicon.positive)), 1.0)
        .when(contains_any(lower_text, map(str.lower, lexicon.negative)), -1.0)
        .otherwise(0.0)
    )


def sentiment_class(score: ColumnOrName) -> Column:
    """Map a sentiment score to a class label: 0 negative, 1 neutral, 2 positive."""
    return (column(score) + 1).cast("long")
