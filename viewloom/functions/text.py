"""Column expressions for trimming, normalising and tokenising text."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    java_method,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    when,
)

from viewloom.functions import ColumnOrName, column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

HTML_TAG = "<[A-Za-z/!][^>]*+>"

# Decode "&amp;" last to avoid double-unescaping.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}


def trim_space(text: ColumnOrName) -> Column:
    """Trim Unicode whitespace from both ends; Spark's ``trim`` only removes U+0020.

    Most values start and end with visible ASCII. Two byte comparisons let those skip the
    character-by-character trim, which costs several times as much as reading the column.
    """
    text = column(text)
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space and trim the result."""
    return trim(
        regexp_replace(text, r"\p{IsWhite_Space}{2,}|[\p{IsWhite_Space}&&[^ ]]", " ")
    )


def compose(text: ColumnOrName) -> Column:
    """Normalise text to Unicode NFC using the ICU library bundled with Spark."""
    text = column(text)
    normaliser = lit("com.ibm.icu.text.Normalizer")
    nfc_text = java_method(normaliser, lit("compose"), text, lit(False))
    # Text entirely below U+0300 is already NFC, so most French text skips the slow reflection call.
    return when(text.rlike(r"[^\x00-\u02FF]"), nfc_text).otherwise(text)


def normalise_title(title: ColumnOrName) -> Column:
    """Normalise a title's case, punctuation and whitespace, preserving accents."""
    return trim(regexp_replace(lower(compose(title)), r"[^\p{L}\p{Nd}]+", " "))


def strip_html(text: ColumnOrName) -> Column:
    """Replace HTML tags with spaces, then decode common entities."""
    plain_text = regexp_replace(text, HTML_TAG, " ")
    for entity, character in HTML_ENTITIES.items():
        plain_text = replace(plain_text, lit(entity), lit(character))
    return when(contains_any(text, ["<", "&"]), plain_text).otherwise(column(text))


def count_tags(text: ColumnOrName) -> Column:
    """Count the HTML tags that ``strip_html`` removes."""
    return regexp_count(text, lit(HTML_TAG)).cast("long")


def words(text: ColumnOrName, min_length: int = 1) -> Column:
    """Tokenise text into lowercase letter sequences, preserving order and duplicates."""
    return regexp_extract_all(
        lower(compose(text)), lit(rf"\p{{L}}{{{min_length},}}+"), 0
    )


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, ignoring word boundaries."""
    text = column(text)
    return reduce(
        or_, (text.contains(substring) for substring in substrings), lit(False)
    )
