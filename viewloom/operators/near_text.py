"""An exact similarity join for strings at edit distance one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    xxhash64,
)

from viewloom.operators.joins import lookup_join

NUM_SEGMENTS = 512


def find_one_edit_pairs(
    typed_df: DataFrame, known_df: DataFrame, max_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Find all pairs of ``typed`` and ``known`` strings that differ by one code point.

    The inputs each have one column, ``typed`` and ``known`` respectively, of distinct non-empty
    strings. A known string is split into up to ``max_segments`` segments. A single edit affects
    one segment and leaves the surrounding prefix and suffix intact, so candidates are found by an
    equi-join on "the string without segment i". Except in very long strings, a segment is one code
    point, so only true matches join, however many strings are similar. Signatures are shuffled
    with a hash of their string instead of the string itself.
    """
    typed_length = F.length("typed")
    candidate_lengths = sequence(greatest(typed_length - 1, lit(1)), typed_length + 1)
    probe_df = _build_segment_signatures(
        typed_df.withColumn("length", explode(candidate_lengths)), "typed", max_segments
    )
    index_df = _build_segment_signatures(
        known_df.withColumn("length", F.length("known")), "known", max_segments
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could pick a broadcast.
    pairs_df = (
        probe_df.join(index_df.hint("merge"), "signature").drop("signature").distinct()
    )
    for text_col, text_df in (("typed", typed_df), ("known", known_df)):
        pairs_df = lookup_join(
            pairs_df,
            text_df.select(text_col, _hash_column(text_col)),
            f"{text_col}_hash",
            "inner",
        )
    return pairs_df.select("typed", "known").filter(
        levenshtein("typed", "known", 1) == 1
    )


def _build_segment_signatures(
    df: DataFrame, text_col: str, max_segments: int
) -> DataFrame:
    """Hash the prefix and suffix around each segment, with boundaries based on ``length``."""
    length = col("length").cast("long")
    segment = col("segment")
    num_segments = least(length, lit(max_segments))
    prefix_length = floor(segment * length / num_segments).cast("int")
    suffix_length = (length - floor((segment + 1) * length / num_segments)).cast("int")
    signature = xxhash64(
        length, segment, left(text_col, prefix_length), right(text_col, suffix_length)
    )
    segments_df = df.withColumn("segment", explode(sequence(lit(0), num_segments - 1)))
    return segments_df.select(_hash_column(text_col), signature.alias("signature"))


def _hash_column(text_col: str) -> Column:
    return xxhash64(text_col).alias(f"{text_col}_hash")
