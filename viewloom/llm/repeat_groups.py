"""Extend repeats found by separate suffix arrays until they are maximal across the corpus.

A suffix array only detects a repeat up to its segment boundaries. Beyond those, the common prefix
of all occurrences' contexts equals that of the lexicographic minimum and maximum, so each task
emits two values per repeat regardless of the number of occurrences.

Occurrences have the columns ``repeat_id``, ``length``, ``doc``, ``twin`` and ``start``.
"""

from os.path import commonprefix

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, last, when

from viewloom.llm.frames import stored
from viewloom.llm.tasks import make_arrow_udf
from viewloom.operators.joins import lookup_join, union_all

INITIAL_CONTEXT_BYTES = 256
CONTEXT_GROWTH_FACTOR = 16

_PAGE_BYTES = 4096
_DOCUMENT_KEY_COLUMNS = ["doc", "twin"]


def extend_to_maximal_repeats(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each repeat in both directions while its occurrences match, and merge overlaps.

    ``texts`` holds the ``content`` for each (``doc``, ``twin``) key. Each iteration uses a larger
    context and processes only the repeats that may still extend, and their documents.
    """
    completed = []
    context_bytes = INITIAL_CONTEXT_BYTES
    while True:
        fragments = stored(_merge_overlapping_pieces(fragments))
        texts = stored(
            lookup_join(
                texts,
                fragments.select(*_DOCUMENT_KEY_COLUMNS).distinct(),
                _DOCUMENT_KEY_COLUMNS,
                "left_semi",
            )
        )
        extended = lookup_join(
            fragments,
            stored(_shared_context(fragments, texts, context_bytes)),
            "repeat_id",
            "inner",
        )
        extended = extended.withColumns(
            {"start": expr("start - before"), "length": expr("before + length + after")}
        )
        may_extend = greatest("before", "after") == context_bytes
        completed.append(extended.filter(~may_extend).drop("before", "after"))
        fragments = extended.filter(may_extend).drop("before", "after")
        context_bytes = context_bytes * CONTEXT_GROWTH_FACTOR
        if fragments.isEmpty():
            return _merge_overlapping_pieces(stored(union_all(completed)))


def _merge_overlapping_pieces(fragments: DataFrame) -> DataFrame:
    """Merge overlapping fragments with the same occurrences, keeping the first fragment's id.

    Occurrences are compared by their offsets relative to each fragment's first occurrence.
    """
    first_starts = fragments.groupBy("repeat_id").agg(
        expr("min(struct(doc, twin, start)).start AS first")
    )
    window = Window.partitionBy("occurrences").orderBy("first", "repeat_id")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start_id = when(
        prev_max_end.isNull() | (col("first") > prev_max_end), col("repeat_id")
    )
    merged_lengths = (
        lookup_join(fragments, first_starts, "repeat_id", "inner")
        .groupBy("repeat_id", "first", expr("first + length AS end"))
        .agg(expr("bit_xor(xxhash64(doc, twin, start - first)) AS occurrences"))
        .withColumn("repeat_id", last(group_start_id, ignorenulls=True).over(window))
        .groupBy("repeat_id")
        .agg(expr("max(end) - min(first) AS length"))
    )
    return lookup_join(fragments.drop("length"), merged_lengths, "repeat_id", "inner")


def _shared_context(
    fragments: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Count matching bytes ``before`` and ``after`` all occurrences, up to ``context_bytes``."""
    page_size = max(context_bytes, _PAGE_BYTES)
    pages = (
        texts.withColumn(
            "page", expr(f"explode(sequence(0, length(content) div {page_size}))")
        )
        .withColumn(
            "origin", expr(f"greatest(page * {page_size} - {context_bytes}, 0)")
        )
        .withColumn(
            "content",
            expr(f"substring(content, origin + 1, {page_size + 2 * context_bytes})"),
        )
    )
    boundaries_sql = "stack(2, true, start, false, start + length) AS (is_left, edge)"
    boundaries = fragments.selectExpr("*", boundaries_sql).withColumn(
        "page", expr(f"edge div {page_size}")
    )
    left_length = f"least(edge, {context_bytes})"
    # Compare bytes as hex strings because Spark cannot reverse binary values.
    context = expr(
        f"if(is_left, reverse(hex(substring(content, edge - origin - {left_length} + 1, {left_length}))),"
        f" hex(substring(content, edge - origin + 1, {context_bytes})))"
    )
    return (
        lookup_join(boundaries, pages, [*_DOCUMENT_KEY_COLUMNS, "page"], "inner")
        .select("repeat_id", "is_left", context.alias("context"))
        .groupBy("repeat_id", "is_left")
        .agg(F.min("context").alias("smallest"), F.max("context").alias("largest"))
        .withColumn(
            "shared",
            make_arrow_udf(_common_prefix_bytes, "long")("smallest", "largest"),
        )
        .groupBy("repeat_id")
        .agg(
            expr("max(if(is_left, shared, 0)) AS before"),
            expr("max(if(is_left, 0, shared)) AS after"),
        )
    )


def _common_prefix_bytes(hex_a: str, hex_b: str) -> int:
    return len(commonprefix([hex_a, hex_b])) // 2
