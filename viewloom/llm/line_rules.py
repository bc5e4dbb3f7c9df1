"""Quality rules: per-document text metrics and per-host boilerplate line removal."""

from collections import Counter

import numpy as np
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    sort_array,
    xxhash64,
    zeroifnull,
)

from viewloom.llm.frames import (
    left_join_results,
    document_key,
    unique_column_name,
    stored,
    to_utf8_bytes,
)
from viewloom.llm.tasks import make_arrow_udf, repartition_if_small
from viewloom.operators.joins import lookup_join

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

_DIGITS = regex.compile(r"\d+")
_PUNCTUATION = regex.compile(r"\p{P}+")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = (
    f"struct<{', '.join(f'{name}: long' for name in _COUNT_COLUMNS)}, "
    "lines: array<struct<number: int, line: long, words: int>>>"
)


def evaluate_line_rules(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 10,
    max_share: float = 0.25,
    min_documents: int = 3,
    min_kept_share: float = 0.5,
) -> DataFrame:
    """Evaluate the quality rules for each row of ``docs``, joining on hashes instead of text.

    A line is boilerplate if, once normalised, it appears in more than ``max_documents`` documents
    of its ``host``, or in more than both ``max_share`` of them and ``min_documents``. Identical
    texts count as one document, since deduplication is handled separately. A document is rejected
    if less than ``min_kept_share`` of its words remain after boilerplate removal.

    In addition to ``doc_id``, ``text_hash`` and ``host_hash``, the output columns are:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: the number of ``SYMBOLS`` characters;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text;
    - ``n_repeat_words``: words in trigrams that occur more than once in the text;
    - ``base_failed``: fewer than 50 words, or more than half of them repeated;
    - ``removed_lines`` (zero-based) and ``n_removed_words``;
    - ``kept``: not ``base_failed``, and at least ``min_kept_share`` of the words remain.

    Null text is treated as empty and fails. Null hosts form their own group. Null ids and
    duplicate rows are evaluated normally, and other columns are ignored.
    """
    keys = _join_keys(host)
    texts = repartition_if_small(
        docs.select(*keys.values(), to_utf8_bytes("text")).toDF(*keys, "text")
    )
    metrics = texts.select(
        *keys, make_arrow_udf(measure, _METRICS_SCHEMA)("text").alias("measures")
    )
    metrics = stored(metrics.select(*keys, "measures.*"))

    text_keys = ["host_hash", "text_hash"]
    distinct_texts = stored(
        metrics.select(*text_keys, "lines").dropDuplicates(text_keys)
    )
    host_counts = distinct_texts.groupBy("host_hash").agg(count("*").alias("documents"))
    lines = distinct_texts.select(
        "host_hash", explode(array_distinct("lines.line")).alias("line")
    )
    line_counts = lines.groupBy("host_hash", "line").count()
    line_counts = line_counts.filter(col("count") > min(min_documents, max_documents))
    threshold = least(lit(max_documents), col("documents") * max_share)
    boilerplate = lookup_join(line_counts, host_counts, "host_hash", "inner").filter(
        col("count") > threshold
    )

    occurrences = distinct_texts.select(*text_keys, inline("lines"))
    removed_lines = (
        lookup_join(
            occurrences, stored(boilerplate), ["host_hash", "line"], "left_semi"
        )
        .groupBy(*text_keys)
        .agg(
            sort_array(collect_list("number")).alias("numbers"),
            F.sum("words").alias("lost"),
        )
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    below_min_share = (
        col("n_words") - zeroifnull("lost") < col("n_words") * min_kept_share
    )
    return left_join_results(
        metrics, removed_lines, **{name: col(name) for name in text_keys}
    ).select(
        *keys,
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~below_min_share).alias("kept"),
        coalesce("numbers", array()).alias("removed_lines"),
        zeroifnull("lost").alias("n_removed_words"),
    )


def apply_line_rules(
    docs: DataFrame, host: str = "source", **thresholds: float
) -> DataFrame:
    """Return the rows that pass ``evaluate_line_rules``, with all columns and no boilerplate."""
    keys = _join_keys(host)
    removed_column = unique_column_name("removed_lines", docs)
    results = evaluate_line_rules(docs, host, **thresholds).filter("kept")
    results = results.select(
        *keys, col("removed_lines").alias(removed_column)
    ).distinct()
    valid_docs = left_join_results(docs, results, **keys).filter(
        col(removed_column).isNotNull()
    )
    cleaned_text = make_arrow_udf(_remove_lines, "binary")(
        to_utf8_bytes("text"), removed_column
    ).cast("string")
    return valid_docs.withColumn("text", cleaned_text).drop(removed_column)


def normalise_line(line: str) -> str:
    """Lowercase a line, replace digit runs with 0, strip punctuation and collapse whitespace."""
    return " ".join(_PUNCTUATION.sub("", _DIGITS.sub("0", line.lower())).split())


def measure(text: bytes) -> tuple:
    """Return a text's metrics, plus the line number, hash and word count of each non-blank line."""
    words, lines, seen = [], [], set()
    for line_number, line in enumerate(text.split(b"\n")):
        if line_words := line.split():
            normalised = (
                normalise_line(line.decode(errors="replace")).encode() or line.strip()
            )
            lines.append(
                (
                    line_number,
                    xxhash.xxh64_intdigest(normalised) - 2**63,
                    len(line_words),
                )
            )
            words += line_words
            seen.add(line)
    word_chars = len(text.translate(None, WHITE_SPACE).decode(errors="replace"))
    symbol_count = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        word_chars,
        symbol_count,
        len(lines) - len(seen),
        _count_repeated_words(words),
        lines,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        map(b" ".join, zip(*(words[n:] for n in range(REPEAT_WINDOW)), strict=False))
    )
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), np.int64, len(ngrams)) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW))))


def _join_keys(host: str) -> dict:
    return document_key() | {"host_hash": xxhash64(col(host).cast("string"))}


def _remove_lines(text: bytes, numbers: list[int]) -> bytes:
    to_remove = set(numbers)
    return b"\n".join(
        line for i, line in enumerate(text.split(b"\n")) if i not in to_remove
    )
