"""Weighted source mixing with exact word budgets, using only DataFrame operations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    format_string,
    get,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from viewloom.llm.frames import (
    WORD_PATTERN,
    left_join_results,
    document_key,
    unique_column_name,
    prefix_sums,
    stored,
    word_count,
)

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words to sample from each row of ``docs``.

    The total budget is ``share`` times the corpus word count, split across sources by ``weights``.
    Weights are either a mapping, where missing sources default to 0, or a sequence that is cycled
    over the sources in code-point order, nulls last. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed to the other sources.

    Each source is repeated for as many full epochs as its target allows. For the last epoch, its
    documents are ordered by a hash of ``seed``, id and text, and cut off at exactly the rounded
    target, so at most one document per source is truncated.

    The output columns are ``doc_id``, ``text_hash``, ``source``, ``size``, ``source_size``,
    ``target`` and ``taken``. Null text has zero words, null sources form their own group, null ids
    and duplicate rows are counted normally, and other columns are ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs weights and a share of 0 or more, and at least one epoch"
        )
    keys = document_key() | {"source": col("source").cast("string")}
    doc_sizes = docs.withColumns(keys | {"size": word_count("text")}).select(
        *keys, "size"
    )
    doc_sizes = doc_sizes.withColumn("draw", xxhash64(lit(seed), "doc_id", "text_hash"))
    # The last sort key lets range partitioning split heavily duplicated rows, avoiding skew.
    sort_keys = ["draw", "doc_id", "text_hash", "serial"]
    doc_sizes = stored(doc_sizes.withColumn("serial", monotonically_increasing_id()))

    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _allocate_word_targets(
        stored(_with_weights(sources, weights)), share, max_epochs
    )
    running_totals = prefix_sums(doc_sizes, sort_keys, col("size"), within=["source"])
    budget = "bigint(round(target))"
    sampled_words = expr(
        f"if(source_size = 0, 0, size * ({budget} div source_size)"
        f" + least(size, greatest(0, {budget} % source_size - before)))"
    )
    plan = left_join_results(running_totals, targets, source=col("source"))
    return plan.select(
        *keys, "size", "source_size", "target", sampled_words.alias("taken")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    epoch_column: str = "epoch",
) -> DataFrame:
    """Sample ``docs`` according to ``plan_mix``, returning one row per sampled document and epoch.

    Partially sampled text is truncated after its last sampled word. ``epoch_column`` numbers each
    document's output rows from 0, overwriting any existing column of that name. Rows with the same
    id, text and source are deduplicated to an arbitrary one, which gets their combined quota.
    """
    keys = document_key() | {"source": col("source").cast("string")}
    quota_column = unique_column_name("quota", docs)
    dedup_column = unique_column_name("document", docs)
    quota_expr = "struct(max(size) AS size, sum(taken) AS taken, count(*) AS copies)"
    plan = plan_mix(docs, weights, share, max_epochs, seed)
    quotas = stored(plan.groupBy(*keys).agg(expr(quota_expr).alias(quota_column)))
    if not quotas.filter(f"{quota_column}.copies > 1").isEmpty():
        docs = docs.withColumn(dedup_column, struct(*keys.values()))
        docs = docs.dropDuplicates([dedup_column]).drop(dedup_column)

    sampled_docs = left_join_results(docs, quotas, **keys).filter(
        f"{quota_column}.taken > 0"
    )
    epochs = expr(f"sequence(0, ({quota_column}.taken - 1) div {quota_column}.size)")
    remaining_words = expr(
        f"{quota_column}.taken - {epoch_column} * {quota_column}.size"
    )
    prefix_pattern = format_string(
        rf"\A(?:\s*+{WORD_PATTERN}+){{%d}}+", remaining_words
    )
    truncated_text = call_function(
        "regexp_extract", col("text"), prefix_pattern, lit(0)
    )
    text = when(remaining_words < col(quota_column)["size"], truncated_text).otherwise(
        col("text")
    )
    return (
        sampled_docs.withColumn(epoch_column, explode(epochs))
        .withColumn("text", text)
        .drop(quota_column)
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = prefix_sums(
        sources.withColumn("is_null", isnull("source")), ["is_null", "source"], lit(1)
    )
    weight = get(lit([float(value) for value in weights]), col("before") % len(weights))
    return ranked.select("source", "source_size", weight.alias("weight"))


def _allocate_word_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by water-filling, redistributing any excess to uncapped sources."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (weight * words_per_weight <= cap)
        total_words, capped_words, uncapped_weight, uncapped_count = sources.agg(
            F.sum("source_size"),
            F.sum(when((weight > 0) & ~is_uncapped, cap).otherwise(0)),
            F.sum(when(is_uncapped, weight)),
            count_if(is_uncapped),
        ).first()
        if uncapped_count in (0, prev_uncapped_count):
            target = least(weight * words_per_weight, cap.cast("double"))
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_uncapped_count = uncapped_count
