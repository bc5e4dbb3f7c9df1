"""Toxicity lexicon: a short list of common insults plus terms learned from labelled texts.

Terms are lowercase words and stems, in the format expected by ``WordList``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    expr,
    length,
    lower,
    make_valid_utf8,
    row_number,
    split,
    struct,
)

from viewloom.llm.frames import stored
from viewloom.operators.joins import lookup_join

# Common insults in English, French, German and Spanish.
GENERAL_INSULTS = frozenset("""
    asshole* bastard* bitch* cretin* disgusting dumbass* fuck* idiot* imbecil* jackass* loser
    losers moron moronic morons pathetic scum scumbag* stupid* worthless
    abruti* connard* connasse* crétin* enculé* imbécil* salaud* salope*
    arschloch* dummkopf* hurensohn* mistkerl* schwachkopf* vollidiot* wichser*
    cabrón estúpid* gilipollas pendej*
    """.split())
STEM_LENGTHS = (4, 5, 6)
MIN_PRECISION = 0.8
MIN_EVIDENCE = 12.0
MIN_VOTES = 2
VOTES_PER_TEXT = 3
MAX_TERMS = 20_000


def learn_terms(
    texts: DataFrame, num_folds: int, max_terms: int = MAX_TERMS
) -> list[set[str]]:
    """Learn one set of toxic terms per held-out fold, followed by one set from all folds.

    ``texts`` has ``text``, ``text_hash``, ``label`` and ``fold``. Candidates are words or stems
    that meet precision and log-likelihood ratio thresholds for the toxic class. Each toxic text
    then votes for its top-scoring candidates, which excludes benign words from heavily duplicated
    texts.
    """
    lower_text = lower(make_valid_utf8(col("text").cast("string")))
    word = explode(array_distinct(split(lower_text, r"[^\p{L}\p{M}]+"))).alias("word")
    words = texts.select("text_hash", "label", "fold", word).filter("word != ''")
    label_folds = [(label, fold) for label in (0, 1) for fold in range(num_folds + 1)]
    count_cols = [f"n{label}_without_{fold}" for label, fold in label_folds]
    count_exprs = [
        expr(f"count_if(label = {label} AND fold != {fold})")
        for label, fold in label_folds
    ]
    word_counts = stored(
        words.groupBy("word").agg(*count_exprs).toDF("word", *count_cols)
    )
    clean_total, toxic_total = word_counts.agg(
        F.sum(count_cols[num_folds]), F.sum(count_cols[-1])
    ).first()
    if not (clean_total and toxic_total):
        return [set() for _ in range(num_folds + 1)]

    base_rate = toxic_total / (clean_total + toxic_total)
    term = explode(_terms("word")).alias("term")
    term_counts = (
        word_counts.select(term, *count_cols)
        .groupBy("term")
        .sum()
        .toDF("term", *count_cols)
    )
    stack_args = ", ".join(
        f"{k}, n0_without_{k}, n1_without_{k}" for k in range(num_folds + 1)
    )
    log_likelihood_ratio = expr(
        f"toxic * ln(toxic / (toxic + clean) / {base_rate!r}D)"
        f" + clean * ln(greatest(clean, 1) / (toxic + clean) / {1 - base_rate!r}D)"
    )
    candidates = (
        term_counts.filter(col(count_cols[-1]) >= MIN_VOTES)
        .selectExpr(
            "term", f"stack({num_folds + 1}, {stack_args}) AS (without, clean, toxic)"
        )
        .filter(f"toxic > {max(MIN_PRECISION, base_rate)} * (toxic + clean)")
        .select("term", "without", log_likelihood_ratio.alias("evidence"))
        .filter(col("evidence") >= MIN_EVIDENCE)
    )

    toxic_text_terms = words.filter("label = 1").select(
        "text_hash", "fold", "word", term
    )
    text_window = Window.partitionBy("text_hash", "without").orderBy(desc("best"))
    fold_window = Window.partitionBy("without").orderBy(desc("count"), "term")
    top_terms = (
        lookup_join(toxic_text_terms, stored(candidates), "term", "inner")
        .filter("fold != without")
        .repartition("text_hash")
        .groupBy("text_hash", "without", "word")
        .agg(F.max(struct("evidence", length("term"), "term")).alias("best"))
        .withColumn("place", row_number().over(text_window))
        .filter(col("place") <= VOTES_PER_TEXT)
        .select("text_hash", "without", "best.term")
        .distinct()
        .groupBy("without", "term")
        .count()
        .filter(col("count") >= MIN_VOTES)
        .withColumn("place", row_number().over(fold_window))
        .filter(col("place") <= max_terms)
        .collect()
    )
    return [
        {row.term for row in top_terms if row.without == fold}
        for fold in range(num_folds + 1)
    ]


def _terms(word_col: str) -> Column:
    stems = (
        f"if(length({word_col}) >= {n}, left({word_col}, {n}) || '*', NULL)"
        for n in STEM_LENGTHS
    )
    return expr(f"array_compact(array({word_col}, {', '.join(stems)}))")
