"""Topic modelling of social mentions using latent Dirichlet allocation (LDA)."""

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnull,
    row_number,
    unwrap_udt,
)

from viewloom.functions.text import words
from viewloom.operators.joins import lookup_join
from viewloom.operators.ranking import keep_first
from viewloom.session import create_literal_df, materialise, through_files
from viewloom.social.terms import series_mentions, term_occurrences

NUM_TOPICS = 12
TERMS_PER_TOPIC = 5
# Terms are hashed, so the model size is independent of the vocabulary size.
TERM_BUCKETS = 1 << 15
# Caps document frequency: a term is too common to be informative if it appears in more mentions
# than this many average-sized topics contain.
MAX_TOPICS_PER_TERM = 5
# Each iteration is a full pass over the mentions.
ITERATIONS = 15

_TOPIC_SCHEMA = "topic bigint, topic_terms array<string>"


def compute_series_topics(
    mentions: DataFrame,
    contents: DataFrame,
    stop_words: DataFrame,
    num_topics: int = NUM_TOPICS,
    term_buckets: int = TERM_BUCKETS,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Count mentions by series and dominant topic.

    ``topic_terms`` lists the topic's top terms. ``share`` is the topic's fraction of the series'
    mentions, and ``lift`` is that share divided by its overall share. Mentions with no informative
    terms are counted under a null topic, ranked last, so every mention is counted exactly once.
    """
    matched_mentions = through_files(series_mentions(mentions, contents))
    mention_terms = through_files(_extract_mention_terms(matched_mentions, stop_words))
    max_doc_freq = max(2, MAX_TOPICS_PER_TERM * matched_mentions.count() // num_topics)
    doc_freqs = mention_terms.groupBy("term").count()
    vocabulary = through_files(doc_freqs.filter(col("count").between(2, max_doc_freq)))

    assignments = create_literal_df(
        matched_mentions.sparkSession, [], "mention_id string, topic bigint"
    )
    topic_terms = []
    if not vocabulary.isEmpty():
        hashing_tf = HashingTF(
            numFeatures=term_buckets,
            binary=True,
            inputCol="terms",
            outputCol="features",
        )
        terms_by_mention = lookup_join(
            mention_terms, vocabulary, "term", "left_semi"
        ).groupBy("mention_id")
        documents = hashing_tf.transform(
            terms_by_mention.agg(collect_list("term").alias("terms"))
        )
        documents = materialise(documents.drop("terms"))
        lda = LDA(
            k=num_topics,
            seed=1,
            maxIter=iterations,
            subsamplingRate=1.0,
            learningOffset=1.0,
        )
        model = lda.fit(documents)
        topic_terms = _get_topic_terms(model, hashing_tf, vocabulary)
        assignments = (
            model.transform(documents)
            .withColumn("weights", vector_to_array(col("topicDistribution")))
            .selectExpr(
                "mention_id", "array_position(weights, array_max(weights)) - 1 AS topic"
            )
        )

    labelled = matched_mentions.join(assignments, "mention_id", "left")
    series_topic_counts = materialise(
        labelled.groupBy("series_name", "topic").agg(count("*").alias("mentions"))
    )
    return _with_shares(
        series_topic_counts,
        create_literal_df(matched_mentions.sparkSession, topic_terms, _TOPIC_SCHEMA),
    )


def _extract_mention_terms(mentions: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each mention's distinct terms, excluding series name terms as uninformative."""
    terms = term_occurrences(
        mentions.withColumn("name_terms", words("series_name")), stop_words
    )
    return (
        terms.filter("NOT array_contains(name_terms, term)")
        .select("mention_id", "term")
        .distinct()
    )


def _get_topic_terms(
    model: LDAModel, hashing_tf: HashingTF, doc_freqs: DataFrame
) -> list[tuple]:
    """Return each topic with the most frequent term in each of its top-weighted hash buckets."""
    topic_rows = model.describeTopics(TERMS_PER_TOPIC).collect()
    top_buckets = [bucket for row in topic_rows for bucket in row.termIndices]
    hashed = hashing_tf.transform(doc_freqs.withColumn("terms", array("term")))
    hashed = hashed.withColumn("bucket", unwrap_udt("features")["indices"][0])
    top_terms = keep_first(
        hashed.filter(col("bucket").isin(top_buckets)),
        ["bucket"],
        ["count DESC", "term"],
    )
    term_by_bucket = dict(top_terms.select("bucket", "term").collect())
    return [
        (
            row.topic,
            [
                term_by_bucket[bucket]
                for bucket in row.termIndices
                if bucket in term_by_bucket
            ],
        )
        for row in topic_rows
    ]


def _with_shares(series_topic_counts: DataFrame, topic_terms: DataFrame) -> DataFrame:
    # Each window partition and the broadcast totals table are small: at most one row per topic.
    series_window = Window.partitionBy("series_name")
    topic_totals = (
        series_topic_counts.groupBy("topic")
        .agg(F.sum("mentions").alias("total"))
        .join(topic_terms, "topic", "left")
    )
    topic_totals = topic_totals.selectExpr(
        "topic AS theme", "topic_terms", "total / sum(total) OVER () AS overall"
    )
    share = col("mentions") / F.sum("mentions").over(series_window)
    rank = row_number().over(
        series_window.orderBy(isnull("topic"), desc("mentions"), "topic")
    )
    return series_topic_counts.join(
        broadcast(topic_totals), expr("topic <=> theme")
    ).select(
        "series_name",
        rank.cast("long").alias("topic_rank"),
        "topic",
        "topic_terms",
        "mentions",
        share.alias("share"),
        (share / col("overall")).alias("lift"),
    )
