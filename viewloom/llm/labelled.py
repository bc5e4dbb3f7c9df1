"""Select labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from viewloom.llm.frames import stored, to_utf8_bytes
from viewloom.llm.tasks import repartition_if_small


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string assigns it to ``fold``; false for null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def labelled_texts(docs: DataFrame, labels: DataFrame, max_ids: int) -> DataFrame:
    """Return ``text`` (as bytes) and ``label`` for a hash-based sample of up to ``max_ids`` ids.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Rows with a null id or any other label are
    ignored, and conflicting labels for an id resolve to 1. Only the sampled ids are broadcast.
    """
    valid_labels = labels.select("doc_id", col("label").try_cast("int"))
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = stored(
        deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_ids)
    )
    texts = repartition_if_small(
        docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    )
    return texts.join(broadcast(sampled_labels), "doc_id").drop("doc_id")
