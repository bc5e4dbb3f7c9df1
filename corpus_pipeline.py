"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input data directory. Its
output is written as Parquet to shared storage and read back by the next stage, so an executor
failure recomputes at most part of one stage. ``run_with_checkpoints`` writes these outputs to a
given directory, so that a run can also resume after an application failure.

All stages except the last preserve their input columns and update ``n_chars`` when the text
changes. Every stage accepts an empty DataFrame and treats null text as an empty string.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from viewloom.llm import mixing, packing, queries, repeats, simhash, toxicity
from viewloom.llm.frames import unique_column_name, shuffle_cleanup, stored
from viewloom.session import start_session
from viewloom.storage.files import Location
from viewloom.storage.tables import Table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``data_dir``. Without labels, keep all rows."""
    model = queries.toxicity_model(spark, data_dir)
    return toxicity.drop_toxic(docs, model, queries.SCORE_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage. Rows whose text becomes empty are kept."""
    return _with_char_count(repeats.deduplicate_substrings(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents to match the source weights. Copies keep their id."""
    epoch_column = unique_column_name("epoch", docs)
    mixed = mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, epoch_column=epoch_column)
    return _with_char_count(mixed.drop(epoch_column))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise each row and assign each piece of token ids a position in a training sequence."""
    return packing.pack_documents(docs, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``data_dir``."""
    docs = queries.read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, work_dir: str
) -> DataFrame:
    """Run the pipeline, checkpointing each stage in ``work_dir`` and skipping completed stages.

    A stage is complete only once all its files are written. A ``work_dir`` is tied to one input:
    reusing it with another ``data_dir`` raises ``ValueError``. Use a new ``work_dir`` if the input
    tables change.
    """
    docs = queries.read_table(spark, data_dir, "documents")
    source_uri = Location(spark, data_dir).absolute_uri()
    for name, stage in STAGES:
        table = Table(Location(spark, work_dir) / name)
        if not table.exists():
            result = stage(spark, docs, data_dir)
            with shuffle_cleanup(spark):
                table.replace(result, source=source_uri)
        elif table.current().progress["source"] != source_uri:
            raise ValueError(
                f"{work_dir} holds a run over other tables than {data_dir}"
            )
        docs = table.read()
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder with the documents and labels tables")
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    parser.add_argument(
        "--work-dir", help="keep each stage's result here, and skip finished ones"
    )
    args = parser.parse_args()
    spark, data_dir = start_session(), args.data_dir
    pieces = (
        run_with_checkpoints(spark, data_dir, args.work_dir)
        if args.work_dir
        else run(spark, data_dir)
    )
    packing.assemble_sequences(pieces).write.parquet(args.output)


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    main()
