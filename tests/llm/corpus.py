"""Small corpora. Every text here is made up for the tests."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

from tests.support import run_sql
from viewloom.definitions import sql_definition

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = """
    amount before bucket content copies count cut doc document epoch features fingerprint first
    join_key label length offset part prediction probability quota range removed_lines route row
    score serial shard size spans start text_hash total _route
""".split()


def generate_text(seed, num_words, per_line=12):
    """Generate lines of pronounceable random words. Each seed produces a different text."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfklmnprv" for vowel in "aeioé"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    lines = (" ".join(words[i : i + per_line]) for i in range(0, num_words, per_line))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def edge_case_rows():
    """Return rows covering nulls, empty and very long texts, and duplicate texts, rows and ids."""
    shared_text = generate_text("shared", 80)
    rows = [
        (1, shared_text, "en", "a"),
        (2, shared_text, None, "b"),
        (3, None, "en", "a"),
        (4, "", "fr", None),
        (5, " \t\r\n\v\f", "fr", "a"),
        (6, generate_text(6, 70), "en", None),
        (6, generate_text(6, 70), "en", None),
        (7, generate_text("one", 60), "de", "b"),
        (7, generate_text("other", 60), "de", "b"),
        (None, generate_text("unnamed", 60), "en", "a"),
        (None, shared_text, "en", "b"),
        (None, None, None, None),
        (-9, "Ünï\xa0cödé 🎉\x00 <|endoftext|> ΣΟΦΌΣ", "el", "É"),
        (2**62, f"{generate_text('long', 30_000)}\n{shared_text}", "en", "a"),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def assert_extra_columns_preserved(result, replaced=()):
    names = [name for name in CONFLICTING_COLUMNS if name not in replaced]
    assert all(set(result[name].to_pylist()) == {"extra"} for name in names)


def documents(spark, texts, **columns):
    """Create documents with ids from 0 and a single source, unless overridden by ``columns``."""
    defaults = {"lang": ["en"] * len(texts), "source": ["web"] * len(texts)}
    table = pa.table({"doc_id": range(len(texts)), "text": texts} | defaults | columns)
    return spark.createDataFrame(table)


def run_sql_definition(folder, name):
    """Run the named SQL definition against the corpus tables in ``folder``."""
    return run_sql(folder, sql_definition(name))
