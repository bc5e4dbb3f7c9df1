"""The stages in a row, on documents with planted faults. The insults are made up for the tests."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.brute_force import split_words
from tests.llm.corpus import assert_extra_columns_preserved, documents, generate_text
from tests.support import collect_as_dict, rows_of
from viewloom.llm.frames import stored


def results_by_stage(spark, docs, folder):
    docs.write.parquet(str(folder / "documents.parquet"))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(folder)))
        results.append(docs.toArrow())
    return results


def write_labels(folder, labels_by_id):
    table = pa.table(
        {"doc_id": list(labels_by_id), "toxic": list(labels_by_id.values())},
        pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    )
    pq.write_table(table, folder / "labels.parquet")


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = [generate_text(n, 150) for n in range(300)]
    passage = generate_text("passage", 60)
    texts[::10] = [f"{text} You stupid idiot." for text in texts[::10]]
    texts[291], texts[292] = texts[1], texts[1].replace("\n", " ").replace("b", "B")
    texts[2], texts[293] = f"{texts[2]}1{passage}", f"{passage}2{texts[293]}"
    sizes = [len(text) for text in texts]
    sources = [f"site{n % 3}" for n in range(300)]
    write_labels(tmp_path, {n: int(n % 10 == 0) for n in range(280)})
    docs = documents(spark, texts, source=sources, n_chars=sizes)

    non_toxic, near_deduped, passage_deduped, mixed, packed = results_by_stage(
        spark, docs, tmp_path
    )
    assert collect_as_dict(non_toxic, "doc_id", "text") == {
        n: text for n, text in enumerate(texts) if n % 10
    }
    expected = {
        n: text for n, text in enumerate(texts) if n % 10 and n not in (291, 292)
    }
    assert collect_as_dict(near_deduped, "doc_id", "text") == expected
    expected[293] = texts[293].removeprefix(passage)
    assert rows_of(passage_deduped, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in expected.items()
    ]

    word_counts = Counter()
    total_words = sum(len(split_words(text)) for text in expected.values())
    for source, text in rows_of(mixed, "source", "text"):
        word_counts[source] += len(split_words(text))
    assert word_counts == {
        f"site{n}": int(total_words * weight / 8 + 0.5)
        for n, weight in enumerate((5, 2, 1))
    }
    assert rows_of(packed, "doc_id") == rows_of(mixed, "doc_id")


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, odd_docs, tmp_path):
    write_labels(tmp_path, {})
    *tables, packed = results_by_stage(spark, odd_docs, tmp_path)
    for table in tables:
        assert table.column_names == odd_docs.columns
        assert_extra_columns_preserved(table)
    assert set(rows_of(packed, "doc_id")) == set(rows_of(tables[-1], "doc_id"))


def test_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    documents(spark, ["a", "b", "c"]).write.parquet(str(tmp_path / "documents.parquet"))
    stage_calls, work_dir = [], str(tmp_path / "work")

    def make_filter(condition):
        def stage(_, docs, __):
            stage_calls.append(condition)
            return docs.filter(condition)

        return stage

    first = ("first", make_filter("doc_id > 0"))
    failing_expr = "assert_true(doc_id < 2, 'lost') IS NULL"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first, ("second", make_filter(failing_expr))]
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), work_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first, ("second", make_filter("doc_id < 2"))]
    )
    assert rows_of(
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), work_dir)
    ) == [(1, "b", "en", "web")]
    assert stage_calls == ["doc_id > 0", failing_expr, "doc_id < 2"]

    documents(spark, ["d"]).write.parquet(str(tmp_path / "other" / "documents.parquet"))
    with pytest.raises(ValueError, match="other tables"):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path / "other"), work_dir)


def test_empty_input_returns_empty_result(spark, no_docs, tmp_path):
    write_labels(tmp_path, {1: 1})
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
