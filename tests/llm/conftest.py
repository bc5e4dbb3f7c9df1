import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def sample_labels(sample_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return ``edge_case_rows`` plus columns whose names collide with internal operator columns."""
    path = str(tmp_path_factory.mktemp("corpus") / "odd")
    with_conflicting_columns(
        spark.createDataFrame(edge_case_rows(), DOCUMENTS_SCHEMA)
    ).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.filter("n_chars < 0")
