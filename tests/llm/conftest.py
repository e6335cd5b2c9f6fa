import pyarrow.parquet
import pytest

from tests.llm.corpus import documents, write_input_folder, make_edge_case_rows


@pytest.fixture(scope="session")
def corpus(data_root):
    """Return the sf0.001 sample rows, with IDs offset by 100, followed by the edge-case rows."""
    sample = pyarrow.parquet.read_table(
        data_root / "sf0.001/documents.parquet"
    ).to_pylist()
    return [
        (row["doc_id"] + 100, row["text"], row["lang"], row["source"]) for row in sample
    ] + make_edge_case_rows()


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus, tmp_path_factory):
    return write_input_folder(
        tmp_path_factory.mktemp("corpus"),
        documents=documents(spark, corpus).coalesce(3),
    )
