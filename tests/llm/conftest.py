import pytest

from tests.llm.support import make_edge_case_documents, read_table_rows, write_corpus
from tests.support import data_dir


@pytest.fixture(scope="session")
def sample() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def mixed_rows() -> list[tuple]:
    """Return the documents from the smallest sample dataset plus the edge-case documents."""
    sample_rows = read_table_rows(data_dir("sf0.001"), "documents", "doc_id", "text")
    return [
        (1000 + doc_id, text) for doc_id, text in sample_rows
    ] + make_edge_case_documents()


@pytest.fixture(scope="session")
def mixed(tmp_path_factory: pytest.TempPathFactory, mixed_rows: list[tuple]) -> str:
    return write_corpus(tmp_path_factory.mktemp("mixed"), documents=mixed_rows)
