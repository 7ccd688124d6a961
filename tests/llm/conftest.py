import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_root):
    table = pq.read_table(f"{sample_root}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))
