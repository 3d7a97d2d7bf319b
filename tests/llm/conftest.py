import pytest

from hexmill.llm.corpus import MAX_BROADCAST_ROWS_KEY
from tests.llm.samples import read_table_rows


@pytest.fixture(scope="session")
def sample_documents(data_dir):
    return read_table_rows(data_dir, "documents", "doc_id", "text")


@pytest.fixture
def no_broadcasts(configure):
    """Disable broadcasts to exercise the query plans used for very large corpora."""
    configure(MAX_BROADCAST_ROWS_KEY, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
