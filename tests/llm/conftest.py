import pytest


@pytest.fixture(scope="session")
def corpus(sql):
    """Return a mapping of ``doc_id`` to text from the ``documents`` table."""
    return {
        row["doc_id"]: row["text"] for row in sql("SELECT doc_id, text FROM documents")
    }
