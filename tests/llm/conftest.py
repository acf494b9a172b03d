"""Small corpus fixtures shared by the corpus operator tests."""

import pytest

from tests.llm.corpora import documents, edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
