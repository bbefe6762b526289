from __future__ import annotations

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture
def odd(spark):
    """Edge-case documents: nulls in every column, empty and very long texts, duplicates and conflicting column names."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def nothing(spark):
    return documents(spark, [])
