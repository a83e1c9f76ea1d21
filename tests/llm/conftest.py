"""Shared corpus fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(scratch) -> str:
    return write_edge_case_corpus(scratch / "odd_corpus")


@pytest.fixture(scope="session", params=["sample_data", "odd_corpus"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample and edge-case corpora."""
    return request.getfixturevalue(request.param)
