from __future__ import annotations

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge cases: nulls in every column, empty and very long texts, duplicate rows and IDs, column name conflicts."""
    return corpora.write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), **corpora.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return corpora.write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
