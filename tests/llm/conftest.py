"""Shared corpus folder fixtures for the corpus operator tests."""

import pytest

from tests.llm.helpers import write_corpus
from tests.llm.odd_corpus import odd_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), **odd_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
