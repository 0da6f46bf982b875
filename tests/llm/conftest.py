"""Shared corpus fixtures."""

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Return edge-case texts, regular texts and one exact duplicate."""
    return [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40 * seed) for seed in range(2, 14)),
        generate_text(13, 520),
    ]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory, odd_texts) -> str:
    return write_corpus(tmp_path_factory.mktemp("corpus"), odd_texts)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no-corpus"), [])
