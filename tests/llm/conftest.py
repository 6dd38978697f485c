"""Shared corpus fixtures for the text operator tests."""

import pytest


@pytest.fixture(scope="session")
def corpus(shop: str) -> str:
    """Return the path to the sample corpus with 1,000 documents."""
    return shop


@pytest.fixture(scope="session")
def large_corpus(large_shop: str) -> str:
    """Return the path to the sample corpus with 10,000 documents."""
    return large_shop
