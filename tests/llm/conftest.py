"""Fixture for a sample corpus with enough labels for a holdout set."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_sample_dir(sample_dir: str) -> str:
    return str(Path(sample_dir).with_name("sf0.1"))
