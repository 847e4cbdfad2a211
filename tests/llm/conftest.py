from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def extract(data_root) -> Path:
    return data_root / "sf0.01"
