import os

import pytest


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """Return the path of a dataset with enough labelled documents to measure held-out accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
