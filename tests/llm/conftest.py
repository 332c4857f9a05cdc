import os

import pytest

from tripflow.llm import frames
from tripflow.llm.queries import load_standard_vocabulary
from tripflow.llm.subwords import BytePairs


@pytest.fixture(scope="session")
def sample() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def vocabulary() -> BytePairs:
    return load_standard_vocabulary()


@pytest.fixture
def no_broadcasts(monkeypatch, configure) -> None:
    """Disable broadcast joins so every lookup uses the large-corpus code path."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
