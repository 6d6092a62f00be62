import pytest


@pytest.fixture
def join_strategy(join_strategy: str, monkeypatch: pytest.MonkeyPatch) -> str:
    """Extend the parent fixture to also disable the operators' explicit broadcasts in the shuffled run."""
    if join_strategy == "shuffled":
        monkeypatch.setattr("threadscope.llm.batches.MAX_BROADCAST_KEYS", 0)
        monkeypatch.setattr("threadscope.llm.decontamination.MAX_BROADCAST_VALUES", 0)
    return join_strategy
