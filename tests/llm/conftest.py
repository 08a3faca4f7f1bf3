import pytest

from tickgrove.llm import scratch


@pytest.fixture
def nothing_is_small(monkeypatch, set_conf, uncoalesced):
    """Disable size-based broadcasting so that joins shuffle, as they would on a large corpus."""
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("nothing_is_small")
