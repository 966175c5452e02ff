import pytest

from cardsieve.llm import frames

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def large_tables(spark, monkeypatch):
    """Disable broadcast joins, so that queries are planned as they would be for a large corpus."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    original_threshold = spark.conf.get(BROADCAST_THRESHOLD_KEY)
    spark.conf.set(BROADCAST_THRESHOLD_KEY, -1)
    yield
    spark.conf.set(BROADCAST_THRESHOLD_KEY, original_threshold)


@pytest.fixture(params=["small_tables", "large_tables"])
def either_plan(request):
    """Run a test both with and without broadcast joins."""
    if request.param == "large_tables":
        request.getfixturevalue("large_tables")
