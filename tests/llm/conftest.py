"""Spark session fixtures for the corpus tests."""

import pytest

from tests.conftest import LOW_LIMITS_CONF

# Limits low enough for a few dozen documents to exercise every code path meant for large, skewed corpora.
LOW_CORPUS_LIMITS_CONF = {
    "spark.trackbed.llm.cellFingerprints": "16",
    "spark.trackbed.llm.bucketPieces": "4",
    "spark.trackbed.llm.chunkBytes": "50",
    "spark.trackbed.llm.shardWords": "150",
    "spark.trackbed.llm.shardRequests": "40",
    "spark.trackbed.llm.scoringTurns": "2",
    "spark.trackbed.llm.taskEntries": "100",
    "spark.trackbed.llm.listedWords": "4",
    "spark.trackbed.llm.gradientTokens": "1000",
    "spark.trackbed.llm.gradientFanIn": "3",
}


@pytest.fixture(scope="session")
def cramped(spark):
    session = spark.newSession()
    for key, value in (LOW_LIMITS_CONF | LOW_CORPUS_LIMITS_CONF).items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    """Run a test with both default and low limits, which must produce the same results."""
    return request.getfixturevalue(request.param)
