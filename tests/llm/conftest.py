import pytest

from labourpanel.llm import frames


@pytest.fixture
def without_broadcasts(monkeypatch, settings):
    """Disable broadcast joins to exercise the code path for large tables."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def tallies(spark, monkeypatch):
    """Record the input row count and distinct text count of each per-text aggregation of shared shingles."""
    dataframe_cls, counts = type(spark.range(0)), []
    original_group_by = dataframe_cls.groupBy

    def group_by_spy(df, *keys):
        if keys and set(df.columns) - {"foreign"} == {"node"}:
            counts.append((df.count(), df.select("node").distinct().count()))
        return original_group_by(df, *keys)

    monkeypatch.setattr(dataframe_cls, "groupBy", group_by_spy)
    return counts
