"""Logged listings run again: the work it takes, not only the totals."""

from estante.plans import replay
from estante.sources.catalog import read_catalog


def test_query_strings_are_parsed_once(spark, sf001, monkeypatch):
    """A filter on the parsed arguments that moves below them repeats the parsing for each argument."""
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    monkeypatch.setattr(replay, "checkpointed", noted)
    replay.replay_totals(read_catalog(spark, sf001))
    assert not [line for line in plans[0].splitlines() if "Filter" in line and "map_filter" in line]
