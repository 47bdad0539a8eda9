"""Queries that need statistics of the points first merge and parse the deliveries once all the same."""

import pytest

from centrum.plans import clustering, inputs


@pytest.mark.parametrize("query", [clustering.seed_sets, clustering.seed_centroids, clustering.assignment_join, clustering.clustering_cost, clustering.choose_k_job])
def test_deliveries_are_merged_once(spark, sf001, monkeypatch, query):
    merges = []
    merge = inputs.flight_points
    monkeypatch.setattr(inputs, "flight_points", lambda *args, **kwargs: merges.append(args) or merge(*args, **kwargs))
    plan = query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(merges) == 1 and "loaded_at" not in plan
