"""Seed-file parsing and one Lloyd step against their reference SQL."""

import pytest

from centrum.plans import clustering
from tests.oracle import assert_same

CASES = [
    (clustering.seed_sets_read, clustering.SEED_SETS_READ_SQL),
    (clustering.seed_file_check, clustering.SEED_FILE_CHECK_SQL),
    (clustering.point_centroid_distances, clustering.POINT_CENTROID_DISTANCES_SQL),
    (clustering.assign_clusters, clustering.ASSIGN_CLUSTERS_SQL),
    (clustering.cluster_sums, clustering.CLUSTER_SUMS_SQL),
    (clustering.cluster_means, clustering.CLUSTER_MEANS_SQL),
    (clustering.centroid_shift, clustering.CENTROID_SHIFT_SQL),
    (clustering.ordered_centroids, clustering.ORDERED_CENTROIDS_SQL),
    (clustering.assignment_join, clustering.ASSIGNMENT_JOIN_SQL),
    (clustering.clustering_cost, clustering.CLUSTERING_COST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)
