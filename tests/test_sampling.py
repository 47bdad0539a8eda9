"""Sampling and seeding laws on points built here."""

import math

import pytest

from centrum.operators.sampling import bernoulli_sample, draw_distinct


def points(spark, n, dup_every=0):
    rows = []
    for i in range(n):
        v = i if not dup_every or i % dup_every else 0
        rows.append((i, [float(v), float(v % 7)]))
    return spark.createDataFrame(rows, "record_id long, features array<double>")


def test_bernoulli_is_reproducible_and_sized(spark):
    df = points(spark, 20000)
    a = {r.record_id for r in bernoulli_sample(df, 0.1, 7).collect()}
    b = {r.record_id for r in bernoulli_sample(df.repartition(13), 0.1, 7).collect()}
    assert a == b
    assert abs(len(a) - 2000) <= 4 * math.sqrt(0.09 * 20000)
    assert a != {r.record_id for r in bernoulli_sample(df, 0.1, 8).collect()}


def test_draw_is_distinct_and_independent_of_partitioning(spark):
    # Every third point repeats the same vector: a hot group of copies.
    df = points(spark, 3000, dup_every=3)
    a = draw_distinct(df, [(0, 25), (1, 5)], seed=3)
    b = draw_distinct(df.repartition(11), [(0, 25), (1, 5)], seed=3)
    rows_a = sorted((r.run_id, r.cluster, r.record_id, tuple(r.center)) for r in a.collect())
    rows_b = sorted((r.run_id, r.cluster, r.record_id, tuple(r.center)) for r in b.collect())
    assert rows_a == rows_b
    run0 = [r for r in rows_a if r[0] == 0]
    assert len(run0) == 25 and len({r[3] for r in run0}) == 25
    assert len([r for r in rows_a if r[0] == 1]) == 5
    feats = {r.record_id: tuple(r.features) for r in df.collect()}
    assert all(feats[r[2]] == r[3] for r in rows_a)


def test_draw_mostly_copies_widens_until_exact(spark):
    rows = [(i, [0.0, 0.0]) for i in range(5000)] + [(5000 + i, [float(i + 1), 1.0]) for i in range(9)]
    df = spark.createDataFrame(rows, "record_id long, features array<double>")
    drawn = draw_distinct(df, [(0, 10)], seed=1)
    assert drawn.count() == 10


def test_too_few_distinct_points_is_an_error(spark):
    rows = [(i, [float(i % 4), 0.0]) for i in range(100)]
    df = spark.createDataFrame(rows, "record_id long, features array<double>")
    with pytest.raises(ValueError):
        draw_distinct(df, [(0, 5)], seed=1)


def test_draw_is_roughly_uniform(spark):
    df = points(spark, 40)
    hits = {}
    for seed in range(60):
        for r in draw_distinct(df, [(0, 4)], seed=seed).collect():
            hits[r.record_id] = hits.get(r.record_id, 0) + 1
    # 240 draws over 40 points: every point drawn, none wildly favoured.
    assert len(hits) == 40 and max(hits.values()) < 20
