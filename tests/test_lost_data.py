"""Input that would once have been dropped or cut without a word."""

import pytest

from centrum.operators import kmeans as km
from centrum.operators.sampling import draw_distinct
from centrum.plans.jobs import multi_run_kmeans_job
from centrum.plans.text import most_frequent
from centrum.sources.centroids import read_centroids
from centrum.sources.csv import read_csv_strings


def test_every_seed_file_is_fitted(spark, tmp_path):
    (tmp_path / "seeds").mkdir()
    (tmp_path / "seeds" / "a.txt").write_text("2@0.0,0.0~1.0,1.0\n")
    (tmp_path / "seeds" / "b.txt").write_text("2@0.1,0.0~1.0,0.9\n")
    spark.createDataFrame([(i, [float(i % 2), float(i % 2)]) for i in range(8)], "record_id long, features array<double>").write.parquet(str(tmp_path / "points"))
    assert len(multi_run_kmeans_job(spark, str(tmp_path / "seeds"), str(tmp_path / "points"), str(tmp_path / "out")).runs) == 2


@pytest.mark.parametrize("point", [[1.0, 2.0, 3.0], [1.0, float("nan")], [1.0, None], None])
def test_invalid_points_fail_the_fit(spark, point):
    points = spark.createDataFrame([([0.0, 0.0],), (point,)], "features array<double>")
    with pytest.raises(Exception, match="finite values"):
        km.fit(points, [km.Run(0, 1, ((0.0, 0.0),))])


def test_blank_centre_line_fails_the_read(spark, tmp_path):
    (tmp_path / "centres.txt").write_text("[1.0,2.0]\n\n[3.0,4.0]\n")
    with pytest.raises(ValueError, match="malformed"):
        read_centroids(spark, str(tmp_path / "centres.txt"))


def test_draw_does_not_depend_on_the_stated_count(spark):
    points = spark.createDataFrame([(i, [float(i)]) for i in range(400)], "record_id long, features array<double>")
    drawn = [sorted(tuple(r.center) for r in draw_distinct(points, [(0, 9)], 5, n_points=n).collect()) for n in (400, 100)]
    assert drawn[0] == drawn[1]


def test_csv_columns_go_by_header(spark, tmp_path):
    (tmp_path / "x.csv").write_text('b,a,c\n1,"2\n2",3\n')
    assert [tuple(r) for r in read_csv_strings(spark, str(tmp_path / "x.csv"), ["a", "b"]).collect()] == [("2\n2", "1")]


def test_top_words_bounds_hold_beyond_the_capacity(spark):
    words = ["the"] * 900 + ["of"] * 500 + [f"w{i}" for i in range(3000)]
    values = spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
    got = {r.word: r.n_est for r in most_frequent(values, 2, 1 / 20).collect()}
    assert 900 <= got["the"] <= 900 + len(words) / 20 and 500 <= got["of"] <= 500 + len(words) / 20
