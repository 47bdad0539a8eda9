"""Round trips of every written text format."""

from centrum.sinks.text import centroid_lines, pair_lines, run_centroid_lines, seed_set_lines, write_lines
from centrum.sources.centroids import read_centroids
from centrum.sources.seeds import seed_centres
from centrum.sources.text import read_numbered_lines

CENTRES = [(0, [0.1, 1.0, 1e-05]), (1, [0.3333333333333333, 2.5e22, -0.0]), (2, [123456789.123, 0.0, 7.0])]


def test_centre_lines_round_trip(spark, tmp_path):
    model = spark.createDataFrame(CENTRES, "cluster int, center array<double>")
    path = str(tmp_path / "centres")
    write_lines(centroid_lines(model), path, order_by=["cluster"])
    back = sorted((r.cluster, list(r.center)) for r in read_centroids(spark, path).collect())
    assert back == [(c, v) for c, v in CENTRES]


def test_seed_lines_round_trip(spark, tmp_path):
    rows = [("f", 0, 3, j, c) for j, c in CENTRES[:2]] + [("f", 1, 2, 0, CENTRES[2][1])]
    seeds = spark.createDataFrame(rows, "file_name string, run_id int, k int, cluster int, center array<double>")
    lines = seed_set_lines(seeds, group=["file_name"])
    path = str(tmp_path / "seeds")
    write_lines(lines, path, order_by=["run_id"])
    read = read_numbered_lines(spark, path).withColumnRenamed("value", "line")
    back = sorted((r.run_id, r.k, r.cluster, list(r.center)) for r in seed_centres(read).collect())
    assert back == sorted((r[1], r[2], r[3], r[4]) for r in rows)
    assert sorted(r.line_no for r in read.collect()) == [1, 2]


def test_run_lines(spark):
    rows = [(0, 2, 0, [0.5, 1.0], 3), (0, 2, 1, [0.25, 0.0], 1)]
    model = spark.createDataFrame(rows, "run_id int, k int, cluster int, center array<double>, n long")
    assert run_centroid_lines(model).first().line == "(2,List(List(0.5, 1.0), List(0.25, 0.0)))"


def test_pairs(spark):
    df = spark.createDataFrame([("a", 3), ("", 2), ("x\ty\r", 1)], "word string, n long")
    got = sorted(r.line for r in pair_lines(df, "word", "n").collect())
    assert got == ["(,2)", "(a,3)", "(x\ty\r,1)"]
