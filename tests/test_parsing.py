"""Parsers and splitters on small rows built here, odd rows included."""

from centrum.functions.numbers import cell_status, parse_finite
from centrum.functions.text import split_lines, split_on_spaces
from centrum.sources.grids import invalid_requests, run_grid
from centrum.sources.points import malformed_point_lines, parse_point_lines
from centrum.sources.seeds import malformed_seed_lines, seed_centres, seed_file_report


def test_number_forms(spark):
    cells = [" 845", "845.0", "8.450E+02", "-3", "+.5", "1.", "NA", "NaN", "Infinity", "845d", "0x1p3", "1O5", "",
             "  ", None, "1e999", "\t7\r"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [(r["v"], r["s"]) for r in df.select(parse_finite("c").alias("v"), cell_status("c").alias("s")).collect()]
    assert got == [
        (845.0, "valid"), (845.0, "valid"), (845.0, "valid"), (-3.0, "valid"), (0.5, "valid"), (1.0, "valid"),
        (None, "text"), (None, "text"), (None, "text"), (None, "text"), (None, "text"), (None, "text"),
        (None, "blank"), (None, "blank"), (None, "null"), (None, "text"), (7.0, "valid"),
    ]


def test_tokens(spark):
    lines = ["a  b", " a", "a ", "", "  ", "a\tb c\r", "x y"]
    df = spark.createDataFrame([(t,) for t in lines], "t string")
    got = [list(r[0]) for r in df.select(split_on_spaces("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb", "c\r"], ["x y"]]


def test_lines(spark):
    texts = ["a\nb", "a\n", "a\n\n", "", "\n", "a\r\nb", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [None if r[0] is None else list(r[0]) for r in df.select(split_lines("t")).collect()]
    assert got == [["a", "b"], ["a"], ["a", ""], [], [""], ["a\r", "b"], None]


# Seed lines made up for the test, malformed ones included.
SEED_LINES = [
    ("f", 1, "3@0,1~2,3"),
    ("f", 2, "3@4,5~6,7"),
    ("f", 3, "2@"),
    ("f", 4, "2@1,x"),
    ("f", 5, "2@1,2~3"),
    ("f", 6, "  5@1e0,2.5\r"),
    ("f", 7, "0@1,2"),
    ("f", 8, "k@1,2"),
    ("f", 9, "\x02@"),
    ("f", 10, "2@1,2~~3,4"),
    ("f", 11, "2@NaN,1"),
    ("f", 12, ""),
]


def test_seed_lines(spark):
    lines = spark.createDataFrame(SEED_LINES, "file_name string, line_no int, line string")
    rows = [(r.line_no, r.run_id, r.k, r.cluster, list(r.center)) for r in
            seed_centres(lines).orderBy("line_no", "cluster").collect()]
    assert rows == [
        (1, 0, 3, 0, [0.0, 1.0]), (1, 0, 3, 1, [2.0, 3.0]),
        (2, 1, 3, 0, [4.0, 5.0]), (2, 1, 3, 1, [6.0, 7.0]),
        (6, 2, 5, 0, [1.0, 2.5]),
    ]
    bad = sorted(r.line_no for r in malformed_seed_lines(lines).collect())
    assert bad == [3, 4, 5, 7, 8, 9, 10, 11, 12]
    report = seed_file_report(lines).first()
    assert (report.n_lines, report.n_runs, report.n_malformed, report.n_centres, list(report.widths),
            report.n_label_mismatch) == (12, 3, 9, 5, [2], 3)


def test_point_lines(spark):
    rows = [
        (1, "f", "1,2,3"), (1, "f", "1,2,3"), (2, "f", " 1, 2, 3 \r"), (3, "f", "1,2,3,"), (4, "f", "1,NA,3"),
        (5, "f", ""), (6, "f", "1,2"), (7, "f", "1,2,3,4"), (8, "f", "0.1234567890123456,2,3"),
    ]
    lines = spark.createDataFrame(rows, "point_id long, file_name string, line string")
    got = {r.point_id: list(r.features) for r in parse_point_lines(lines, width=3).collect()}
    assert got == {1: [1.0, 2.0, 3.0], 2: [1.0, 2.0, 3.0], 8: [0.1234567890123456, 2.0, 3.0]}
    assert sorted(r.point_id for r in malformed_point_lines(lines, width=3).collect()) == [3, 4, 5, 6, 7]


def test_run_grid(spark):
    values = ["5", "5 ", "", "abc", "0", "1", "-3", "2.0", "30", "4", "4", "\t6", "9\r", "99999999999", "00000000005", "000"]
    rows = [("g", i + 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, value string")
    got = [(r.line_no, r.run_id, r.k, r.restart) for r in run_grid(df).orderBy("line_no").collect()]
    assert got == [(1, 0, 5, 0), (2, 1, 5, 1), (9, 2, 30, 0), (10, 3, 4, 0), (11, 4, 4, 1), (12, 5, 6, 0),
                   (13, 6, 9, 0), (15, 7, 5, 2)]
    assert invalid_requests(df).count() == 8
