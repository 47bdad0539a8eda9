"""Command-line entry point: ``python -m centrum <job> [options]`` (or via spark-submit).

Jobs:
  flight-kmeans   INPUT_CSV OUTPUT [--k 25 --tol 0.001 --max-iter 200 --seed 42 --overwrite]
  multi-run       SEED_FILE POINTS OUTPUT [--csv --tol 0.001 --max-iter 100 --overwrite]
  seed-file       POINTS OUTPUT --k 2 3 4 ... [--csv --seed 42 --overwrite]
  choose-k        RUN_CENTRES POINTS OUTPUT [--csv --overwrite]
  scale           FLIGHTS OUTPUT [--method minmax|zscore|unit-std --csv --overwrite]
  load            FLIGHTS OUTPUT [--csv]
  prepare-exports EXPORTS OUTPUT [--csv --overwrite]
  score           MODEL FLIGHTS OUTPUT [--csv --overwrite]
  word-count      INPUT_TEXT OUTPUT [--overwrite]

``seed-file``, ``multi-run`` and ``choose-k`` take the points that ``scale``
writes (OUTPUT/scaled), or with ``--csv`` points that are already scaled, from
CSV with a header, as they are; ``choose-k`` takes the centres that ``multi-run``
writes (OUTPUT/centers).  ``score`` takes a model that ``flight-kmeans`` writes
(OUTPUT/model) and flights or prepared exports (OUTPUT/features).  FLIGHTS is Parquet, or CSV with a header (``--csv``).
"""

from __future__ import annotations

import argparse
import json

from centrum.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="centrum")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("flight-kmeans", help="cluster raw flight CSV exports end to end")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--k", type=int, default=25)
    p.add_argument("--tol", type=float, default=1e-3)
    p.add_argument("--max-iter", type=int, default=200)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("multi-run", help="fit every run of a seed file on a table of points")
    p.add_argument("seed_file")
    p.add_argument("points")
    p.add_argument("--csv", action="store_true")
    p.add_argument("output")
    p.add_argument("--tol", type=float, default=1e-3)
    p.add_argument("--max-iter", type=int, default=100)
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("seed-file", help="draw initial centres for a list of k and write a seed file")
    p.add_argument("points")
    p.add_argument("--csv", action="store_true")
    p.add_argument("output")
    p.add_argument("--k", type=int, nargs="+", required=True)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("choose-k", help="compare fitted runs and keep the cheapest for each k")
    p.add_argument("centers")
    p.add_argument("points")
    p.add_argument("--csv", action="store_true")
    p.add_argument("output")
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("scale", help="scale the features of valid current flight records")
    p.add_argument("--method", choices=("minmax", "zscore", "unit-std"), default="minmax")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--csv", action="store_true")
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("load", help="load flight deliveries into the typed feature table and quarantine")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--csv", action="store_true")

    p = sub.add_parser("prepare-exports", help="turn exports with dates and clock times into clustering features")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--csv", action="store_true")
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("score", help="assign flights to the clusters of a saved model")
    p.add_argument("model")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--csv", action="store_true")
    p.add_argument("--overwrite", action="store_true")

    p = sub.add_parser("word-count", help="count space-separated tokens and write (word,count) lines")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--overwrite", action="store_true")

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"centrum-{args.job}")
    from centrum.plans import jobs
    from centrum.sources.csv import read_csv_strings

    def flights():
        return jobs.read_flight_csv(spark, args.input) if args.csv else spark.read.parquet(args.input)

    if args.job == "flight-kmeans":
        report = jobs.flight_kmeans_job(spark, args.input, args.output, args.k, args.tol, args.max_iter, args.seed,
                                        args.overwrite)
        print(json.dumps(report.__dict__))
    elif args.job == "multi-run":
        result = jobs.multi_run_kmeans_job(spark, args.seed_file, args.points, args.output, args.tol, args.max_iter,
                                           args.overwrite, csv=args.csv)
        print(json.dumps([{"run_id": r.run_id, "k": r.k, "iterations": r.iterations, "converged": r.converged}
                          for r in result.runs]))
    elif args.job == "seed-file":
        points = jobs.read_points(spark, args.points, args.csv).select("record_id", "features")
        jobs.seed_file_build_job(spark, points, args.k, args.output, args.seed, args.overwrite)
    elif args.job == "choose-k":
        jobs.compare_runs_job(spark, args.centers, args.points, args.output, args.overwrite, args.csv)
    elif args.job == "scale":
        jobs.feature_scaling_job(spark, flights(), args.output, args.overwrite, args.method)
    elif args.job == "load":
        jobs.flight_features_load(spark, flights(), args.output)
    elif args.job == "prepare-exports":
        exports = read_csv_strings(spark, args.input) if args.csv else spark.read.parquet(args.input)
        jobs.prepare_exports_job(spark, exports, args.output, args.overwrite)
    elif args.job == "score":
        jobs.score_flights_job(spark, args.model, flights(), args.output, args.overwrite)
    elif args.job == "word-count":
        jobs.word_count_job(spark, args.input, args.output, args.overwrite)


if __name__ == "__main__":
    main()
