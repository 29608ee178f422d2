"""Command line: run a study job against a folder of input tables.

    python -m agroclima climate-study DATA_DIR OUT_DIR
    python -m agroclima soil-study DATA_DIR OUT_DIR
    python -m agroclima ingest DATA_DIR OUT_DIR
    python -m agroclima upsert DATA_DIR STORE_DIR [--days-per-batch N]
    python -m agroclima stream LANDING_DIR DATA_DIR JOB_DIR

Each job can be run again with the same output folder after a stop and resumes. The
session comes from ``SparkSession.builder.getOrCreate()``, so spark-submit settings
(master, memory, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="agroclima")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("climate-study", "soil-study", "ingest"):
        p = sub.add_parser(name)
        p.add_argument("data_dir")
        p.add_argument("out_dir")
    p = sub.add_parser("upsert")
    p.add_argument("data_dir")
    p.add_argument("store_dir")
    p.add_argument("--days-per-batch", type=int, default=1)
    p = sub.add_parser("stream")
    p.add_argument("landing_dir")
    p.add_argument("data_dir", help="folder with station_registry and radiation_lookup")
    p.add_argument("job_dir")
    p.add_argument("--continuous", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"agroclima-{args.job}").getOrCreate()
    if args.job == "climate-study":
        from agroclima.plans.study import run_climate_study

        for name, (path, df) in run_climate_study(spark, args.data_dir, args.out_dir).items():
            print(f"{name}\t{path}\t{df.count()}")
    elif args.job == "soil-study":
        from agroclima.plans.study import run_soil_study

        for name, (path, df) in run_soil_study(spark, args.data_dir, args.out_dir).items():
            print(f"{name}\t{path}\t{df.count()}")
    elif args.job == "ingest":
        from agroclima.plans.study import run_weather_ingest

        valid, quarantine = run_weather_ingest(spark, args.data_dir, args.out_dir)
        print(f"readings\t{valid.count()}\nquarantine\t{quarantine.count()}")
    elif args.job == "upsert":
        from agroclima.plans.upsert import merge_arrivals

        store = merge_arrivals(spark, args.data_dir, args.store_dir, args.days_per_batch)
        print(f"last batch\t{store.last_committed()}")
    elif args.job == "stream":
        from agroclima.sources.tables import read_radiation, read_registry
        from agroclima.streaming.job import maintain_feed, read_feed_stream

        job = maintain_feed(
            spark,
            read_feed_stream(spark, args.landing_dir),
            read_registry(spark, args.data_dir),
            args.job_dir,
            lookup=read_radiation(spark, args.data_dir),
            until_caught_up=not args.continuous,
        )
        if args.continuous:
            job.query.awaitTermination()


if __name__ == "__main__":
    main()
