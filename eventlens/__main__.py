"""Run one eventlens job from the command line.

    python -m eventlens <job> <tables-folder> [--out FOLDER] [--show N]

The job reads its tables from the folder; ``--out`` writes the result as Parquet,
``--show`` prints the first rows. ``python -m eventlens --list`` lists the jobs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from eventlens.plans.catalog import batch_jobs, streaming_jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = {**batch_jobs(), **streaming_jobs()}
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing tables folder; use --list")
    spark = SparkSession.builder.appName(f"eventlens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())


if __name__ == "__main__":
    main()
