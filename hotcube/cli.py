"""Command line: ``python -m hotcube.cli INPUT OUTPUT [--rejects PATH] [--format text|parquet] [--k 50]``.

Reads trip lines (a folder of feed files, or a Parquet table of lines), writes
the 50 highest Gi* cells of the default grid as one headerless CSV file at
OUTPUT (replacing an earlier file), and quarantines rejected lines with their
reason at the rejects path.  Any failure ends the job with an error.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from hotcube.plans.jobs import run_hotspots_job


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="hotcube", description="Space-time Gi* hot spots of trip pickups")
    ap.add_argument("input")
    ap.add_argument("output")
    ap.add_argument("--rejects", help="quarantine table for rejected lines (default OUTPUT.rejects)")
    ap.add_argument("--format", default="text", choices=["text", "parquet"])
    ap.add_argument("--k", type=int, default=50)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("hotcube-hotspots").getOrCreate()
    rows = run_hotspots_job(spark, args.input, args.output, args.rejects or f"{args.output}.rejects",
                            k=args.k, input_format=args.format).count()
    print(f"wrote {rows} hot spots to {args.output}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
