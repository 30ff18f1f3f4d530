"""Run a job from file to file, for instance ``python -m feedsmith enrich listings.csv companies.csv industries.csv out``."""

from __future__ import annotations

import argparse
import logging
from datetime import datetime, timezone

from feedsmith.plans.common import MATCH_THRESHOLD
from feedsmith.plans.files import enrich_files, load_files, match_files, read_export
from feedsmith.plans.roster import diff_csv_files
from feedsmith.session import build_session, ensure_checkpoint_dir


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="feedsmith", description="Listing feed jobs over CSV files.")
    jobs = top.add_subparsers(dest="job", required=True)

    enrich = jobs.add_parser("enrich", help="make listings load-ready with company and industry ids")
    for name in ("listings", "companies", "industries", "output"):
        enrich.add_argument(name)
    enrich.add_argument("--encoding", default="ISO-8859-1")

    load = jobs.add_parser("load", help="keep an employer's postings that aren't loaded yet")
    for name in ("postings", "industries", "companies", "output"):
        load.add_argument(name)
    known = load.add_mutually_exclusive_group(required=True)
    known.add_argument("--loaded", type=int, nargs="*", metavar="ID", help="job ids already loaded")
    known.add_argument("--loaded-table", help="Parquet table with the column job_id")

    match = jobs.add_parser("match", help="find the most similar company for each company name")
    for name in ("input", "reference", "output"):
        match.add_argument(name)
    match.add_argument("--threshold", type=int, default=MATCH_THRESHOLD)

    compare = jobs.add_parser("compare", help="report changes between two roster exports")
    for name in ("old", "new", "output"):
        compare.add_argument(name)
    return top


def main(arguments: list[str] | None = None) -> None:
    args = parser().parse_args(arguments)
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    spark = build_session()
    ensure_checkpoint_dir(spark)
    now = datetime.now(timezone.utc)
    if args.job == "enrich":
        enrich_files(spark, args.listings, args.companies, args.industries, args.output, now, args.encoding)
    elif args.job == "load":
        loaded = spark.read.parquet(args.loaded_table) if args.loaded_table else args.loaded
        companies = read_export(spark, args.companies)
        load_files(spark, args.postings, args.industries, loaded, companies, args.output, run_ts=now)
    elif args.job == "match":
        match_files(spark, args.input, args.reference, args.output, args.threshold)
    else:
        changed = diff_csv_files(spark, args.old, args.new, args.output)
        logging.info("Changes found" if changed else "No changes")


if __name__ == "__main__":
    main()
