"""Run one job from the command line and store its result.

    python -m streamfold <job> <topic_folder> <output_folder> [--master local[8]]
    python -m streamfold --list

``topic_folder`` holds one ``<topic>.parquet`` per topic; the result is
written as Parquet to ``output_folder`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import sys

from streamfold.plans import (accounts, churn, pageviews, population, privacy, profiles, recommendations, text, upkeep,
                              users, visits)
from streamfold.session import build_session
from streamfold.streaming import jobs as stream_jobs
from streamfold.streaming import reports, topics

MODULES = [text, pageviews, accounts, profiles, users, population, churn, recommendations, visits, upkeep, privacy,
           stream_jobs, reports, topics]


def find_jobs() -> dict:
    """Every ``run_<name>`` function of the job modules, by ``name``."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.startswith("run_") and getattr(fn, "__module__", None) == module.__name__:
                found[attr[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m streamfold", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("topic_folder", nargs="?")
    parser.add_argument("output_folder", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = find_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:42s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.topic_folder and args.output_folder):
        parser.error("job, topic_folder and output_folder are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.topic_folder)
    result.write.mode("errorifexists").parquet(args.output_folder)
    return 0


if __name__ == "__main__":
    sys.exit(main())
