"""Command-line entry point: ``python -m clickmill JOB DATA_DIR [--out DIR] [--set NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from clickmill.jobs import Job, get_job_registry
from clickmill.session import build_session
from clickmill.sources.workspace import Workspace


def parse_setting(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``. The value is evaluated as a Python literal, falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or get_job_registry()
    parser = argparse.ArgumentParser(
        prog="clickmill", description="Run a job. Without a job, list them."
    )
    parser.add_argument(
        "job", nargs="?", help="the job to run; without DATA_DIR, describe it"
    )
    parser.add_argument(
        "data_dir",
        nargs="?",
        help="the folder that holds the input tables, each as NAME.parquet",
    )
    parser.add_argument(
        "--out",
        metavar="DIR",
        help="keep the job's files and its result in this folder",
    )
    parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        type=parse_setting,
        action="append",
        help="a job parameter",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    args = parser.parse_args(argv)

    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; run without arguments for the list")
    job = jobs[args.job]
    job_params = list(inspect.signature(job).parameters.values())[2:]
    if args.data_dir is None:
        print(
            inspect.getdoc(job),
            *(f"  --set {param.name}={param.default!r}" for param in job_params),
            sep="\n",
        )
        return

    job_kwargs = dict(args.set or ())
    if unknown_params := job_kwargs.keys() - {param.name for param in job_params}:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown_params))}")

    logging.basicConfig(format="%(message)s")
    logger = logging.getLogger("clickmill")
    logger.setLevel(logging.INFO)
    if any(
        param.name == "out_dir" for param in job_params
    ) and not job_kwargs.setdefault("out_dir", args.out):
        logger.warning(
            "%s writes files; without --out they go to a scratch folder that may not last",
            args.job,
        )
    spark = build_session(args.master)
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.out:
        result_df = Workspace(spark, args.out).save_table(
            f"results/{args.job}", result_df
        )
    result_df.show()


if __name__ == "__main__":
    main()
