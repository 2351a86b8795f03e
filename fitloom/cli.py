"""Command-line interface for listing, describing and running jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import is_dataclass, replace
from typing import Any

from fitloom.catalog import JOBS, Job, get_job_summary
from fitloom.session import get_session
from fitloom.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{get_job_summary(job)}")
    elif args.command == "describe":
        print(inspect.getdoc(jobs[args.job]), end="\n\n")
        for name, default in _get_default_options(jobs[args.job]).items():
            print(f"  {name} = {default!r}")
    else:
        try:
            options = parse_options(jobs[args.job], args.set)
        except (TypeError, ValueError) as error:
            parser.error(str(error))
        _run_job(jobs[args.job], args.data_dir, args.out_dir, options, args.show)


def parse_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into keyword arguments for a job.

    Values are parsed as JSON, except for string options. A JSON object overrides fields of a dataclass default.
    """
    defaults, options = _get_default_options(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        default = defaults[name]
        value = (
            raw_value
            if default is None or isinstance(default, str)
            else json.loads(raw_value)
        )
        options[name] = replace(default, **value) if is_dataclass(default) else value
    return options


def _run_job(
    job: Job,
    data_dir: str,
    out_dir: str | None,
    options: dict[str, Any],
    n_preview_rows: int,
) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fitloom").setLevel(logging.INFO)
    spark = get_session()
    if "out_dir" in inspect.signature(job).parameters:
        options = {**options, "out_dir": out_dir}
    result = job(spark, data_dir, **options)
    if out_dir:
        result = Workspace(spark, out_dir).write("result", result)
    result.show(n_preview_rows, truncate=60)


def _get_default_options(job: Job) -> dict[str, Any]:
    return {
        name: default
        for name, default in (job.__kwdefaults__ or {}).items()
        if name != "out_dir"
    }


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fitloom", description="Predictive analytics on tables, as PySpark jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all jobs and say what each is for")
    describe_parser = subparsers.add_parser(
        "describe", help="explain a job and its options"
    )
    run_parser = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    for subparser in (describe_parser, run_parser):
        subparser.add_argument(
            "job", choices=jobs, metavar="job", help="a name from the list"
        )
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--out-dir",
        help="where to keep the result and all other outputs; reuse it to resume",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="change an option",
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    return parser
