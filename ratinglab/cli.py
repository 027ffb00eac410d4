"""Command-line interface for listing, describing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import is_dataclass, replace
from typing import Any

from ratinglab.registry import JOBS
from ratinglab.session import build_session
from ratinglab.sources.outputs import Outputs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. `argv` defaults to the process's command-line arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.action == "list":
        for name, job in JOBS.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    elif args.action == "describe":
        print(inspect.getdoc(JOBS[args.job]))
        for name, default in _get_default_options(args.job).items():
            print(f"  --set {name}=...  (default: {default})")
    else:
        try:
            options = _parse_options(args.job, args.set)
        except (TypeError, ValueError) as exc:
            parser.error(str(exc))
        _run_job(args, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ratinglab", description="Rating prediction on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="action", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does and its options"
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--out", help="folder for the job's outputs and its table `result`"
    )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names it"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    run_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser


def _get_default_options(job_name: str) -> dict[str, Any]:
    parameters = inspect.signature(JOBS[job_name]).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _parse_options(job_name: str, assignments: Sequence[str]) -> dict[str, Any]:
    defaults = _get_default_options(job_name)
    options = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job_name} has no option {name!r}; it has {sorted(defaults)}"
            )
        is_string = defaults[name] is None or isinstance(defaults[name], str)
        options[name] = (
            text if is_string else _coerce_option(defaults[name], json.loads(text))
        )
    return options


def _coerce_option(default: Any, value: Any) -> Any:
    """Coerce a JSON value to the structure of `default`; an object overrides dataclass fields."""
    if is_dataclass(default):
        return replace(default, **value)
    if isinstance(default, tuple):
        return tuple(_coerce_option(default[0], item) for item in value)
    return value


def _run_job(args: argparse.Namespace, options: dict[str, Any]) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ratinglab").setLevel(logging.INFO)
    spark_conf = dict(setting.partition("=")[::2] for setting in args.conf)
    spark = build_session(args.master, spark_conf)
    job = JOBS[args.job]
    if "out_dir" in inspect.signature(job).parameters:
        options = {**options, "out_dir": args.out}
    elif args.out is not None:
        Outputs.of_job(spark, args.job, args.out)
    result = job(spark, args.data, **options)
    if args.out is not None:
        result = Outputs(spark, args.out).write("result", result)
    if args.show:
        result.show(args.show, truncate=60)
