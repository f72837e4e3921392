"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from shelfloom import jobs
from shelfloom.session import build_session
from shelfloom.sources.output import Output


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in jobs.__all__:
            print(f"{name:30}{inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")
        return

    job = getattr(jobs, args.job)
    options = dict(args.set)
    signature = inspect.signature(job)
    if "out_dir" in signature.parameters:
        options["out_dir"] = args.output
    try:
        signature.bind(None, args.input, **options)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfloom").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.spark))
    Output(spark, args.output).table(
        f"results/{args.job}", job(spark, args.input, **options)
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfloom", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job with its purpose")
    run_parser = subparsers.add_parser(
        "run", help="run a job and store its result as Parquet"
    )
    run_parser.add_argument("job", choices=jobs.__all__, metavar="JOB")
    run_parser.add_argument(
        "--input", required=True, help="the folder with the raw tables"
    )
    run_parser.add_argument(
        "--output", required=True, help="the folder for results, reports and models"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has chosen one"
    )
    run_parser.add_argument(
        "--spark",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="a Spark setting, which may also replace a recommended one",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="a parameter of the job; the value is JSON or plain text",
    )
    return parser


def _option(setting: str) -> tuple[str, Any]:
    name, separator, value = setting.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {setting!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
