"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from retail_star.jobs import JOBS
from retail_star.session import build_session

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable[..., Any]] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result_dir")
    spark = build_session(options.pop("master"), options.pop("conf"))
    result = job(spark, **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)


def build_parser(
    jobs: Mapping[str, Callable[..., Any]] = JOBS,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="retail_star", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            nargs="+",
            action=_StoreMapping,
            metavar="NAME=VALUE",
            help="Spark settings",
        )
        subparser.add_argument(
            "--result-dir",
            help="a new folder for the result as Parquet; else some rows are shown",
        )
        _add_parameters(subparser, job)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Callable[..., Any]) -> None:
    hints = get_type_hints(job)
    for param in list(inspect.signature(job).parameters.values())[2:]:
        param_type = hints[param.name]
        if isinstance(param_type, UnionType):
            (param_type,) = set(get_args(param_type)) - {NoneType}
        if get_origin(param_type) is dict:
            kwargs = {"nargs": "+", "action": _StoreMapping, "metavar": "NAME=VALUE"}
        elif get_origin(param_type) is list:
            (element_type,) = get_args(param_type)
            kwargs = {"nargs": "+", "type": _CONVERTERS.get(element_type, element_type)}
        else:
            kwargs = {"type": _CONVERTERS.get(param_type, param_type)}
        help_text = None if param.default is None else "default: %(default)s"
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            default=param.default,
            help=help_text,
            **kwargs,
        )


class _StoreMapping(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))
