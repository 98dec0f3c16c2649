"""Command-line interface with one subcommand per job and the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from keyward.plans.catalog import JOBS
from keyward.session import build_session
from keyward.sources.outputs import JobOutputs
from keyward.sources.workspace import intermediates

_PARSERS = {int: int, float: float, date: date.fromisoformat}


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    """Run a job, publish its DataFrame as `result` in the output directory, and show the first rows."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("output_dir")
    if "output_dir" in inspect.signature(jobs[job_name]).parameters:
        options["output_dir"] = output_dir
    spark = build_session(f"keyward {job_name}")
    with intermediates(spark):
        JobOutputs(spark, output_dir).publish(
            "result", jobs[job_name](spark, **options)
        ).show(truncate=60)


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keyward", description="Access analytics for object stores."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("--output-dir", required=True)
        type_hints = typing.get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "output_dir"):
                _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: object
) -> None:
    is_sequence = typing.get_origin(type_hint) is Sequence
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_get_value_parser(
            typing.get_args(type_hint)[0] if is_sequence else type_hint
        ),
        nargs="+" if is_sequence else None,
        required=is_required,
        default=argparse.SUPPRESS,
        help=None if is_required else f"default: {parameter.default}",
    )


def _get_value_parser(type_hint: object) -> Callable[[str], object]:
    return next(
        (
            _PARSERS[type_]
            for type_ in typing.get_args(type_hint) or [type_hint]
            if type_ in _PARSERS
        ),
        str,
    )
