"""Run any job from the command line: ``python -m trowel <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import Row

from trowel import jobs
from trowel.session import build_session
from trowel.sources.delimited import write_delimited

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat, Row: json.loads}
_SEPARATORS = {"csv": ",", "tsv": "\t"}


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    """One option for each of the job's own settings."""
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        kind = (get_args(hints[name]) or [hints[name]])[0]
        how = (
            {"action": argparse.BooleanOptionalAction}
            if kind is bool
            else {"type": _PARSERS.get(kind, kind)}
        )
        if get_origin(hints[name]) is Sequence:
            how["nargs"] = "+"
        flag = f"--{name.replace('_', '-')}"
        command.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **how
        )


def _build_parser(catalog: ModuleType) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=catalog.__package__, description="Run one analytics job."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name in catalog.__all__:
        job = getattr(catalog, name)
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        command.add_argument(
            "data_dir", help="folder that holds <table>.parquet for each source table"
        )
        command.add_argument(
            "--output",
            help="new folder to write the result to; without it a few rows are shown",
        )
        command.add_argument(
            "--format", choices=["parquet", *_SEPARATORS], default="parquet"
        )
        _add_job_options(command, job)
    return parser


def main(arguments: Sequence[str] | None = None, catalog: ModuleType = jobs) -> None:
    """Run one of the jobs that ``catalog`` exports."""
    options = vars(_build_parser(catalog).parse_args(arguments))
    name, output, output_format = (
        options.pop(key) for key in ("job", "output", "format")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("trowel").setLevel(logging.INFO)

    result = getattr(catalog, name)(build_session(), **options)
    if output is None:
        result.show()
    elif output_format in _SEPARATORS:
        write_delimited(result, output, _SEPARATORS[output_format])
    else:
        result.write.parquet(output)


if __name__ == "__main__":
    main()
