"""Runs any job from the command line. A job's options are the parameters of its function."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import chain
from typing import Any

from numeraire.domain import CORRECTIONS, Conventions
from numeraire.errors import JobError
from numeraire.jobs import GROUPS, Job
from numeraire.session import build_session
from numeraire.sinks.jdbc import CREDENTIAL_VARIABLES, Database
from numeraire.streaming.feed import Pace

log = logging.getLogger(__name__)


def main(
    arguments: Sequence[str] | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> int:
    """Run one job. The exit status is 1 if it stopped for a reason that its operator can put right."""
    options = (parser or build_parser()).parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job = options.function
    spark = build_session(options.master, dict(options.conf))
    try:
        result = job(spark, options.input_dir, **_build_job_arguments(job, options))
    except JobError as error:
        log.error("%s failed: %s", options.job, error)
        return 1
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=False)
    return 0


def build_parser(
    groups: Mapping[str, Sequence[Job]] = GROUPS,
    program: str = "numeraire",
    description: str = "Restates countries' economic figures in gold.",
) -> argparse.ArgumentParser:
    as_written = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        program, None, description, _format_job_list(groups), formatter_class=as_written
    )
    commands = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="see below; JOB --help says more"
    )
    for job in chain.from_iterable(groups.values()):
        command = commands.add_parser(
            job.__name__, description=inspect.getdoc(job), formatter_class=as_written
        )
        command.set_defaults(function=job)
        command.add_argument(
            "--input",
            dest="input_dir",
            nargs="+",
            required=True,
            help="folders, or catalog:<db>",
        )
        for parameter in _get_job_parameters(job):
            _add_option(command, parameter)
        command.add_argument(
            "--result",
            help="a new folder for the result as Parquet; by default its top is shown",
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, NAME=VALUE",
        )
    return parser


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _format_job_list(groups: Mapping[str, Sequence[Job]]) -> str:
    def summary(job: Job) -> str:
        return f"  {job.__name__:<27}{inspect.getdoc(job).splitlines()[0]}"

    return "\n\n".join(
        "\n".join([f"{title}:", *map(summary, jobs)]) for title, jobs in groups.items()
    )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Those after the session and the input, which all jobs take."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    match parameter.name:
        case "output_dir":
            command.add_argument(
                "--output",
                dest="output_dir",
                help="where the tables are kept; else a trial run",
            )
        case "run_year":
            command.add_argument(
                "--run-year",
                type=int,
                default=date.today().year,
                help="default: this year",
            )
        case "conventions":
            names = ", ".join(CORRECTIONS)
            command.add_argument(
                "--correct",
                nargs="+",
                choices=CORRECTIONS,
                default=[],
                metavar="NAME",
                help=names,
            )
        case "database":
            credentials = " and ".join(CREDENTIAL_VARIABLES.values())
            help_text = f"a JDBC URL; credentials are taken from {credentials}"
            command.add_argument(
                "--database", type=Database.from_environment, help=help_text
            )
        case "catalog":
            command.add_argument(
                "--catalog",
                help="a database of Spark's catalog in which to list the tables",
            )
        case "pace":
            command.add_argument(
                "--files-per-batch", type=int, help="default: all that are waiting"
            )
            command.add_argument(
                "--every", help="keep running at this interval, such as '5 minutes'"
            )
        case _ if default is None:
            command.add_argument(flag)
        case _ if default is False:
            command.add_argument(flag, action="store_true")
        case _:
            command.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )


def _build_job_arguments(job: Job, options: argparse.Namespace) -> dict[str, Any]:
    def value(name: str) -> Any:
        if name == "conventions":
            return Conventions.with_corrections(options.correct)
        if name == "pace":
            return Pace(options.files_per_batch, options.every)
        return getattr(options, name)

    return {
        parameter.name: value(parameter.name) for parameter in _get_job_parameters(job)
    }
