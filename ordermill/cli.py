"""Command-line interface: one subcommand per job, with the job's parameters as its options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date

from ordermill.jobs import JOBS
from ordermill.session import build_session
from ordermill.streaming.job import TriggerConfig


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the selected job, optionally save its result, and print the first rows."""
    arguments = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[arguments.pop("job")]
    n_rows = arguments.pop("show")
    result_dir = arguments.pop("save")
    spark = build_session(dict(arguments.pop("conf")))
    if "pace" in inspect.signature(job).parameters:
        arguments["pace"] = TriggerConfig(
            **{field.name: arguments.pop(field.name) for field in fields(TriggerConfig)}
        )

    result_df = job(spark, **arguments)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = spark.read.parquet(result_dir)
    result_df.show(n_rows, truncate=False)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordermill", description="Runs one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="DIR", help="new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="Spark setting",
        )
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _, input_param, *params = inspect.signature(job).parameters.values()
    subparser.add_argument(input_param.name, help="input folder")
    for param in params:
        flag = "--" + param.name.replace("_", "-")
        default = param.default
        if param.name == "output_dir":
            subparser.add_argument(param.name, help="folder for tables and reports")
        elif isinstance(default, TriggerConfig):
            subparser.add_argument(
                "--files-per-batch", type=int, help="most files per micro-batch"
            )
            subparser.add_argument(
                "--bytes-per-batch", type=int, default=default.bytes_per_batch
            )
            subparser.add_argument(
                "--interval", help="keep running, looking for files this often"
            )
        elif isinstance(default, bool):
            subparser.add_argument(flag, action="store_true")
        else:
            parse = date.fromisoformat if isinstance(default, date) else type(default)
            subparser.add_argument(
                flag, type=parse, default=default, help="default: %(default)s"
            )


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
