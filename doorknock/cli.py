"""Command-line interface: one subcommand per job, with options generated from its keyword-only parameters."""

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from doorknock.jobs import JOBS


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser for a job registry."""
    parser = argparse.ArgumentParser(
        prog="doorknock", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet instead of showing its start",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    **_get_argument_options(parameter),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the requested job in a Spark session configured by ``spark-submit`` or the Spark defaults."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("doorknock").setLevel(logging.INFO)
    result_df = jobs[job_name](
        SparkSession.builder.appName(f"doorknock {job_name}").getOrCreate(), **options
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Return the ``add_argument`` kwargs for a parameter. Dataclass configs, such as the letter, are passed as JSON."""
    default = parameter.default
    if dataclasses.is_dataclass(default):

        # argparse includes this function's name in its "invalid ... value" error message.
        def settings(text: str) -> object:
            overrides = {
                name: _coerce_to_default_type(getattr(default, name, None), value)
                for name, value in json.loads(text).items()
            }
            return dataclasses.replace(default, **overrides)

        field_names = ", ".join(field.name for field in dataclasses.fields(default))
        return {
            "type": settings,
            "metavar": "JSON",
            "help": f"an object with any of: {field_names}",
        }
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if Sequence[str] in typing.get_args(parameter.annotation):
        return {"nargs": "+"}
    if default is None:
        return {}
    converter = (
        datetime.fromisoformat if isinstance(default, datetime) else type(default)
    )
    return {"type": converter, "help": "default: %(default)s"}


def _coerce_to_default_type(default: object, value: object) -> object:
    """Convert a JSON list to the default's tuple or named tuple type; pass through values for other defaults."""
    if not isinstance(default, tuple):
        return value
    return tuple(value) if type(default) is tuple else type(default)(*value)
