"""Command-line interface: ``python -m lanewise <job> <data_dir> [options]``.

Each job's options are derived from the keyword arguments of its function.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from lanewise.catalog import JOBS, Job
from lanewise.session import build_session
from lanewise.storage.scratch import scratch_scope
from lanewise.streaming.options import LEGACY_TOPIC, SENSOR_TOPIC, StreamOptions

_SHOW_DEFAULT = "default: %(default)s"
# Options whose type cannot be inferred from their default value.
_DECLARED_OPTIONS = {
    "output_dir": {
        "required": True,
        "help": "where the job writes; reuse it to resume",
    },
    "delivery_dir": {"help": "where the delivery lies, if not in data_dir"},
    "database_table": {
        "help": "also append the readings to this table of the session's database"
    },
    "dates": {
        "nargs": "+",
        "metavar": "YYYY-MM-DD",
        "help": "rewrite only these dates",
    },
}
_STREAM_OPTIONS = {
    "brokers": {
        "help": "Kafka bootstrap servers; without them, topics are tables in data_dir"
    },
    "batch_limit": {
        "type": int,
        "help": "most messages (broker) or files (folder) in a batch",
    },
    "interval": {"help": "keep running, with a batch every '30 seconds', say"},
    "echo": {
        "action": "store_true",
        "help": "print rows as they are stored, alerted or refused",
    },
    "sensor_topic": {"default": SENSOR_TOPIC, "help": _SHOW_DEFAULT},
    "legacy_topic": {"default": LEGACY_TOPIC, "help": _SHOW_DEFAULT},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="lanewise", description="Run a road-traffic job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_common_arguments(subparser)
        for option, settings in _get_job_options(job).items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, save or print its result, and clean up its scratch tables."""
    job, arg_values = JOBS[args.job], vars(args)
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in arg_values.items() if name in parameters
    }
    if "options" in parameters:
        stream_kwargs = {
            field.name: arg_values[field.name] for field in fields(StreamOptions)
        }
        job_kwargs["options"] = StreamOptions(**stream_kwargs)
    with scratch_scope(spark):
        result = job(spark, **job_kwargs)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.printSchema()
            result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job in a new Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lanewise").setLevel(logging.INFO)
    with build_session(f"lanewise {args.job}", dict(args.conf)) as spark:
        run(spark, args)


def _add_common_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "data_dir", help="folder of the input tables, or a JDBC URL for the star"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result there, as Parquet"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        type=_parse_conf,
        action="append",
        default=[],
        help="a Spark setting; may be repeated",
    )


def _get_job_options(job: Job) -> dict[str, dict]:
    options = {}
    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        if name == "options":
            options |= _STREAM_OPTIONS
        elif name in _DECLARED_OPTIONS:
            options[name] = _DECLARED_OPTIONS[name]
        elif isinstance(default, int | float | str):
            options[name] = {
                "type": type(default),
                "default": default,
                "help": _SHOW_DEFAULT,
            }
    return options


def _parse_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
