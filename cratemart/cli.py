"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from cratemart.catalog import JOBS
from cratemart.session import build_session
from cratemart.sources.files import SharedPath
from cratemart.sources.sink import write_parquet
from cratemart.streaming.runner import AVAILABLE_NOW, Pace

# Maps the type of a parameter's default value to its argparse converter and metavar.
_OPTION_TYPES = {date: (date.fromisoformat, "DATE"), int: (int, "NUMBER")}


def _add_job_parser(subparsers: argparse.Action, job: Callable) -> None:
    doc = inspect.getdoc(job)
    parser = subparsers.add_parser(
        job.__name__, help=doc.splitlines()[0], description=doc
    )
    parser.add_argument("data_dir", help="folder with the raw tables")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result there as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        option = "--" + name.replace("_", "-")
        if name == "output_dir":
            parser.add_argument(option, help="folder of the mart (default: a new one)")
        elif name == "pace":
            parser.add_argument(
                "--follow", metavar="INTERVAL", help="go on, as in '1 minute'"
            )
            parser.add_argument(
                "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
            )
        elif parameter.default is None:
            parser.add_argument(option, metavar="PATH")
        elif type(parameter.default) in _OPTION_TYPES:
            converter, metavar = _OPTION_TYPES[type(parameter.default)]
            parser.add_argument(
                option,
                type=converter,
                default=parameter.default,
                metavar=metavar,
                help="default: %(default)s",
            )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the selected job and print the first rows of its result."""
    parser = argparse.ArgumentParser(
        prog="cratemart", description="Build and read the mart."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job in jobs.values():
        _add_job_parser(subparsers, job)
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    path = options.pop("save")
    num_rows = options.pop("show")
    if "follow" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("follow"))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cratemart").setLevel(logging.INFO)
    spark = build_session()
    if (
        path
        and SharedPath(spark, path).exists()
        and not SharedPath(spark, path).find("_SUCCESS")
    ):
        parser.error(f"{path} exists and is no saved table")
    result_df = job(spark, **options)
    if path:
        write_parquet(result_df, path)
        result_df = spark.read.schema(result_df.schema).parquet(path)
    result_df.show(num_rows, truncate=40)
