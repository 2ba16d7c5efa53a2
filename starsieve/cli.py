"""Run any job from the command line: ``starsieve <area> <job> --data-dir DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from starsieve import transfer
from starsieve.cars import jobs as cars
from starsieve.context import jobs as context
from starsieve.exams import jobs as exams
from starsieve.hiring import jobs as hiring
from starsieve.operators.quality import QualityError
from starsieve.plans import (
    car_warehouse,
    exam_warehouse,
    hiring_reporting,
    retail_batch,
)
from starsieve.plans.stages import RunInProgressError
from starsieve.retail import jobs as retail
from starsieve.session import build_session
from starsieve.streaming import jobs as streaming

AREAS = {
    "exams": [exams],
    "context": [context],
    "hiring": [hiring],
    "cars": [cars],
    "retail": [retail],
    "plans": [exam_warehouse, hiring_reporting, car_warehouse, retail_batch],
    "streaming": [streaming],
    "transfer": [transfer],
}

_OPTION_HELP = {
    "data_dir": "the folder of input tables or source files",
    "source_dir": "the folder of CSV source files",
    "line_breaks": "whether values may hold line breaks (default); if not, tasks can share a file",
    "out_dir": "where to publish (default: a fresh folder under spark.checkpoint.dir)",
    "null_mode": "keep_na, or na_is_null to read the text NA as null",
    "sql": "a Spark SQL query on the stored tables",
    "year": "the year of the delivery, noted on the adverts that it inserts",
    "source": "the files to read, or the store to copy from",
    "target": "the store to write to: a folder or a JDBC url",
    "table": "the name of the table",
    "mode": "append, replace (the default) or truncate",
    "split_by": "an integer column along which a JDBC source is read in parallel",
    "separator": "the character between fields (default: a comma)",
    "schema": "the columns and their types, such as 'id int, name string'",
}


def discover_jobs(module: ModuleType) -> Iterator[Callable[..., DataFrame]]:
    """Yield the public functions defined in a module, excluding the ``read_`` helpers."""
    for name, function in inspect.getmembers(module, inspect.isfunction):
        if function.__module__ == module.__name__ and not name.startswith(
            ("_", "read_")
        ):
            yield function


def _add_job(subparsers, job: Callable[..., DataFrame]) -> None:
    summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
    job_parser = subparsers.add_parser(job.__name__, help=summary, description=summary)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        argument_kwargs = {
            "type": int if int in get_args(parameter.annotation) else str
        }
        if parameter.annotation is bool:
            argument_kwargs = {"action": argparse.BooleanOptionalAction}
        job_parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            help=_OPTION_HELP.get(parameter.name),
            **argument_kwargs,
        )
    job_parser.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )
    job_parser.add_argument(
        "--save", help="a new folder for the whole result, as Parquet"
    )
    job_parser.set_defaults(job=job)


def _build_parser(
    offered: Mapping[str, Sequence[ModuleType]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsieve", description="Run a data job on Spark."
    )
    area_subparsers = parser.add_subparsers(
        required=True, metavar=f"{{{','.join(offered)}}}"
    )
    for area, modules in offered.items():
        job_subparsers = area_subparsers.add_parser(area).add_subparsers(
            required=True, metavar="job"
        )
        for module in modules:
            for job in discover_jobs(module):
                _add_job(job_subparsers, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Sequence[ModuleType]] = AREAS,
) -> int:
    """Run one job, print the first rows of its result and return the exit code.

    The exit code is 1 if a quality check blocks the job or another run is in progress.
    """
    options = vars(_build_parser(offered).parse_args(argv))
    job = options.pop("job")
    n_rows = options.pop("show")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log = logging.getLogger("starsieve")
    log.setLevel(logging.INFO)

    spark = build_session(f"starsieve {job.__name__}")
    try:
        result = job(spark, **options)
    except (QualityError, RunInProgressError) as error:
        log.error("%s", error)
        return 1
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(n_rows, truncate=False)
    return int(
        "load_allowed" in result.columns
        and not result.where("NOT load_allowed").isEmpty()
    )
