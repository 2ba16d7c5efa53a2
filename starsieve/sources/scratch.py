"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starsieve.sources.files import Location

_scoped_locations: ContextVar[list[Location]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="starsieve-"))
        folder = context.getCheckpointDir()
    return Location(spark, folder)


def new_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique location under this application's directory in the shared folder."""
    app_folder = (
        get_shared_folder(spark) / f"starsieve-{spark.sparkContext.applicationId}"
    )
    return app_folder / f"{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it as Parquet to the shared folder and read it back.

    Unlike a cache, the copy survives executor loss, supports column pruning, and gives the
    planner accurate size statistics. It is written to a new folder, which is deleted when the
    enclosing ``scratch_scope`` exits or, outside a scope, when the application ends.
    """
    folder, materialized_df = _store(rows)
    _scoped_locations.get([]).append(folder)
    return materialized_df


def run_materialized_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each result before passing it to the next step.

    Once a result is written, the previous one and the step's intermediate tables are deleted, so
    the shared folder never holds more than two results. The original input is never deleted.
    """
    previous_folders: list[Location] = []
    for step in steps:
        with scratch_scope():
            _scoped_locations.get().extend(previous_folders)
            folder, rows = _store(step(rows))
        previous_folders = [folder]
    _scoped_locations.get([]).extend(previous_folders)
    return rows


def _store(rows: DataFrame) -> tuple[Location, DataFrame]:
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "step")
    rows.write.parquet(folder.uri, mode="errorifexists")
    fs, path = folder.in_hadoop()
    fs.deleteOnExit(path)
    return folder, spark.read.schema(rows.schema).parquet(folder.uri)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in the block on exit. Save any needed results elsewhere first."""
    locations: list[Location] = []
    token = _scoped_locations.set(locations)
    try:
        yield
    finally:
        _scoped_locations.reset(token)
        for location in locations:
            fs, path = location.in_hadoop()
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)
