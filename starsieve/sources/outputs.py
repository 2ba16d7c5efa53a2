"""The folder in which a job publishes its tables, CSV exports and JSON reports."""

import json
import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsieve.session import run_concurrently, wide_rows
from starsieve.sources.delimited import CsvFormat
from starsieve.sources.files import Location
from starsieve.sources.scratch import new_scratch_folder
from starsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class OutputFolder:
    """Named outputs under one root folder. Rewriting an output supersedes its previous version.

    Without a root, outputs are written to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, root) if root else new_scratch_folder(spark, "output")
        )
        if not root:
            log.info("Publishing to %s", self.root.uri)

    def latest(self, name: str) -> str:
        """Return the URI of the latest committed version of an output."""
        version = (self.root / name).latest_version()
        if version is None:
            raise FileNotFoundError(
                f"Nothing is published as {name} in {self.root.uri}."
            )
        return version.uri

    def write_parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new Parquet version and return a DataFrame backed by the written files."""
        version_uri = (self.root / name).next_version().uri
        with wide_rows(df.sparkSession):
            df.write.parquet(version_uri)
        return self.spark.read.schema(df.schema).parquet(version_uri)

    def read_parquet(self, name: str) -> DataFrame:
        """Read the latest version of a Parquet output."""
        return self.spark.read.parquet(self.latest(name))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new CSV version with a header and read it back, preserving empty strings."""
        version_uri = (self.root / name).next_version().uri
        lossless_format = CsvFormat(keep_empty=True)
        lossless_format.write(df, version_uri)
        return lossless_format.read(self.spark, version_uri, df.schema)

    def write_reports(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write tables concurrently as CSV to ``reports/<name>`` and read them back."""
        writes = (
            partial(self.write_csv, f"reports/{name}", df)
            for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the latest version of a CSV output. Empty and unparseable fields become null."""
        return CsvFormat(strict=False).read(self.spark, self.latest(name), schema)

    def write_report(self, name: str, content: dict) -> None:
        """Write a small metrics report to ``<name>.json`` and log it."""
        log.info("%s: %s", name, content)
        (self.root / f"{name}.json").write_text(
            json.dumps(content, indent=2, ensure_ascii=False)
        )

    def read_report(self, name: str) -> dict:
        """Read the metrics report from ``<name>.json``."""
        return json.loads((self.root / f"{name}.json").read_text())

    def warehouse(self, name: str = "warehouse") -> Warehouse:
        """Return a table store rooted at the given subfolder."""
        return Warehouse(self.root / name)
