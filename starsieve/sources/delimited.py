"""Read and write delimited UTF-8 files with a header, without altering values.

Quotes are doubled as in RFC 4180, preserving whitespace, delimiters, backslashes and line breaks. A
byte order mark is skipped, and the read fails if the header does not match the declared schema.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsieve.session import wide_rows
from starsieve.sources.inputs import create_file_stream_reader

# A Unicode non-character, for options that cannot be disabled. As nullValue it stops Spark from nulling
# quoted empty strings; as charToEscapeQuoteEscaping it stops Spark from dropping quoted NUL characters.
_NO_TOKEN_SENTINEL = "\uffff"
# Multiline CSV is not splittable: each file is read by a single task, regardless of its size.
VALUES_PER_FILE = 10_000_000


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect and parsing options.

    ``null_tokens`` are parsed as null in addition to empty fields. With ``keep_empty``, a quoted
    empty field is read as an empty string. Set ``line_breaks`` to False if no values span multiple
    lines, which lets Spark split a large file across tasks. With ``strict``, a malformed record
    fails the read; otherwise its unparseable fields become null.
    """

    separator: str = ","
    null_tokens: tuple[str, ...] = ()
    keep_empty: bool = False
    line_breaks: bool = True
    strict: bool = True

    def _options(self) -> dict:
        return {
            "header": True,
            "sep": self.separator,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def _load(
        self, reader, source: str | list[str], schema: StructType | str | None
    ) -> DataFrame:
        reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
        reader = reader.options(
            **self._options(),
            multiLine=self.line_breaks,
            enforceSchema=False,
            mode="FAILFAST" if self.strict else "PERMISSIVE",
            nullValue=_NO_TOKEN_SENTINEL if self.keep_empty else "",
            charToEscapeQuoteEscaping=_NO_TOKEN_SENTINEL,
        )
        df = reader.csv(source)
        if not self.null_tokens:
            return df
        string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
        return df.withColumns(
            {
                name: F.when(~df[name].isin(*self.null_tokens), df[name])
                for name in string_cols
            }
        )

    def read(
        self,
        spark: SparkSession,
        source: str | list[str],
        schema: StructType | str | None,
    ) -> DataFrame:
        """Read files, folders or globs as one table. Without a schema, an extra pass infers one."""
        return self._load(spark.read, source, schema)

    def read_new_files(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> DataFrame:
        """Read a folder recursively as a stream, processing each file once."""
        return self._load(create_file_stream_reader(spark), folder, schema)

    def write(
        self, rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write rows to a new folder, keeping nulls and empty strings distinct.

        Each task rolls over to a new, sequentially named file after ``VALUES_PER_FILE`` values.
        """
        rows_per_file = max(1, VALUES_PER_FILE // len(rows.columns))
        writer = rows.write.options(**self._options(), maxRecordsPerFile=rows_per_file)
        with wide_rows(rows.sparkSession):
            writer.partitionBy(*partition_by).csv(folder)


COMMA_SEPARATED = CsvFormat()
SEMICOLON_SEPARATED = CsvFormat(separator=";")
