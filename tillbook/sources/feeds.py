"""Raw feeds: one per table, containing source records as strings.

In a feed DataFrame ``line_no`` is each record's position, and missing-value tokens are null. On
disk a feed is a file or directory named ``<table>_raw.csv`` or ``<table>_raw.parquet``.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import iso_seconds
from tillbook.functions.parsing import parse_timestamp
from tillbook.functions.text import null_if_missing
from tillbook.schema import Field, FieldKind, Table
from tillbook.session import run_concurrently
from tillbook.sources import files
from tillbook.sources.csv_files import (
    HAS_EXTRA_FIELDS,
    read_csv,
    read_raw_csv,
    build_string_schema,
    write_csv,
)

_MIN_BYTES_PER_TASK = 128 * 2**10
_BYTES_PER_SPLIT = 128 * 2**20


def get_feed_schema(table: Table) -> str:
    """Return the Spark schema of the table's feed as a DDL string."""
    return ", ".join(["line_no bigint", *(f"{name} string" for name in table.columns)])


def clean_feed(df: DataFrame, table: Table) -> DataFrame:
    """Select the feed columns and replace missing-value tokens with null."""
    metadata_columns = [
        name for name in ("line_no", HAS_EXTRA_FIELDS) if name in df.columns
    ]
    return df.select(*metadata_columns, *map(null_if_missing, table.columns))


def format_feed_records(df: DataFrame, table: Table) -> DataFrame:
    """Convert typed rows to feed format: all strings, with second-precision ISO timestamps."""

    def format_field(field: Field) -> Column:
        column = F.col(field.name)
        return (
            iso_seconds(column)
            if field.kind is FieldKind.TIME
            else column.cast("string")
        )

    return df.select(*(format_field(field).alias(field.name) for field in table.fields))


def parse_feed_records(df: DataFrame, table: Table) -> DataFrame:
    """Cast clean strings, such as :func:`format_feed_records` output, to the table's types."""

    def parse_field(field: Field) -> Column:
        is_timestamp = field.kind is FieldKind.TIME
        return (
            parse_timestamp(field.name)
            if is_timestamp
            else F.col(field.name).cast(field.dtype)
        )

    present_fields = [field for field in table.fields if field.name in df.columns]
    return df.withColumns({field.name: parse_field(field) for field in present_fields})


@dataclass(frozen=True)
class FeedFolder:
    """A directory of feeds. CSV columns are matched by name, and missing ones are read as null.

    Attributes:
        multiline: Whether CSV fields may contain line breaks; see :func:`read_raw_csv`.
    """

    spark: SparkSession
    folder: str
    multiline: bool = True

    def read(self, table: Table) -> DataFrame:
        """Read the table's feed and prepare it for validation.

        Validating a record costs far more than reading it, so a feed with too few input splits to
        use half of the cores is repartitioned first.
        """
        df = self.read_verbatim(table)
        num_cores = self.spark.sparkContext.defaultParallelism
        if 2 * (num_splits := len(df.inputFiles())) <= num_cores:
            size_bytes = files.get_size_bytes(self.spark, self._find(table))
            if not (self.multiline and self.is_csv(table)):
                num_splits = max(num_splits, size_bytes // _BYTES_PER_SPLIT)
            if (
                0
                < 2 * num_splits
                <= (num_partitions := min(num_cores, size_bytes // _MIN_BYTES_PER_TASK))
            ):
                df = df.repartition(num_partitions, "line_no")
        return clean_feed(df, table)

    def read_verbatim(self, table: Table) -> DataFrame:
        """Read the table's feed without replacing missing-value tokens."""
        path = self._find(table)
        if path.endswith(".parquet"):
            return self.spark.read.schema(get_feed_schema(table)).parquet(path)
        df = read_raw_csv(self.spark, path, table.columns, multiline=self.multiline)
        missing_columns = [name for name in table.columns if name not in df.columns]
        return df.withColumns(
            dict.fromkeys(missing_columns, F.lit(None).cast("string"))
        )

    def read_fields(self, table: Table) -> DataFrame:
        """Read a CSV feed that has exactly the table's columns, without adding line numbers."""
        return read_csv(
            self.spark, self._path(table, "csv"), build_string_schema(table.columns)
        )

    def write(self, feeds: Mapping[Table, DataFrame], **options: str) -> None:
        """Write each feed as CSV files with headers. Fails if a feed already exists."""
        run_concurrently(
            self.spark,
            feeds,
            lambda t: write_csv(feeds[t], self._path(t, "csv"), **options),
        )

    def is_csv(self, table: Table) -> bool:
        """Return whether a CSV feed exists for the table."""
        return files.exists(self.spark, self._path(table, "csv"))

    def _path(self, table: Table, extension: str) -> str:
        return f"{self.folder}/{table.name}_raw.{extension}"

    def _find(self, table: Table) -> str:
        for extension in ("csv", "parquet"):
            if files.exists(self.spark, path := self._path(table, extension)):
                return path
        raise FileNotFoundError(f"There is no {table.name} feed in {self.folder}.")
