"""Lossless reading and writing of UTF-8 CSV with a header row and quotes escaped by doubling."""

import csv
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.functions.csv_text import count_fields
from tillbook.sources.scratch import materialize

# Flag column for input records that have more fields than the header.
HAS_EXTRA_FIELDS = "overlong"

_CORRUPT_RECORD_COLUMN = "_unparsed"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which makes the reader drop NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build an all-string schema to prevent type inference and reformatting."""
    return StructType([StructField(name, StringType()) for name in columns])


def write_csv(df: DataFrame, folder: str, **options: str) -> None:
    """Write ``df`` to a new directory as one CSV file per task, each with a header."""
    df.write.options(**_CSV_OPTIONS, **options, lineSep="\n").csv(folder)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    **options: bool | str,
) -> DataFrame:
    """Read CSV files with an explicit schema. The read fails if a header does not match it."""
    options = {**_CSV_OPTIONS, "multiLine": True, "enforceSchema": False, **options}
    return spark.read.options(**options).schema(schema).csv(paths)


def _read_first_header(spark: SparkSession, path: str) -> list[str]:
    header_row = spark.read.text(path).filter("trim(value) != ''").first()
    return next(csv.reader(header_row)) if header_row else []


def _add_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` across all files in name order, without sorting the records."""
    split_key = ["_file", "_split_start"]
    df = materialize(
        scan_df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split_start"),
            F.monotonically_increasing_id().alias("_tick"),
        )
    )
    # The unpartitioned window sees only one row per input split, regardless of record count.
    splits_df = df.groupBy(*split_key).agg(
        F.count("*").alias("rows"), F.max("_tick").alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy(*split_key)) - F.col("last")
    offsets_df = materialize(splits_df.select(*split_key, offset.alias("_shift")))
    return df.join(offsets_df, split_key).withColumn(
        "line_no", F.col("_tick") + F.col("_shift")
    )


def read_raw_csv(
    spark: SparkSession, path: str, columns: Sequence[str], *, multiline: bool = True
) -> DataFrame:
    """Read a source CSV file, or a directory of files with the same header, as strings.

    The result has ``line_no``, ``HAS_EXTRA_FIELDS`` and any of ``columns`` found in the header.
    Line numbers come from the input's ``line_no`` column if present, otherwise from record order.

    Args:
        multiline: Whether fields may contain line breaks. This makes files unsplittable, so
            disable it for sources that send a few very large files with no multiline fields.
    """
    header = _read_first_header(spark, path) or list(columns)
    # Spark can validate each file's header against the first only if no name is empty or repeated.
    is_valid_header = all(header) and len({name.lower() for name in header}) == len(
        header
    )
    names = [
        (
            name
            if is_valid_header
            or (name in ("line_no", *columns) and header.index(name) == i)
            else f"_{i}"
        )
        for i, name in enumerate(header)
    ]
    options = {
        "enforceSchema": not is_valid_header,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    schema = build_string_schema([*names, _CORRUPT_RECORD_COLUMN])
    df = read_csv(spark, path, schema, multiLine=multiline, **options)
    if "line_no" not in names:
        df = _add_line_numbers(df)
    has_extra_fields = count_fields(F.col(_CORRUPT_RECORD_COLUMN)) > len(header)
    present_columns = [name for name in columns if name in names]
    line_no_error = F.raise_error(f"A record of {path} has no readable line_no.")
    line_no = F.coalesce(F.col("line_no").try_cast("bigint"), line_no_error)
    return df.select(
        line_no.alias("line_no"),
        has_extra_fields.alias(HAS_EXTRA_FIELDS),
        *present_columns,
    )
