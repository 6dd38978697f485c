"""DataFrame and column helpers shared by the text operators."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.scratch import new_scratch_path, materialize, scratch_scope

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


def materialise(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` as a table in the shared scratch directory and clean up its shuffle files.

    The shuffle files are never read again, and Spark would otherwise keep them until garbage
    collection. ``options`` are passed to the Parquet writer.
    """
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
        return materialize(df, **options)


def materialise_step(
    step: Callable[..., DataFrame], df: DataFrame, *args: object
) -> DataFrame:
    """Materialise ``step(df, *args)`` and clean up its shuffle files and intermediate tables."""
    spark = df.sparkSession
    output_path = new_scratch_path(spark, "table")
    with configured(spark, _SHUFFLE_CLEANUP_CONFIG), scratch_scope(spark):
        result = step(df, *args)
        result.write.parquet(output_path)
    return spark.read.schema(result.schema).parquet(output_path)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def wrap_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``extra_columns``."""
    return df.select(*alias_columns(row=F.struct("*"), **extra_columns))


def unwrap_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo :func:`wrap_row` and append ``result_cols``, replacing input columns of the same name."""
    passthrough_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside an array function for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def text_or_empty(text_col: str) -> Column:
    """Return the column ``text_col`` with nulls replaced by empty strings."""
    return F.coalesce(F.col(text_col), F.lit(""))


def tokenise(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, since ``/`` loses precision for large numbers."""
    return F.call_function("div", dividend, F.lit(divisor))
