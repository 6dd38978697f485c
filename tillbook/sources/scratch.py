"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet tables, so they outlive any executor.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import background
from tillbook.sources import files

# Parquet options that trade a little CPU for much smaller files, especially for sequential ids.
PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scratch_root: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_output_root: ContextVar[str | None] = ContextVar("output_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a scratch directory."""
    return f"{_scratch_root.get() or shared_root(spark)}/{files.generate_unique_name(prefix)}"


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Like :func:`new_scratch_path`, but for job output; see :func:`output_scope`."""
    root = _output_root.get()
    return (
        f"{root}/{files.generate_unique_name(prefix)}"
        if root
        else new_scratch_path(spark, prefix)
    )


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, truncating lineage.

    Unlike a checkpoint, the table supports column pruning and has size statistics, which Spark
    uses to decide whether to broadcast. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    with background(dfs[0].sparkSession) as submit:
        futures = [submit(materialize, df) for df in dfs]
    return [future.result() for future in futures]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch files under a new directory, and delete it on exit.

    DataFrames built inside the block must not be used after it.
    """
    scratch_path = new_scratch_path(spark, "scratch")
    token = _scratch_root.set(scratch_path)
    try:
        yield
    finally:
        _scratch_root.reset(token)
        fs, hadoop_path = files.get_fs_and_path(spark, scratch_path)
        fs.delete(hadoop_path, True)


@contextmanager
def output_scope(folder: str | None) -> Iterator[None]:
    """Write the stores, feeds and reports produced inside the block under ``folder``.

    If ``folder`` is None, they are treated as scratch files.
    """
    token = _output_root.set(folder)
    try:
        yield
    finally:
        _output_root.reset(token)
