"""Replay existing data through a streaming job for backfills and testing."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.session import shuffle_partitions
from tillbook.sources import files
from tillbook.sources.scratch import new_scratch_path

DEFAULT_NUM_BATCHES = 3

_ROWS_PER_DELIVERY = 1_500_000
_ROWS_PER_STATE_TASK = 500_000

type Job = Callable[..., DataStreamWriter]


def _count_boundaries_below(position: Column, bounds: list[float]) -> Column:
    """Count the boundaries below ``position``, summing by halves to keep the expression shallow."""
    if len(bounds) < 2:
        return (position > bounds[0]).cast("int") if bounds else F.lit(0)
    mid = len(bounds) // 2
    return _count_boundaries_below(position, bounds[:mid]) + _count_boundaries_below(
        position, bounds[mid:]
    )


def estimate_batch_count(*dfs: DataFrame) -> int:
    """Estimate the number of batches needed by a job that holds each batch in state."""
    return max(
        DEFAULT_NUM_BATCHES, *(ceil(df.count() / _ROWS_PER_DELIVERY) for df in dfs)
    )


class ReplaySource:
    """A streaming file source that replays a DataFrame in batches of roughly equal size.

    Rows are range-partitioned into batches by their numeric ``position``. Each batch is a folder of
    Parquet files that is moved into place atomically, so the stream never reads a partial batch.
    """

    def __init__(
        self, df: DataFrame, position: Column, num_batches: int = DEFAULT_NUM_BATCHES
    ):
        self.spark = df.sparkSession
        self.deliveries = num_batches
        self._schema = df.schema
        base_path = new_scratch_path(self.spark, "inbox")
        self._waiting = f"{base_path}/waiting"
        self._arrived = f"{base_path}/arrived"
        probabilities = [i / num_batches for i in range(1, num_batches)]
        position_df = df.select(position.alias("position"))
        bounds = position_df.approxQuantile(
            "position", probabilities, min(0.01, 0.1 / num_batches)
        )
        batch_index = _count_boundaries_below(position, bounds)
        self.rows_per_delivery = df.count() // num_batches
        df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            self._waiting
        )

    def deliver(self, batch_index: int) -> None:
        """Move a staged batch into the watched folder, or write an empty one if it has no rows."""
        staged = f"{self._waiting}/delivery={batch_index}"
        target = f"{self._arrived}/{batch_index}"
        if files.exists(self.spark, staged):
            files.make_folder(self.spark, self._arrived)
            files.atomic_rename(self.spark, staged, target)
        else:
            self.spark.createDataFrame([], self._schema).limit(0).write.parquet(target)

    def stream(self, session: SparkSession) -> DataFrame:
        """Read the watched folder as a streaming DataFrame with the input schema."""
        reader = session.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._arrived)


def _clone_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def replay(
    job: Job, *sources: ReplaySource, state_partitions: int | None = None
) -> None:
    """Run all batches through the job, restarting it from its checkpoint for each one.

    Uses the session's state store provider. Spark does not coalesce small state partitions, and
    each writes files in every batch, so ``state_partitions`` defaults to at most the number of
    cores, unless the batches are too large for so few tasks.
    """
    spark = sources[0].spark
    num_batches = max(source.deliveries for source in sources)
    session = _clone_session(spark)
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    min_tasks = (
        sum(source.rows_per_delivery for source in sources) // _ROWS_PER_STATE_TASK
    )
    session.conf.set(
        "spark.sql.shuffle.partitions", state_partitions or max(parallelism, min_tasks)
    )
    for i in range(num_batches):
        for source in sources:
            source.deliver(i)
        # Watermark-triggered output can wait for the next run; only the last needs a no-data batch.
        session.conf.set(
            "spark.sql.streaming.noDataMicroBatches.enabled", i == num_batches - 1
        )
        writer = job(*(source.stream(session) for source in sources))
        writer.trigger(availableNow=True).start().awaitTermination()
