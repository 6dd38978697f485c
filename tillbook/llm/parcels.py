"""Shuffle large numbers of tiny records, such as one per word, packed into compressed batches.

Shuffled as individual rows, these records would be mostly overhead and would compress poorly.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import is_run_start
from tillbook.llm.frames import materialise
from tillbook.operators.joins import union_all

# Sentinel bucket for records that do not need to be co-located with any other record.
ANY_BUCKET = -1

_PACKED_BATCH_SCHEMA = "route bigint, content binary"

Batches = Iterator[pa.RecordBatch]
Consumer = Callable[[pa.RecordBatch], Batches]
# Maps bucket ids to a boolean mask of those processed in the current wave.
BucketFilter = Callable[[np.ndarray], np.ndarray]


def bucket_count(docs: DataFrame, bytes_per_bucket: int) -> int:
    """Return the bucket count for a target ``text`` size per bucket, with at least one per core."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        total_bytes // bytes_per_bucket + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class BucketShuffle:
    """A shuffle that co-locates records with the same ``bucket``.

    Attributes:
        layout: The record schema, which must include a ``bucket`` column.
        produce: Generates a partition's records for the buckets in the current wave. It must
            yield the same batches if it is rerun.
        combine: Pre-aggregates a batch before the shuffle to limit skew from hot keys.
        buckets: The number of buckets.
        fan_out: The maximum number of packed batches per input batch, which keeps them large.
            If there are more buckets than this, records are routed in several shuffle stages.
        waves: The number of sequential passes to split the buckets across, so that only a
            fraction of the records is on disk at a time.
    """

    layout: pa.Schema
    produce: Callable[[Batches, BucketFilter], Batches]
    combine: Callable[[pa.RecordBatch], pa.RecordBatch]
    buckets: int
    fan_out: int = 1024
    waves: int = 1

    @property
    def strides(self) -> list[int]:
        """The number of buckets per packed batch at each shuffle stage; the last is 1."""
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _pack(self, records: pa.RecordBatch, stride: int, salt: int) -> pa.RecordBatch:
        """Pack one batch per ``stride`` buckets, routed to the one of them chosen by ``salt``."""
        records = self.combine(records)
        bucket = records["bucket"].to_numpy().astype(np.int64)
        salted_bucket = bucket - bucket % stride + salt % stride
        routes = np.where(bucket == ANY_BUCKET, salt % self.buckets, salted_bucket)
        order = pc.sort_indices(routes).to_numpy()
        records, routes = records.take(order), routes[order]
        run_starts = np.flatnonzero(is_run_start(routes))
        compress = zstandard.ZstdCompressor(level=1).compress
        batches = (
            records[start:end] for start, end in pairwise([*run_starts, len(routes)])
        )
        contents = pa.array(
            [compress(batch.serialize()) for batch in batches], pa.binary()
        )
        return pa.record_batch(dict(route=routes[run_starts], content=contents))

    def _unpack(self, packed: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
        decompress = zstandard.ZstdDecompressor().decompress
        contents = (
            decompress(c) for batch in packed for c in batch["content"].to_pylist()
        )
        return pa.concat_batches(
            [pa.ipc.read_record_batch(c, self.layout) for c in contents]
        )

    def send(
        self, df: DataFrame, stride: int, bucket_filter: BucketFilter
    ) -> DataFrame:
        """Generate records for the selected buckets and pack them, ``stride`` buckets per batch."""

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_id, records in enumerate(self.produce(batches, bucket_filter)):
                if len(records):
                    yield self._pack(
                        records,
                        stride,
                        hash((TaskContext.get().partitionId(), batch_id)),
                    )

        return df.mapInArrow(pack_partition, _PACKED_BATCH_SCHEMA)

    def answer(self, bucket_records: pa.RecordBatch) -> Batches:
        """Yield first-stage packed batches generated from one complete bucket of another shuffle."""
        salt = pc.max(bucket_records["bucket"]).as_py()
        for records in self.produce(
            iter([bucket_records]), partial(np.ones_like, dtype=bool)
        ):
            if len(records):
                yield self._pack(records, self.strides[0], salt)

    def forward(self, packed_df: DataFrame, stride: int) -> DataFrame:
        """Group packed batches by route and repack them, ``stride`` buckets per batch."""

        def repack(route: tuple[pa.Scalar], packed: pa.Table) -> pa.Table:
            salt = hash((route[0].as_py(), stride))
            return pa.table(self._pack(self._unpack(packed.to_batches()), stride, salt))

        return packed_df.groupBy("route").applyInArrow(repack, _PACKED_BATCH_SCHEMA)

    def deliver(
        self, packed_df: DataFrame, consumer: Consumer, output_schema: str
    ) -> DataFrame:
        """Group packed batches by bucket and apply ``consumer`` to each bucket's records."""

        def process_bucket(
            packed: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from consumer(self._unpack(packed))

        return packed_df.groupBy("route").applyInArrow(process_bucket, output_schema)


def map_buckets(
    df: DataFrame,
    shuffle: BucketShuffle,
    consumer: Consumer,
    output_schema: str,
    reply: BucketShuffle | None = None,
) -> DataFrame:
    """Apply ``consumer`` to each bucket and return the combined results with ``output_schema``.

    If ``reply`` is given, each bucket of ``shuffle`` is the input to that second shuffle, and
    ``consumer`` receives the buckets of ``reply`` instead, once per wave of ``shuffle``.
    """
    num_waves = shuffle.waves * len(shuffle.strides)

    def run_wave(wave: int) -> DataFrame:
        first_stage_df = shuffle.send(
            df, shuffle.strides[0], lambda buckets: buckets % num_waves == wave
        )
        packed_df = reduce(shuffle.forward, shuffle.strides[1:], first_stage_df)
        if reply:
            reply_df = shuffle.deliver(packed_df, reply.answer, _PACKED_BATCH_SCHEMA)
            packed_df = reduce(reply.forward, reply.strides[1:], reply_df)
        return materialise(
            (reply or shuffle).deliver(packed_df, consumer, output_schema)
        )

    return union_all(map(run_wave, range(num_waves)))
