"""Test that each bucket receives all its records, whether in one shuffle or several."""

import pyarrow as pa
import pytest

from tillbook.llm.parcels import BucketShuffle, map_buckets


@pytest.mark.parametrize(("fan_out", "waves"), [(100, 2), (4, 1)])
def test_every_bucket_is_consumed_once_with_all_its_records(spark, fan_out, waves):
    schema = pa.schema(dict(bucket=pa.int32(), value=pa.int64()))

    def produce(batches, bucket_filter):
        for batch in batches:
            buckets = batch["id"].to_numpy() % 37
            yield pa.record_batch([buckets, batch["id"]], schema).filter(
                bucket_filter(buckets)
            )

    def consume(records):
        yield pa.record_batch(dict(values=[sorted(records["value"].to_pylist())]))

    shuffle = BucketShuffle(
        schema, produce, lambda records: records, 37, fan_out, waves
    )
    rows = map_buckets(
        spark.range(5000), shuffle, consume, "values array<bigint>"
    ).collect()
    assert sorted(row[0] for row in rows) == [
        list(range(b, 5000, 37)) for b in range(37)
    ]


@pytest.mark.parametrize("fan_out", [100, 3])
def test_second_shuffle_repartitions_records_from_all_buckets(spark, fan_out):
    schema = pa.schema(dict(bucket=pa.int32(), id=pa.int64()))

    def make_modulo_shuffle(num_buckets, **options):
        def produce(batches, bucket_filter):
            for batch in batches:
                buckets = batch["id"].to_numpy() % num_buckets
                yield pa.record_batch([buckets, batch["id"]], schema).filter(
                    bucket_filter(buckets)
                )

        return BucketShuffle(
            schema, produce, lambda records: records, num_buckets, **options
        )

    def consume(records):
        yield pa.record_batch(dict(ids=[sorted(records["id"].to_pylist())]))

    second_shuffle = make_modulo_shuffle(11, fan_out=fan_out)
    result_df = map_buckets(
        spark.range(5000),
        make_modulo_shuffle(37),
        consume,
        "ids array<bigint>",
        second_shuffle,
    )
    assert sorted(row.ids for row in result_df.collect()) == [
        list(range(b, 5000, 11)) for b in range(11)
    ]
