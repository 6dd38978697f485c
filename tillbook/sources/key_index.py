"""An index table in the store for looking up a batch's keys without a full scan."""

from dataclasses import dataclass
from hashlib import blake2b

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillbook.sources.store import BUCKET_COLUMN, Changes, Store

_NUM_BUCKETS = 1 << 14
_LOCALITY_BITS = 10


@dataclass(frozen=True)
class KeyIndex:
    """A narrow table sorted by the bucket of its ``key`` and stored in small Parquet row groups.

    A lookup filters on the batch's buckets (at most 16,384), so predicate pushdown skips the other
    row groups. Consecutive ids share a bucket, so a batch of recent orders touches only a few.
    """

    store: Store
    name: str
    key: str

    def entries(self, df: DataFrame) -> Changes:
        """Add the bucket column to ``df`` and return it as changes to commit to the index."""
        return {self.name: df.withColumn(BUCKET_COLUMN, self._bucket(df))}

    def mirror(self, df: DataFrame) -> None:
        """Rebuild the index from a store-backed DataFrame, unless its input files are unchanged."""
        input_files = "\n".join(sorted(df.inputFiles())).encode()
        fingerprint = int.from_bytes(blake2b(input_files, digest_size=8).digest())
        if self.store.mark(self.name) != fingerprint:
            self.store.commit(replace=self.entries(df), marks={self.name: fingerprint})

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return all index rows in the batch's buckets, a superset of the exact key matches."""
        buckets = [
            str(row[0])
            for row in batch_df.select(self._bucket(batch_df)).distinct().collect()
        ]
        predicate = f"{BUCKET_COLUMN} IN ({', '.join(buckets)})" if buckets else "false"
        return self.store.read(self.name).filter(predicate).drop(BUCKET_COLUMN)

    def _bucket(self, df: DataFrame) -> Column:
        is_integral = isinstance(df.schema[self.key].dataType, IntegralType)
        bucket_key = (
            F.shiftright(self.key, _LOCALITY_BITS)
            if is_integral
            else F.xxhash64(self.key)
        )
        return F.pmod(F.zeroifnull(bucket_key), F.lit(_NUM_BUCKETS)).cast("int")
