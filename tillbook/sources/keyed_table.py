"""An auxiliary table in the store that supports upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.dedup import keep_last_per_key
from tillbook.sources.store import Step, Store


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts append changed rows and reads keep the latest row per key.

    Upsert cost therefore scales with the size of the change, not of the table. Once
    ``max_folders`` upserts have accumulated, the next one compacts them.
    """

    store: Store
    name: str
    key: Sequence[str]
    max_folders: int = 32

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.store.read(self.name)).drop("_version")

    def upsert(self, updates_df: DataFrame, step: Step) -> None:
        """Upsert ``updates_df`` (one row per key), unless ``step`` is already committed."""
        versioned_df = updates_df.withColumn(
            "_version", F.lit(self.store.version).cast("bigint")
        )
        if (
            self.name in self.store
            and len(self.store.folders(self.name)) >= self.max_folders
        ):
            compacted_df = self._newest(
                self.store.read(self.name).unionByName(versioned_df)
            )
            self.store.commit(replace={self.name: compacted_df}, step=step)
        else:
            self.store.commit(append={self.name: versioned_df}, step=step)

    def _newest(self, df: DataFrame) -> DataFrame:
        return keep_last_per_key(df, self.key, ["_version"])
