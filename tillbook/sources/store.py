"""Versioned Parquet storage for the shop's tables, with atomic commits.

Spark writes every change to a new folder. The change becomes visible once a numbered manifest under
``_versions`` lists that folder, so a job that fails midway leaves the tables unchanged. Files are
never rewritten or removed, so a DataFrame that was read earlier stays valid.

A folder without manifests is a plain export with one ``stored_<table>.parquet`` per table.
"""

import json
from bisect import bisect_left
from collections.abc import Mapping
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schema import TABLES, Table
from tillbook.session import run_concurrently
from tillbook.sources import files
from tillbook.sources.scratch import PARQUET_WRITE_OPTIONS, new_output_path

# Data with this column is sorted by it on write, so filters on it can skip most row groups.
BUCKET_COLUMN = "_bucket"

_BUCKETED_ROW_GROUP_BYTES = 2**20
_LARGE_FOLDER_BYTES = 256 * 2**20

type Changes = Mapping[Table | str, DataFrame | Written]


class Written(NamedTuple):
    """The schema and folders of data written to the store. It is part of a table once committed."""

    schema: str
    folders: list[str]

    def part(self, value: str) -> "Written":
        """Return the partition whose partition column equals ``value``."""
        return Written(
            self.schema, [f for f in self.folders if f.endswith(f"/part={value}")]
        )


class Step(NamedTuple):
    """An idempotency key for a writer's unit of work, such as a load stage or a micro-batch."""

    writer: str
    number: int = 0


class Store:
    """A versioned store for the five shop tables and any named auxiliary tables.

    Supports one writer at a time: a commit fails if another writer has committed since the store
    was opened.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = self._latest_version()
        self._url = files.qualify_path(spark, root)
        self._progress: dict[str, int] = {}
        self._tables = {
            t.name: Written(t.schema, [f"stored_{t.name}.parquet"]) for t in TABLES
        }
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._version_path(self.version))
            )
            self._progress = manifest["progress"]
            self._tables = {
                name: Written(**entry) for name, entry in manifest["tables"].items()
            }

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str | None = None,
        initial_folders: Mapping[Table, list[str]] | None = None,
    ) -> Self:
        """Create a store, by default in a new shared folder.

        Tables start empty unless ``initial_folders`` maps them to URLs of existing Parquet folders.
        """
        store = cls(spark, root or new_output_path(spark, "store"))
        if store.version or files.list_names(spark, store.root):
            raise FileExistsError(f"{store.root} is not empty.")
        folders = initial_folders or {}
        store._publish(
            {t.name: Written(t.schema, folders.get(t, [])) for t in TABLES}, {}
        )
        return store

    def fork(self, *tables: Table, root: str | None = None) -> Self:
        """Create a shallow clone of ``tables`` (all five by default) without copying data files."""
        shared_folders = {table: self.folders(table) for table in tables or TABLES}
        return self.create(self.spark, root, shared_folders)

    def __contains__(self, table: Table | str) -> bool:
        return _get_table_name(table) in self._tables

    def written(self, table: Table | str | Written) -> Written:
        """Return the table's current manifest entry, which can be reused in a later commit."""
        return (
            table
            if isinstance(table, Written)
            else self._tables[_get_table_name(table)]
        )

    def folders(self, table: Table | str | Written) -> list[str]:
        """Return the URLs of the table's current Parquet folders."""
        paths = self.written(table).folders
        return [
            folder if ":/" in folder else f"{self._url}/{folder}" for folder in paths
        ]

    def read(self, table: Table | str | Written) -> DataFrame:
        """Read the table's current rows with its declared schema."""
        schema = self.written(table).schema
        if folders := self.folders(table):
            return self.spark.read.schema(schema).parquet(*folders)
        return self.spark.createDataFrame([], schema).limit(0)

    def highest_id(self, table: Table, at_least: int | None = None) -> int:
        """Return the maximum id, after which new ids are assigned, or 0 for an empty table.

        Pass a previous result as ``at_least`` to scan only the row groups with higher ids.
        """
        df = self.read(table)
        newer_df = df if at_least is None else df.filter(F.col("id") > at_least)
        return newer_df.agg(F.coalesce(F.max("id"), F.lit(at_least or 0))).first()[0]

    def mark(self, name: str, default: int | None = None) -> int | None:
        """Return the last committed value of the progress marker ``name``."""
        return self._progress.get(name, default)

    def is_done(self, step: Step) -> bool:
        """Return whether the writer has committed this step or a later one."""
        return self.mark(step.writer, -1) >= step.number

    def write(
        self, table: Table | str, df: DataFrame, partition_by: str | None = None
    ) -> Written:
        """Stage rows for a later commit, optionally partitioned by a column."""
        if isinstance(table, Table):
            casts = {
                f.name: f"CAST({f.name} AS {f.stored_type}) AS {f.name}"
                for f in table.fields
            }
            df = df.selectExpr(*(casts.get(name, name) for name in df.columns))
        schema = df.schema.toNullable().toDDL()
        folder = f"{_get_table_name(table)}/{files.generate_unique_name('rows')}"
        path = f"{self.root}/{folder}"
        if BUCKET_COLUMN in df.columns:
            repartitioned_df = df.repartitionByRange(
                BUCKET_COLUMN, F.xxhash64(*df.columns)
            )
            sorted_df = repartitioned_df.sortWithinPartitions(BUCKET_COLUMN)
            sorted_df.write.option(
                "parquet.block.size", _BUCKETED_ROW_GROUP_BYTES
            ).parquet(path)
            return Written(schema, [folder])
        if not partition_by:
            df.write.options(**PARQUET_WRITE_OPTIONS).parquet(path)
            return Written(schema, [folder])
        output_df = df.withColumn("part", F.col(partition_by))
        output_df.write.options(**PARQUET_WRITE_OPTIONS).partitionBy("part").parquet(
            path
        )
        return Written(
            schema, [f"{folder}/{part}" for part in files.list_names(self.spark, path)]
        )

    def commit(
        self,
        *,
        append: Changes | None = None,
        replace: Changes | None = None,
        step: Step | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically append to some tables and overwrite others.

        An already committed ``step`` is skipped, which makes retries idempotent. ``marks`` are
        progress markers, such as high-water marks, to persist in the same commit.
        """
        if step and self.is_done(step):
            return
        append = append or {}
        changes = {**append, **(replace or {})}

        def stage_change(table: Table | str) -> Written:
            change = changes[table]
            if isinstance(change, Written):
                return change
            columns = table.columns if isinstance(table, Table) else ["*"]
            return self.write(table, change.select(*columns))

        tables = dict(self._tables)
        for table, staged in run_concurrently(
            self.spark, changes, stage_change
        ).items():
            existing = (
                self.written(table).folders if table in append and table in self else []
            )
            schema = table.schema if isinstance(table, Table) else staged.schema
            tables[_get_table_name(table)] = Written(schema, existing + staged.folders)
        step_progress = {step.writer: step.number} if step else {}
        self._publish(tables, {**self._progress, **(marks or {}), **step_progress})

    def compact(self, table: Table | str) -> None:
        """Compact the small folders created by appends, leaving large folders untouched."""
        schema, paths = self.written(table)
        sizes = {
            f: files.get_size_bytes(self.spark, url)
            for f, url in zip(paths, self.folders(table))
        }
        large = [folder for folder in paths if sizes[folder] >= _LARGE_FOLDER_BYTES]
        small = [folder for folder in paths if sizes[folder] < _LARGE_FOLDER_BYTES]
        if len(small) > 1:
            compacted = self.write(
                table, self.read(Written(schema, small)).hint("rebalance")
            )
            self.commit(replace={table: Written(schema, large + compacted.folders)})

    def _version_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:012d}.json"

    def _latest_version(self) -> int:
        """Binary search the versions, which are contiguous from 1, to avoid listing them all."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._version_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 16
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _publish(self, tables: dict[str, Written], progress: dict[str, int]) -> None:
        version = self.version + 1
        entries = {name: entry._asdict() for name, entry in tables.items()}
        manifest = json.dumps(
            {"version": version, "progress": progress, "tables": entries}, indent=1
        )
        files.write_text_atomically(self.spark, self._version_path(version), manifest)
        self.version, self._progress, self._tables = version, progress, tables


def _get_table_name(table: Table | str) -> str:
    return table if isinstance(table, str) else table.name
