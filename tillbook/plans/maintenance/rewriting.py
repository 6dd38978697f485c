"""Copy-on-write updates and deletes that rewrite only the affected folders of a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import union_all
from tillbook.schema import Table
from tillbook.sources.store import Store, Written


def rewrite_affected_folders(
    store: Store,
    table: Table,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> Written:
    """Apply ``transform`` to folders containing any of ``keys`` and return the table to commit."""
    schema, folders = store.written(table)
    folder_dfs = [
        store.read(Written(schema, [f])).withColumn("folder", F.lit(f)) for f in folders
    ]
    if not folder_dfs:
        return Written(schema, [])
    matches = (
        union_all(folder_dfs)
        .join(keys, keys.columns, "left_semi")
        .select("folder")
        .distinct()
    )
    affected = [row.folder for row in matches.collect()]
    unaffected = [folder for folder in folders if folder not in affected]
    if not affected:
        return Written(schema, unaffected)
    transformed = transform(store.read(Written(schema, affected))).select(
        *table.columns
    )
    return Written(schema, unaffected + store.write(table, transformed).folders)


def rewrite_without_keys(store: Store, table: Table, keys: DataFrame) -> Written:
    """Remove the rows matching ``keys`` and return the table to commit."""
    return rewrite_affected_folders(
        store, table, keys, lambda df: df.join(keys, keys.columns, "anti")
    )
