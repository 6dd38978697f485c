"""Quarantine invalid rows from tables written without constraint enforcement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.constraints import (
    to_violation_rows,
    broken_rows,
    check_tables,
    enforce_constraints,
)
from tillbook.operators.joins import lookup, union_all
from tillbook.schema import TABLES, ForeignKey, Table
from tillbook.sources.scratch import materialize, new_output_path
from tillbook.sources.store import Store

_VIOLATION_COLUMNS = ("rule", "column_name", "bad_value")


def _read_branch_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    schema = ", ".join(
        ["row_no bigint", *(f"{field.name} {field.dtype}" for field in table.fields)]
    )
    return spark.read.schema(schema).parquet(f"{folder}/branch_{table.name}.parquet")


def quarantine_broken_rows(
    spark: SparkSession, shop_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split a branch's tables into valid and quarantined rows and return every violation.

    The input is one ``branch_<table>.parquet`` per table, with a unique ``row_no`` in write order.
    When rows share a unique key, all but the first are duplicates. A row whose parent id occurs
    only in quarantined rows is also quarantined, under the rule ``parent_quarantined``.

    ``output_dir`` is created as a shop folder containing the valid rows. Alongside each table,
    ``quarantined_<table>.parquet`` holds the full invalid rows, each with all its ``reasons``.

    Raises:
        ConstraintError: If the written tables still violate a constraint.
    """
    folder = output_dir or new_output_path(spark, "repaired")
    source_dfs = {table: _read_branch_table(spark, shop_dir, table) for table in TABLES}
    valid_store = Store(spark, folder)
    quarantined = {}

    def find_parent_violations(df: DataFrame, fk: ForeignKey) -> DataFrame:
        quarantined_ids = quarantined[fk.parent].select("id").dropna().distinct()
        missing_ids = quarantined_ids.join(
            valid_store.read(fk.parent), "id", "left_anti"
        ).toDF(fk.column)
        return to_violation_rows(
            lookup(df, missing_ids, [fk.column], "semi"),
            "parent_quarantined",
            fk.column,
        )

    for table, df in source_dfs.items():
        parent_violations = (
            find_parent_violations(df, fk) for fk in table.foreign_keys
        )
        violations_by_row = union_all(
            [broken_rows(source_dfs, table), *parent_violations]
        ).groupBy("row_no")
        reasons_agg = F.sort_array(F.collect_list(F.struct(*_VIOLATION_COLUMNS))).alias(
            "reasons"
        )
        reasons = materialize(violations_by_row.agg(reasons_agg))
        valid_df, invalid_df = (
            df.join(reasons, "row_no", how) for how in ("left_anti", "inner")
        )
        valid_df.select(*table.columns).write.parquet(
            f"{folder}/stored_{table.name}.parquet"
        )
        invalid_df.write.parquet(path := f"{folder}/quarantined_{table.name}.parquet")
        quarantined[table] = spark.read.schema(invalid_df.schema).parquet(path)

    enforce_constraints(
        check_tables({table: valid_store.read(table) for table in TABLES})
    )
    return union_all(
        df.select(F.lit(table.name).alias("table_name"), "row_no", F.inline("reasons"))
        for table, df in quarantined.items()
    )
