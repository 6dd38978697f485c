"""Change detection between two snapshots of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``id`` and ``change`` type (inserted, updated or deleted) of each changed row.

    For updated rows, ``changed_columns`` is a comma-separated list of the columns that differ.
    """
    columns = before.drop("id").columns
    old = before.select("id", F.struct(*columns).alias("old"))
    new = after.select("id", F.struct(*columns).alias("new"))
    change_type = F.when(F.isnull("old"), "inserted").when(F.isnull("new"), "deleted")
    changed_cols = (
        F.when(~F.equal_null(f"old.{name}", f"new.{name}"), name) for name in columns
    )
    return (
        old.join(new, "id", "full")
        .filter(~F.equal_null("old", "new"))
        .select(
            "id",
            change_type.otherwise("updated").alias("change"),
            F.when(change_type.isNull(), F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
        )
    )
