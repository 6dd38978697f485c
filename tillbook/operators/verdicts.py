"""Assign each feed row an outcome from an ordered list of named cases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
MATCHED = "matched"
REJECTED = "rejected"


def first_matching_case(**conditions: Column) -> Column:
    """Return the name of the first condition that is true for a row, or null if none is."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def decide(df: DataFrame, *cases: Column | str) -> DataFrame:
    """Add ``outcome`` and ``reason`` columns based on the first non-null value in ``cases``.

    Rows with no case are marked as inserted. Any case other than ``matched`` rejects the row and
    becomes its rejection reason.
    """
    case = F.col("_case")
    outcome = (
        F.when(case.isNull(), INSERTED)
        .when(case == MATCHED, MATCHED)
        .otherwise(REJECTED)
    )
    return (
        df.withColumn("_case", F.coalesce(*cases))
        .withColumns({"outcome": outcome, "reason": F.when(case != MATCHED, case)})
        .drop("_case")
    )


def has_outcome(outcome: str) -> Column:
    """Return a predicate that matches rows with the given outcome."""
    return F.col("outcome") == outcome
