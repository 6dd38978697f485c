"""Source-to-stored id mapping: natural key lookup, surrogate keys and foreign key resolution."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.operators.ordered import running_count
from tillbook.operators.verdicts import INSERTED, MATCHED, REJECTED, has_outcome
from tillbook.schema import Table

# Returns the id map of a parent feed, with the columns ``raw_id`` and ``stored_id``.
type IdMaps = Callable[[Table], DataFrame]


def lookup_stored_ids(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    pick: Callable[[str], Column] = F.max,
) -> DataFrame:
    """Return the stored ``id`` of each natural key in the batch; ``pick`` resolves multiple matches.

    Filtering the table to the batch's keys first avoids shuffling it when the batch is small.
    """
    matched = stored.join(batch.select(*key).distinct(), list(key), "left_semi")
    return matched.groupBy(*key).agg(pick("id").alias("id"))


def assign_ids(df: DataFrame, max_id: int) -> DataFrame:
    """Assign inserted rows consecutive ``id`` values after ``max_id``, in feed order.

    Matched rows keep their existing ``id``, and all other rows get null.
    """
    is_new = has_outcome(INSERTED)
    new_id = F.when(is_new, F.col("_number") + max_id)
    if "id" in df.columns:
        new_id = new_id.when(has_outcome(MATCHED), F.col("id"))
    numbered = running_count(df, "line_no", "_number", is_new)
    return numbered.withColumn("id", new_id).drop("_number")


def id_map(df: DataFrame) -> DataFrame:
    """Map each source id (``raw_id``) to the ``stored_id`` that foreign keys resolve to.

    If the source reuses an id, inserted rows take precedence over matched rows, then later rows over
    earlier ones. The selected row's ``line_no`` and ``outcome`` and the ``candidate_count`` are
    included for traceability.
    """
    line_no = F.col("line_no")
    inserted_line_no = F.when(has_outcome(INSERTED), line_no)
    candidates = df.filter(~has_outcome(REJECTED) & F.col("raw_id").isNotNull())
    return candidates.groupBy("raw_id").agg(
        F.coalesce(F.max_by("id", inserted_line_no), F.max_by("id", line_no)).alias(
            "stored_id"
        ),
        F.coalesce(F.max(inserted_line_no), F.max(line_no)).alias("line_no"),
        F.when(F.max(inserted_line_no).isNull(), MATCHED)
        .otherwise(INSERTED)
        .alias("outcome"),
        F.count("*").alias("candidate_count"),
    )


def resolve_references(df: DataFrame, table: Table, get_id_map: IdMaps) -> DataFrame:
    """Set each foreign key to the stored id for its ``sent_<column>``, or null for orphans."""
    for key in table.foreign_keys:
        source_col = f"sent_{key.column}"
        parent_ids = (
            get_id_map(key.parent)
            .select("raw_id", "stored_id")
            .toDF(source_col, key.column)
        )
        df = lookup(df.drop(key.column), parent_ids, [source_col])
    return df
