"""Source mixing to target weights, with a cap on the number of epochs per source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import (
    alias_columns,
    materialise,
    text_or_empty,
    unwrap_row,
    integer_divide,
    tokenise,
    wrap_row,
)
from tillbook.llm.prefix_sums import sum_before, with_prefix_sums
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import number_rows

# Number of buckets per source. A seeded hash of the key determines a document's bucket (``lot``).
_SAMPLING_BUCKETS = 256


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.size(tokenise(text_or_empty(text))).cast("bigint")


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], *, source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order, nulls last."""
    sources = docs.select(F.col(source).alias("source")).distinct()
    ranked = number_rows(sources, [F.asc_nulls_last("source")], "rank")
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit([float(w) for w in cycle]), cycle_index).alias("weight")
    )


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` computed from ``source_size`` and ``weight`` by capped water-filling.

    The budget is allocated by weight. Sources that would exceed ``max_epochs`` times their size are
    capped and the excess is redistributed among the others, until no further source reaches its cap.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level, previous_capped_count = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        capped_count, capped_total, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= previous_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = (budget - (capped_total or 0)) / uncapped_weight
        previous_capped_count = capped_count


def _plan_epochs(
    buckets: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's number of full ``epochs`` and the cutoff for its final, partial epoch.

    ``last_lot`` is the boundary bucket where that epoch ends, and ``room`` is the quota left for it.
    """
    sizes = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = lookup(sizes, source_weights, ["source"])
    sources = materialise(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    total_size = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = fill_targets(sources, share * total_size, max_epochs)

    quota = F.round("target").cast("bigint")
    bucket_offset = sum_before("size", Window.partitionBy("source").orderBy("lot"))
    return (
        lookup(buckets.filter("size > 0"), targets, ["source"], "inner")
        .withColumn("room", quota % F.col("source_size") - bucket_offset)
        .filter("room >= 0 AND room < size")
        .select(
            *("source", "source_size", "target", "room"),
            *alias_columns(
                epochs=integer_divide(quota, F.col("source_size")),
                last_lot=F.col("lot"),
            ),
        )
    )


def _fill_boundary_buckets(rows: DataFrame) -> DataFrame:
    """Flag boundary bucket rows as ``extra`` if their midpoint falls within the remaining quota."""
    with_offsets = with_prefix_sums(
        rows, ["source", "draw", "size"], offset=F.col("size")
    )
    start_offsets = with_offsets.groupBy("source").agg(F.min("offset").alias("start"))
    within_quota = F.expr("2 * (offset - start) + size < 2 * room")
    return lookup(with_offsets, start_offsets, ["source"]).select(
        *rows.columns, within_quota.alias("extra")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    size: Column | None = None,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, and ``repeats``, the row's count in the mix.

    The mix is ``share`` times the corpus size, unless limited by the epoch caps. ``weights`` has
    the columns ``source`` and ``weight``, and ``size`` defaults to :func:`word_count`. Each source is
    repeated for as many full epochs as its target allows, then sampled in a seeded order until it is
    within half a document of the target. Only each source's boundary bucket, where the sample ends,
    is sorted; all other rows are decided by their bucket alone.

    Null is treated as a separate source. Sources with zero size or no positive weight are excluded.
    A null or negative size counts as 0. Duplicate rows count separately, and rows with the same or
    a null ``key`` are adjacent in the sampling order. Other columns pass through unless they share a
    name with an output column. Empty input produces empty output.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("The share and the epochs cannot be negative.")
    sampling_hash = F.xxhash64(F.lit(seed), key)
    rows = wrap_row(
        docs,
        source=F.col(source),
        size=F.greatest(word_count() if size is None else size, F.lit(0)).cast(
            "bigint"
        ),
        draw=sampling_hash,
        lot=F.pmod(sampling_hash, F.lit(_SAMPLING_BUCKETS)),
    )
    buckets = materialise(
        rows.groupBy("source", "lot").agg(F.sum("size").alias("size"))
    )
    planned = lookup(
        rows, materialise(_plan_epochs(buckets, weights, share, max_epochs)), ["source"]
    )

    in_boundary_bucket = F.col("lot").eqNullSafe(F.col("last_lot"))
    non_boundary_rows = planned.filter(~in_boundary_bucket).withColumn(
        "extra", F.col("lot") < F.col("last_lot")
    )
    flagged = non_boundary_rows.unionByName(
        _fill_boundary_buckets(planned.filter(in_boundary_bucket))
    )
    output_columns = {
        "source_size": F.zeroifnull("source_size"),
        "target": F.zeroifnull("target"),
        "repeats": F.zeroifnull(F.col("epochs") + F.col("extra").cast("int")).cast(
            "int"
        ),
    }
    return unwrap_row(flagged.withColumns(output_columns), *output_columns)


def repeat_rows(planned: DataFrame) -> DataFrame:
    """Explode each :func:`plan_mix` row into ``repeats`` copies, each with a one-based ``epoch``."""
    sampled = wrap_row(planned.filter("repeats > 0"), repeats=F.col("repeats"))
    return unwrap_row(
        sampled.withColumn("epoch", F.explode(F.sequence(F.lit(1), "repeats"))), "epoch"
    )
