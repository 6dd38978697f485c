"""Fuzzy joins on short strings, such as titles, by edit distance.

Each string is split into three segments per allowed edit. Edits affect at most a third of them, so
similar strings share a signature built from the unedited segments. When many strings share a
signature, as the models of a product line do, their remainders must also match after deleting a few
characters from each (symmetric delete).
"""

from itertools import combinations, pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup, repartition_for_fanout
from tillbook.sources.scratch import materialize, materialize_all

_SEGMENTS_PER_EDIT = 3


def _build_signatures(texts: DataFrame, num_edited: int, max_delta: int) -> DataFrame:
    """Return each string's ``signature`` and ``rest`` for every choice of ``num_edited`` segments.

    Segment boundaries are those the string would have had before the chosen segments gained or
    lost up to ``max_delta`` characters in total.
    """
    text = F.col("text")
    size = F.col("size")
    num_segments = _SEGMENTS_PER_EDIT * num_edited
    choices = [*map(list, combinations(range(num_segments), num_edited))]
    all_deltas = product(range(-max_delta, max_delta + 1), repeat=num_edited)
    valid_deltas = [
        [*deltas] for deltas in all_deltas if sum(map(abs, deltas)) <= max_delta
    ]
    split_points, offset = [F.lit(0)], F.lit(0)
    for i in range(num_edited):
        start, end = (
            (size * (F.col("choice")[i] + n) / num_segments).cast("int") for n in (0, 1)
        )
        split_points += [start + offset, end + (offset := offset + F.col("gains")[i])]
    bounds = [*pairwise([*split_points, F.length(text)])]
    parts = [F.substr(text, start + 1, end - start) for start, end in bounds]
    return (
        repartition_for_fanout(texts.toDF("text"))
        .withColumn("choice", F.explode(F.lit(choices)))
        .withColumn("gains", F.explode(F.lit(valid_deltas)))
        .withColumn("size", F.length(text) - offset)
        .filter(F.least(size, *(end - start for start, end in bounds)) >= 0)
        .select(
            F.xxhash64(text),
            F.xxhash64(size, "choice", *parts[::2]),
            F.concat(*parts[1::2]),
        )
        .toDF("text_hash", "signature", "rest")
    )


def build_blocking_keys(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Return distinct (``is_left``, ``text_hash``, ``key``) rows for two columns of distinct strings.

    Strings from opposite sides that are within ``max_edits`` edits share at least one blocking key.
    """
    num_edited = max(max_edits, 1)
    left_signatures = _build_signatures(left, num_edited, max_edits).withColumn(
        "is_left", F.lit(True)
    )
    signatures = materialize(
        left_signatures.union(
            _build_signatures(right, num_edited, 0).select("*", F.lit(False))
        )
    )
    min_side_count = F.least(F.count_if("is_left"), F.count_if(~F.col("is_left")))
    # Above this threshold, a signature's candidate pairs would outnumber its deletion variants.
    is_skewed = min_side_count > F.pow(F.max(F.length("rest")), max_edits)
    stats = signatures.groupBy("signature").agg(
        min_side_count.alias("fewer"), is_skewed.alias("crowded")
    )
    df = lookup(signatures, stats.filter("fewer > 0"), ["signature"], "inner")

    rest, delete_pos = F.col("rest"), F.col("cut")
    df = repartition_for_fanout(
        df.withColumn("rest", F.when(F.col("crowded"), rest).otherwise(""))
    )
    df = df.withColumn("cut", F.length(rest) + 1)
    # Delete from right to left so each set of positions is generated once. Position 0 is a no-op.
    for _ in range(max_edits):
        df = df.withColumn(
            "cut", F.explode(F.sequence(F.lit(0), F.greatest(delete_pos - 1, F.lit(0))))
        )
        df = df.withColumn(
            "rest",
            F.concat(F.left(rest, delete_pos - 1), F.substr(rest, delete_pos + 1)),
        )
    return df.select(
        "is_left", "text_hash", F.xxhash64("signature", rest).alias("key")
    ).distinct()


def edit_distance_join(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str, max_edits: int
) -> DataFrame:
    """Join rows whose strings are within ``max_edits`` edits and add their Levenshtein ``distance``.

    Strings are deduplicated before comparison. For two edits, a string of any length has 195
    signatures on the left and 15 on the right, so pass the larger DataFrame as ``right``.
    """

    def select_candidate_texts(
        df: DataFrame, text_col: str, other: DataFrame, other_col: str
    ) -> DataFrame:
        max_other_length = other.agg(F.max(F.length(other_col))).scalar()
        return (
            df.filter(F.length(text_col) <= max_other_length + max_edits)
            .select(text_col)
            .distinct()
        )

    left, right = materialize_all(left, right)
    texts_by_col = {
        left_col: select_candidate_texts(left, left_col, right, right_col),
        right_col: select_candidate_texts(right, right_col, left, left_col),
    }
    blocking_keys = materialize(build_blocking_keys(*texts_by_col.values(), max_edits))
    left_keys, right_keys = (
        blocking_keys.filter(side_filter).select(
            F.col("text_hash").alias(f"_{text_col}"), "key"
        )
        for side_filter, text_col in zip(("is_left", "NOT is_left"), texts_by_col)
    )
    candidates = left_keys.join(right_keys, "key").drop("key").distinct()
    for text_col, texts in texts_by_col.items():
        candidates = candidates.join(
            texts, F.col(f"_{text_col}") == F.xxhash64(text_col)
        )
    distance = F.levenshtein(left_col, right_col, max_edits).alias("distance")
    matches = materialize(
        candidates.select(*texts_by_col, distance).filter(F.col("distance") >= 0)
    )
    return left.join(matches, left_col).join(right, right_col)
