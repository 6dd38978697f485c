"""Candidate generation for lines within a few word edits of each other, with no false negatives.

Each ``line`` has its ``words``, its word count ``length``, and a maximum edit distance ``allowed``
of at most half its length. Words and n-grams are represented by hashes. A hash collision can add a
candidate, but never removes one.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import configured, alias_columns, materialise, integer_divide
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.sieve import split_by_membership
from tillbook.session import shuffle_partitions

# Limit the input split size for tables of lines, since each task holds its n-grams in memory.
_SPLIT_BYTES = 8 << 20
# Parquet writer options that make those tables splittable at that size.
SPLITTABLE_PARQUET_OPTIONS = {
    "parquet.block.size": str(_SPLIT_BYTES),
    "parquet.enable.dictionary": "false",
}

_RUNS_PER_BUCKET, _BUCKETS_PER_TASK = 1 << 18, 4
# Each n-gram is packed into one integer. From high to low bits: partial hash, line grade, tag.
_GRADE_BITS, _TAG_BITS = 8, 35
# A grade is a log-scaled line length. Grades of near-duplicate lines differ by at most this much.
_MAX_GRADE_DISTANCE = 4
_NO_TAG = 0
# A tag packs the quantised number of shared segments a line requires above its partial line hash.
_LINE_BITS, _LEVEL_SCALE = 28, 12
# Sample one in this many lines to detect hot n-grams that would skew a bucket.
_LINES_PER_PROBED_LINE = 1024
_MIN_HASHES = 8
# A key packs an n-gram's frequency above its partial hash, so the rarest keys sort first.
_HOLDER_BITS, _HASH_BITS = 19, 44


def _with_ngrams(lines: DataFrame, width: int, first_start: int = 0) -> DataFrame:
    """Explode lines into one row per ``start`` from ``first_start``, with its n-gram hash as ``run``.

    An n-gram has ``width`` words, or fewer where it extends past either end of the line.
    """
    starts = F.explode_outer(F.sequence(F.lit(first_start), F.size("words") - 1))
    ngram_hash = F.xxhash64(
        *(F.get("words", F.col("start") + offset) for offset in range(width))
    )
    return lines.withColumn("start", starts).withColumn("run", ngram_hash).drop("words")


def _encode_ngrams(
    lines: DataFrame, words: Column, width: int, buckets: int
) -> DataFrame:
    """Return each n-gram's ``bucket`` and packed ``code``. Lines must have a ``grade`` and ``tag``.

    Hot n-grams that would skew a bucket are salted across all buckets, with no hash bits in their
    code. They are estimated from a sample; missing one only makes its bucket larger.
    """
    # As plain columns, these would be copied between operators or recomputed for every n-gram.
    line_columns = F.inline_outer(
        F.array(F.struct(words.alias("words"), "grade", "tag"))
    )
    sample = lines.filter(F.xxhash64("line") % _LINES_PER_PROBED_LINE == 0)
    sample_counts = (
        _with_ngrams(sample.select(line_columns), width).groupBy("run").count()
    )
    hot_ngrams = materialise(
        sample_counts.filter(
            F.col("count") * _LINES_PER_PROBED_LINE >= _RUNS_PER_BUCKET
        )
    )
    salt = F.when(F.isnotnull("count"), F.shiftleft(F.xxhash64("tag", "start"), 32))
    ngrams = _with_ngrams(lines.select(line_columns), width).join(
        F.broadcast(hot_ngrams), "run", "left"
    )
    ngrams = ngrams.withColumn("run", F.coalesce(salt, "run"))

    # Tag only the n-grams that form the line's non-overlapping segments.
    segment_tag = F.when(F.col("start") % width == 0, F.col("tag")).otherwise(_NO_TAG)
    hash_and_grade = F.shiftleft("run", _GRADE_BITS).bitwiseOR(F.col("grade"))
    bucket = F.shiftright(F.shiftrightunsigned("run", 32) * buckets, 32)
    return ngrams.select(
        *alias_columns(
            bucket=bucket,
            code=F.shiftleft(hash_and_grade, _TAG_BITS).bitwiseOR(segment_tag),
        )
    )


def _quantise_piece_count(segment_count: Column) -> Column:
    """Quantise a segment count to a few bits. The mapping is monotonically non-decreasing."""
    max_level = (1 << _TAG_BITS - _LINE_BITS) - 1
    return F.least(
        F.floor(F.log1p(F.greatest(segment_count, F.lit(0))) * _LEVEL_SCALE),
        F.lit(max_level),
    )


def _shared_ngrams(ngrams: DataFrame, buckets: int) -> DataFrame:
    """Count the ``shared`` segments per ``owner`` (a packed grade and tag).

    A segment is shared if it is hot or occurs again at a nearby grade. Each ``bucket`` is shuffled
    as arrays, which is much cheaper than rows. Sorting by ``code`` places each n-gram next to the
    matching n-gram with the nearest grade.
    """
    spark = ngrams.sparkSession
    aggregation_config = {
        # Without whole-stage codegen, each n-gram would get a copy of its entire bucket.
        "spark.sql.codegen.wholeStage": "true",
        "spark.sql.files.maxPartitionBytes": _SPLIT_BYTES,
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": buckets + 1,
        "spark.sql.shuffle.partitions": max(
            shuffle_partitions(spark), buckets // _BUCKETS_PER_TASK
        ),
    }

    def matches_neighbour(offset: int) -> Column:
        neighbour = F.get("codes", F.col("at") + offset)
        gap = F.shiftright(neighbour, _TAG_BITS) - F.shiftright("code", _TAG_BITS)
        return F.abs(gap) <= _MAX_GRADE_DISTANCE

    sorted_buckets = ngrams.groupBy("bucket").agg(
        F.sort_array(F.collect_list("code")).alias("codes")
    )
    exploded = sorted_buckets.select(
        "codes", F.posexplode_outer("codes").alias("at", "code")
    )
    tag = F.col("code").bitwiseAND((1 << _TAG_BITS) - 1)
    is_hot = F.shiftright("code", _GRADE_BITS + _TAG_BITS) == 0
    segments = exploded.filter(tag != _NO_TAG)
    shared_segments = segments.filter(
        is_hot | matches_neighbour(-1) | matches_neighbour(1)
    )
    owner = F.col("code").bitwiseAND((1 << _GRADE_BITS + _TAG_BITS) - 1)
    with configured(spark, aggregation_config):
        return materialise(
            shared_segments.groupBy(owner.alias("owner")).agg(
                F.count("*").alias("shared")
            )
        )


def drop_isolated_lines(
    lines: DataFrame, width: int, passes: int = 1, words: Column | None = None
) -> DataFrame:
    """Drop most lines that have too many unique segments to be a near-duplicate of any other line.

    Lines should be distinct and read from tables written with :data:`SPLITTABLE_PARQUET_OPTIONS`.
    Each line is split into segments of ``width`` words. An edit changes at most one segment, so each
    segment that occurs nowhere else in a line of similar length costs one edit. All n-grams are
    processed, split over ``passes`` batches so that only one batch is shuffled at a time. If given,
    the ``words`` expression is used instead of the column of that name.
    """
    required_matches = integer_divide(F.col("length") + width - 1, width) - F.col(
        "allowed"
    )
    bound_aggs = F.max(F.col("allowed") / F.col("length")), F.min(required_matches)
    total_words, max_edit_ratio, min_required_matches = lines.agg(
        F.sum("length"), *bound_aggs
    ).first()
    if not max_edit_ratio:
        return lines
    buckets = total_words // (passes * _RUNS_PER_BUCKET) + 1
    grade = F.floor(
        F.log("length") * math.floor(_MAX_GRADE_DISTANCE / math.log1p(max_edit_ratio))
    )
    # Lines with colliding tags pool their shared segment counts, which only adds false positives.
    tag = (
        F.shiftleft(_quantise_piece_count(required_matches), _LINE_BITS)
        + F.pmod("line", F.lit((1 << _LINE_BITS) - 1))
        + 1
    )
    tagged_lines = lines.select(
        "*",
        *alias_columns(grade=F.least(grade, F.lit((1 << _GRADE_BITS) - 1)), tag=tag)
    )
    ngrams = _encode_ngrams(
        tagged_lines,
        F.col("words") if words is None else words,
        width,
        passes * buckets,
    )
    batches = (
        ngrams.filter(F.col("bucket") % passes == pass_idx)
        for pass_idx in range(passes)
    )

    shared_counts = union_all(_shared_ngrams(batch, buckets) for batch in batches)
    if passes > 1:
        shared_counts = shared_counts.groupBy("owner").agg(
            F.sum("shared").alias("shared")
        )
    tagged_counts = shared_counts.withColumn(
        "tag", F.col("owner").bitwiseAND((1 << _TAG_BITS) - 1)
    )
    candidate_tags = tagged_counts.filter(
        _quantise_piece_count(F.col("shared")) >= F.shiftright("tag", _LINE_BITS)
    ).select("tag")
    if min_required_matches <= 0:
        candidate_tags = candidate_tags.union(
            tagged_lines.filter(required_matches <= 0).select("tag")
        )
    candidates, _ = split_by_membership(
        lines.withColumn("tag", tag), candidate_tags, F.col("tag")
    )
    return candidates.drop("tag")


def find_likely_originals(lines: DataFrame, width: int) -> DataFrame:
    """Return at most one ``probe`` per ``line``: another line it is likely an edited copy of.

    Lines must be distinct and have an occurrence ``count``. Each MinHash of a line's n-grams votes
    for the most frequent line with that MinHash. This is a heuristic and does not rule out any pair.
    """

    def add_tiebreaker(score_col: str, line_col: str) -> Column:
        return F.col(score_col) + F.col(line_col) / 2.0**64

    minhashes = F.array(
        *(F.min(F.xxhash64(F.lit(seed), "run")) for seed in range(_MIN_HASHES))
    )
    signatures = (
        _with_ngrams(lines, width).groupBy("line", "count").agg(minhashes.alias("keys"))
    )
    line_keys = materialise(signatures).select(
        "line", "count", F.explode("keys").alias("key")
    )
    key_aggs = alias_columns(
        probe=F.max_by("line", add_tiebreaker("count", "line")), holders=F.count("*")
    )
    most_frequent = (
        line_keys.groupBy("key")
        .agg(*key_aggs)
        .filter("holders > 1")
        .hint("shuffle_hash")
    )
    candidate_pairs = lookup(line_keys, most_frequent, ["key"], "inner").filter(
        "line <> probe"
    )
    votes = (
        candidate_pairs.repartition("line")
        .groupBy("line", "probe")
        .agg(F.count("*").alias("votes"))
    )
    best_probe = F.max_by("probe", add_tiebreaker("votes", "probe"))
    return votes.groupBy("line").agg(best_probe.alias("probe"))


def rare_run_keys(lines: DataFrame, width: int) -> DataFrame:
    """Return a blocking ``key`` for each of a ``line``'s rarest n-grams shared with another ``group``.

    Lines must be distinct and allow at most one edit per ``width`` words. This is prefix filtering:
    including partial n-grams at its ends, a line has more n-grams than words, and an edit changes at
    most ``width`` of them. Lines k edits apart therefore share an n-gram, and the rarest shared one
    is among the ``width`` * k + 1 rarest of each line. Repeated n-grams count once per occurrence.
    N-grams unique to one group rank rarest, which avoids pairing lines already known to be connected.
    """
    suffix_length = (F.col("length") + width - 1) - (width * F.col("allowed") + 1)
    ngrams = _with_ngrams(lines, width, 1 - width)
    key = F.col("run").bitwiseAND((1 << _HASH_BITS) - 1)
    ngrams = ngrams.select(
        "line", "group", *alias_columns(key=key, spare=suffix_length)
    )
    key_aggs = alias_columns(
        holders=F.count("*"), mixed=F.min("group") != F.max("group")
    )
    shared_keys = materialise(
        ngrams.groupBy("key").agg(*key_aggs).filter("mixed").drop("mixed")
    )
    candidates, _ = split_by_membership(ngrams.drop("group"), shared_keys, F.col("key"))
    frequency_bits = F.shiftleft(
        F.least("holders", F.lit((1 << _HOLDER_BITS) - 1)), _HASH_BITS
    )
    shared_ngrams = lookup(
        candidates, shared_keys.hint("shuffle_hash"), ["key"], "inner"
    )
    line_keys = shared_ngrams.select(
        "line", "spare", frequency_bits.bitwiseOR(F.col("key")).alias("key")
    )
    line_aggs = alias_columns(
        keys=F.sort_array(F.collect_list("key")), spare=F.min("spare")
    )
    ranked = line_keys.repartition("line").groupBy("line").agg(*line_aggs)
    # Trim from the most frequent end, since n-grams unique to one group are already filtered out.
    prefix_keys = F.slice(
        "keys", 1, F.greatest(F.size("keys") - F.col("spare"), F.lit(0)).cast("int")
    )
    return ranked.select(F.explode(F.array_distinct(prefix_keys)).alias("key"), "line")


def deduplicate_blocking_keys(line_keys: DataFrame) -> DataFrame:
    """Return one ``key`` per distinct block of two or more lines, however many keys produce it.

    Lines in a block with the same ``venue`` also share a larger block, and need only be compared there.
    """
    key_aggs = alias_columns(
        members=F.bit_xor(F.xxhash64("line")), holders=F.count("*")
    )
    blocks = line_keys.groupBy("key").agg(*key_aggs).filter("holders > 1")
    memberships = lookup(line_keys, blocks.hint("shuffle_hash"), ["key"], "inner")
    largest_block = F.first("members").over(
        Window.partitionBy("line").orderBy(F.desc("holders"), "members")
    )
    comparison_block = F.when(
        F.col("main") == F.col("members"), F.col("line")
    ).otherwise(F.col("main"))
    assignments = memberships.withColumn("main", largest_block).select(
        "line", *alias_columns(key=F.col("members"), venue=comparison_block)
    )
    return assignments.distinct()
