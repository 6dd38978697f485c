"""Word-level edit distance using Spark's built-in functions.

Each word is encoded as a single character, so word sequences can be compared as strings.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode's supplementary planes: the longest range of code points that are all valid in a string.
_FIRST_LETTER, _LETTERS = 0x10000, 0x100000
_SYMBOL_BYTES = 4
# Binary search step sizes. Every possible encoded length is the sum of a subset of these.
_STRIDES = [_SYMBOL_BYTES << exponent for exponent in reversed(range(29))]
_SKETCH_LANES = 8
# Bit width of the occurrence index, which limits how many repeats of a word a sketch distinguishes.
_REPEAT_BITS = 10


def encode_words(words: Column) -> Column:
    """Encode words as UTF-32 bytes, hashing each word to one of about a million code points."""

    def encode_word(word: Column) -> Column:
        code_point = F.pmod(F.xxhash64(word), F.lit(_LETTERS)) + _FIRST_LETTER
        return F.lpad(F.hex(code_point), 2 * _SYMBOL_BYTES, "0")

    return F.unhex(F.array_join(F.transform(words, encode_word), ""))


def with_encoded_words(
    pairs: DataFrame, left: str, right: str, max_edits: Column
) -> DataFrame:
    """Replace two word arrays with their encodings, unless a cheap distance bound decides the match.

    Both become empty if the arrays differ in at most ``max_edits`` positions, and null if more than
    ``max_edits`` words of one are missing from the other.
    """
    position_matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    is_close = F.when(F.size(F.array_remove(position_matches, True)) <= max_edits, True)
    for source, target in ((left, right), (right, left)):
        is_close = is_close.when(
            F.size(F.array_except(source, target)) > max_edits, False
        )

    def encode_side(side: str) -> Column:
        return F.when(F.isnull("_close"), encode_words(F.col(side))).when(
            F.col("_close"), b""
        )

    prechecked = pairs.withColumn("_close", is_close)
    return prechecked.withColumns(
        {side: encode_side(side) for side in (left, right)}
    ).drop("_close")


def sketch(word: Column) -> Column:
    """Aggregate words into a 512-bit XOR sketch, where each word flips the bit selected by its hash."""
    word_hash = F.hash(word)
    lane = F.pmod(F.shiftright(word_hash, 6), F.lit(_SKETCH_LANES))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), word_hash.bitwiseAND(63)
    )
    return F.array(
        *(
            F.bit_xor(F.when(lane == i, bit_mask).otherwise(0))
            for i in range(_SKETCH_LANES)
        )
    )


def word_sketches(sequences: DataFrame, *id_cols: str) -> DataFrame:
    """Compute the ``sketch`` of each row's ``words``, numbering repeats so they do not cancel out."""
    sorted_words = sequences.select(
        *id_cols, F.sort_array("words").alias("words"), F.lit(0).alias("nth")
    )
    words = sorted_words.select("*", F.posexplode_outer("words").alias("at", "word"))
    for bit in reversed(range(_REPEAT_BITS)):
        candidate_idx = F.col("nth") + (1 << bit)
        is_repeat = F.get("words", F.col("at") - candidate_idx) == F.col("word")
        words = words.withColumn(
            "nth", F.when(is_repeat, candidate_idx).otherwise(F.col("nth"))
        )
    numbered = words.withColumn("word", F.xxhash64("word", "nth"))
    return numbered.groupBy(*id_cols).agg(sketch(F.col("word")).alias("sketch"))


def may_be_within_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Return false only if two sketches prove that the edit distance exceeds ``max_edits``.

    Each edit flips at most two bits of a sketch.
    """
    hamming_distance = sum(
        F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(_SKETCH_LANES)
    )
    return hamming_distance <= 2 * max_edits


def _longest_match_length(
    matches: Callable[[Column], Column], max_length: Column
) -> Column:
    """Binary search for the largest character-aligned byte length for which ``matches`` is true."""

    def extend_match(length: Column, stride: Column) -> Column:
        next_length = length + stride
        return F.when(
            (stride <= max_length - length) & matches(next_length), next_length
        ).otherwise(length)

    return F.aggregate(F.lit(_STRIDES), F.lit(0), extend_match)


def with_closeness(
    pairs: DataFrame, left: str, right: str, max_edits: Column
) -> DataFrame:
    """Replace two encoded sequences with ``close``: whether they are at most ``max_edits`` apart.

    An edit inserts, deletes or replaces a word. The common prefix and suffix are trimmed first,
    which preserves the distance and usually leaves little to compare.
    """
    min_length, prefix_length, suffix_length = map(
        F.col, ("_shorter", "_head", "_tail")
    )

    def prefixes_match(length: Column) -> Column:
        return F.substring(left, 1, length) == F.substring(right, 1, length)

    def suffixes_match(length: Column) -> Column:
        return F.substring(left, -length, length) == F.substring(right, -length, length)

    def trim_and_decode(side: str) -> Column:
        return F.decode(
            F.substring(
                side, prefix_length + 1, F.length(side) - prefix_length - suffix_length
            ),
            "UTF-32",
        )

    trimmed = (
        pairs.withColumn("_shorter", F.least(F.length(left), F.length(right)))
        .withColumn("_head", _longest_match_length(prefixes_match, min_length))
        .withColumn(
            "_tail", _longest_match_length(suffixes_match, min_length - prefix_length)
        )
        .withColumns({side: trim_and_decode(side) for side in (left, right)})
    )
    distance = F.call_function(
        "levenshtein", F.col(left), F.col(right), max_edits.cast("int")
    )
    is_close = (F.greatest(F.length(left), F.length(right)) <= max_edits) | (
        distance >= 0
    )
    return trimmed.withColumn("close", is_close).drop(
        left, right, "_shorter", "_head", "_tail"
    )
