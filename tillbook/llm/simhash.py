"""SimHash fingerprints of short texts.

Each fingerprint bit is a majority vote over that bit in the hashes of the text's distinct words. A
line has so few words that changing one would flip bits throughout a standard SimHash. Here each
word is hashed to only one of four blocks, so replacing a word leaves at least two blocks unchanged,
and blocks can be wide enough to be selective on their own.

Eight one-byte counters, two per block, are packed into a single integer and summed together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCKS = 4
_LANE_BITS = 16
_LANE_MASK = (1 << _LANE_BITS) - 1
# Lane b of each plane holds 16 bits of block b.
PLANES = ("plane_0", "plane_1", "plane_2")

# A word's weight is its byte length, capped at this limit, so short, common words count less.
_MAX_WEIGHT = 8
# Maximum words per fingerprint, so that no counter overflows.
_PART_WORDS = 127
# Texts with fewer words have little signal left if two blocks change, so they get a second fingerprint.
_SHORT_WORDS = 16


def _repeated_byte_literal(value: int) -> str:
    return f"{int.from_bytes([value] * 8)}L"


def fingerprints(
    texts: DataFrame, words: Column, key_columns: Sequence[str]
) -> DataFrame:
    """Compute the :data:`PLANES` and ``weights`` of each text, uniquely keyed by ``key_columns``.

    ``weights`` holds the total word weight of each block. A text gets one fingerprint per 127
    distinct words, or two with different hashes if it is short; ``part`` numbers them from 0. Texts
    without words produce no rows.
    """
    hash_seeds = F.when(F.size(words) < _SHORT_WORDS, F.lit([0, 1])).otherwise(
        F.lit([0])
    )
    word_hashes = (
        texts.select(
            *key_columns, words.alias("words"), F.explode(hash_seeds).alias("attempt")
        )
        .select(
            *key_columns,
            "attempt",
            F.posexplode(F.array_distinct("words")).alias("nth", "word"),
        )
        .selectExpr(
            "*",
            "xxhash64(attempt, word) AS hash",
            f"attempt + nth div {_PART_WORDS} part",
        )
        .selectExpr("*", f"int(shiftrightunsigned(hash, 62)) * {_LANE_BITS} AS lane")
        .selectExpr(
            "*",
            *(
                f"(hash >> {_LANE_BITS * n} & {_LANE_MASK}) << lane {p}"
                for n, p in enumerate(PLANES)
            ),
        )
    )
    low_bit_mask = _repeated_byte_literal(1)
    bit_counts = word_hashes.groupBy(*key_columns, "part").agg(
        F.expr(
            f"sum(bigint(least(octet_length(word), {_MAX_WEIGHT})) << lane) AS weights"
        ),
        F.expr(f"sum({0x0101}L << lane) AS voters"),
        *(
            F.expr(f"sum({p} >> {bit} & {low_bit_mask}) AS {p}_{bit}")
            for p in PLANES
            for bit in range(8)
        ),
    )

    def build_majority_expr(plane: str) -> str:
        bits = (
            f"({plane}_{bit} + handicap >> 6 & {low_bit_mask}) << {bit}"
            for bit in range(8)
        )
        return f"{' | '.join(bits)} AS {plane}"

    # With this bias, a counter reaches 64 exactly when over half of the block's words set the bit.
    bias = F.expr(f"~(voters >> 1) & {_repeated_byte_literal(63)}")
    with_bias = bit_counts.withColumn("handicap", bias)
    return with_bias.selectExpr(
        *key_columns, "part", *map(build_majority_expr, PLANES), "weights"
    )
