"""Text quality filtering with two fixed thresholds and per-source outlier detection."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import (
    bind,
    alias_columns,
    materialise,
    text_or_empty,
    unwrap_row,
    tokenise,
    wrap_row,
)
from tillbook.llm.outliers import chi_square_quantile, with_robust_distance
from tillbook.operators.sieve import sparse_lookup

STATISTICS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_capitals", "n_non_letters"),
)


@dataclass(frozen=True)
class QualityRules:
    """Criteria a text must meet to pass the quality filter.

    Attributes:
        min_words: The minimum word count.
        max_repeat_percent: The maximum percentage of words that belong to repeated trigrams.
        false_alarm_rate: The outlier test's false positive rate on a normally distributed group.
        within: The grouping columns for the outlier test, coarsest first.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarm_rate: float = 1e-6
    within: Sequence[str] = ("lang", "source")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting makes duplicate trigrams adjacent."""
    num_trigrams = F.size(words) - 2
    shifted = (
        F.slice(words, start, num_trigrams).alias(f"w{start}") for start in (1, 2, 3)
    )
    trigrams = F.arrays_zip(*shifted, F.sequence(F.lit(1), num_trigrams).alias("at"))

    def count_covered_words(ordered: Column) -> Column:
        def is_equal(trigram: Column, other: Column) -> Column:
            first, second, third = (
                trigram[f"w{n}"] == other[f"w{n}"] for n in (1, 2, 3)
            )
            return third & second & first

        def is_repeated(trigram: Column, i: Column) -> Column:
            return is_equal(trigram, F.get(ordered, i - 1)) | is_equal(
                trigram, F.get(ordered, i + 1)
            )

        positions = F.transform(
            F.filter(ordered, is_repeated)["at"], lambda pos: F.sequence(pos, pos + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return F.when(
        num_trigrams > 1, bind(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def _count_characters(text: Column, char_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))


def text_statistics(text: Column) -> Column:
    """Return a struct of the counts in :data:`STATISTICS` for a non-null text.

    Words are split on ASCII whitespace, and blank lines are ignored. A duplicate line equals an
    earlier one. Symbols are ``#*$%&|<>``. Characters are counted as code points.
    """

    def compute_counts(parts: Column) -> Column:
        words, lines, other_chars = (
            parts[name] for name in ("words", "lines", "unusual")
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_characters(other_chars, "[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": _count_characters(other_chars, r"\p{Lu}"),
            "n_non_letters": _count_characters(other_chars, r"[^\p{L}\s\p{M}]"),
        }
        return F.struct(
            *(counts[name].cast("bigint").alias(name) for name in STATISTICS)
        )

    parts = alias_columns(
        words=tokenise(text),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
        unusual=F.regexp_replace(text, "[a-z ]+", ""),
    )
    return bind(F.struct(*parts), compute_counts)


def _features() -> list[tuple[Column, float]]:
    """Return (feature, tolerance) pairs, with features scaled to be roughly normal for prose."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.when(~F.col("base_failed"), F.try_divide(numerator, denominator))

    return [
        (F.log(ratio("word_chars", "n_words")), 0.03),
        (F.sqrt(ratio("n_symbols", "word_chars")), 0.04),
        (F.sqrt(ratio("n_capitals", "word_chars")), 0.04),
        (F.sqrt(ratio("n_non_letters", "word_chars")), 0.08),
        (F.sqrt(ratio("n_repeat_words", "n_words")), 0.15),
        (F.sqrt(ratio("n_dup_lines", "n_lines")), 0.15),
    ]


def _evaluate_rules(
    docs: DataFrame, rules: QualityRules, identity: Column, text: str
) -> DataFrame:
    """Return one narrow row per document with its ``identity``, statistics and pass/fail result."""
    group_cols = {
        f"group_{depth}": F.col(name) for depth, name in enumerate(rules.within)
    }
    counts = text_statistics(text_or_empty(text))
    counts_df = docs.select(
        *alias_columns(identity=identity, counts=counts, **group_cols)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    stats_df = materialise(
        counts_df.select("identity", *group_cols, "counts.*")
    ).withColumn("base_failed", (F.col("n_words") < rules.min_words) | is_repetitive)
    features = _features()
    max_distance = math.sqrt(
        chi_square_quantile(1 - rules.false_alarm_rate, len(features))
    )
    passes_rules = ~F.col("base_failed") & (F.zeroifnull("distance") <= max_distance)
    return with_robust_distance(stats_df, features, list(group_cols)).withColumn(
        "kept", passes_rules
    )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, :data:`STATISTICS`, ``base_failed``, ``kept`` and ``distance``.

    ``base_failed`` flags texts that violate a fixed threshold. The rest are compared with their
    group, as described in :func:`~tillbook.llm.outliers.with_robust_distance`, and are kept
    unless their distance marks them as outliers. If there are too few to compare, they are kept.

    Null text is treated as empty, so it fails as too short. Null keys and groups are treated as
    ordinary values. Duplicate rows each get the same result. Other columns are ignored. Empty
    input gives empty output.
    """
    results_df = _evaluate_rules(docs, rules, F.col(key), text)
    output_cols = (*STATISTICS, "base_failed", "kept", "distance")
    return results_df.select(F.col("identity").alias(key), *output_cols)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns."""
    # The result depends only on the text and its group, so ids need not be unique.
    join_key = F.struct(
        F.unhex(F.md5(text_or_empty(text))).alias("_digest"), *rules.within
    )
    rejected_df = (
        _evaluate_rules(docs, rules, join_key, text)
        .filter("NOT kept")
        .select("identity")
    )
    wrapped_df = wrap_row(docs, identity=join_key)
    return unwrap_row(
        sparse_lookup(
            wrapped_df, materialise(rejected_df.distinct()), ["identity"], "anti"
        )
    )
