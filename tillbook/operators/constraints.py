"""Validation of type, not-null, check, unique and foreign key constraints on DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillbook.functions.address import is_json
from tillbook.functions.dates import instant
from tillbook.functions.parsing import parse_integer, parse_number, parse_timestamp
from tillbook.functions.text import normalised
from tillbook.operators.dedup import is_duplicate, find_first_occurrences
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.verdicts import first_matching_case
from tillbook.schema import Field, ForeignKey, FieldKind, Table


class ConstraintError(ValueError):
    """Raised when rows violate the constraints of their target tables."""


def _read(field: Field, time_zone: str) -> Column:
    match field.kind:
        case FieldKind.TEXT:
            return F.col(field.name)
        case FieldKind.KEYWORD:
            return normalised(field.name)
        case FieldKind.INTEGER:
            return parse_integer(field.name)
        case FieldKind.NUMBER:
            return parse_number(field.name)
        case FieldKind.TIME:
            return parse_timestamp(field.name, time_zone)
        case FieldKind.JSON:
            return F.when(is_json(F.col(field.name)), F.col(field.name))


def parse_feed(feed: DataFrame, table: Table, time_zone: str = "UTC") -> DataFrame:
    """Parse a feed into the table's column types. Malformed or overflowing values become null.

    ``raw_id`` holds the source id, and the ``raw`` struct holds the original text of every field.
    For numeric fields, ``sent_<name>`` holds the parsed value before the cast to the column type.
    """
    numeric_fields = [
        field
        for field in table.values
        if field.kind in (FieldKind.INTEGER, FieldKind.NUMBER)
    ]
    parsed = feed.select(
        *(name for name in feed.columns if name not in table.columns),
        F.struct(*table.columns).alias("raw"),
        parse_integer("id").alias("raw_id"),
        *(
            _read(field, time_zone).alias(
                f"sent_{field.name}" if field in numeric_fields else field.name
            )
            for field in table.values
        ),
    )
    casts = (
        f"try_cast(sent_{field.name} AS {field.dtype}) AS {field.name}"
        for field in numeric_fields
    )
    return parsed.selectExpr("*", *casts)


def _classify_violation(field: Field, source_col: str) -> Column:
    """Return the violation type for a field's typed value, given the column it was parsed from."""
    too_long = (
        f"length({field.name}) > {field.max_length}" if field.max_length else "false"
    )
    return F.expr(
        f"""CASE WHEN {source_col} IS NULL THEN if({field.nullable}, NULL, 'not_null')
                 WHEN {field.name} IS NULL OR {too_long} THEN 'type'
                 WHEN NOT ({field.check or "true"}) THEN 'check' END"""
    )


def feed_violation(field: Field) -> Column:
    """Return a parsed feed field's violation type: ``not_null``, ``type``, ``check`` or null."""
    return _classify_violation(field, f"raw.{field.name}")


def has_violation(field: Field) -> Column:
    """Return whether a parsed feed field violates any of its column constraints."""
    return F.isnotnull(feed_violation(field))


def first_invalid_field(fields: Iterable[Field]) -> Column:
    """Return the name of the first invalid field in a parsed feed row, or null if all are valid."""
    return first_matching_case(**{field.name: has_violation(field) for field in fields})


def with_defaults(df: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Conform rows to the table schema. Missing columns get defaults; nulls are preserved."""

    def column_or_default(field: Field) -> Column:
        if field.name in df.columns:
            return F.col(field.name)
        return (
            instant(load_time) if field.kind is FieldKind.TIME else F.lit(field.default)
        )

    return df.select(
        *(column_or_default(f).cast(f.stored_type).alias(f.name) for f in table.fields)
    )


def _build_rule_result(
    table: Table, columns: Iterable[str], rule: str, violation_count: Column
) -> Column:
    return F.struct(
        F.lit(table.name).alias("table_name"),
        F.lit(",".join(columns)).alias("column_name"),
        F.lit(rule).alias("rule"),
        F.zeroifnull(violation_count).alias("broken_rows"),
    )


def _aggregate_rule_results(df: DataFrame, *results: Column) -> DataFrame:
    return df.agg(F.array(*results).alias("findings")).select(F.inline("findings"))


def _stored_violation(field: Field) -> Column:
    """Return a typed value's violation type: ``not_null``, ``type``, ``check`` or null."""
    violation = _classify_violation(field, field.name)
    value = F.col(field.name)
    if field.kind is FieldKind.JSON:
        return F.when(value.isNotNull() & ~is_json(value), "type").otherwise(violation)
    return violation


def _unique_keys(table: Table) -> list[tuple[str, ...]]:
    return [key for key in (("id",), table.unique) if key]


def check_values(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the typed rows violating each not-null, length, JSON or check constraint in one pass."""

    def build_results(table: Table, field: Field) -> Iterable[Column]:
        violation = _stored_violation(field)
        declared_rules = {
            "not_null": not field.nullable,
            "type": field.kind is FieldKind.JSON or field.max_length,
            "check": field.check,
        }
        for rule in filter(declared_rules.get, declared_rules):
            yield _build_rule_result(
                table, [field.name], rule, F.count_if(violation == rule)
            )

    return union_all(
        _aggregate_rule_results(
            df,
            *(
                result
                for field in table.fields
                for result in build_results(table, field)
            ),
        )
        for table, df in tables.items()
    )


def _bitmap_position(column: str) -> tuple[Column, Column]:
    """Return an integer's bitmap word index and bit mask, so 64 adjacent ids shuffle as one row."""
    return F.shiftright(column, 6).alias("word"), F.expr(
        f"shiftleft(1L, int({column} & 63))"
    )


def _is_integer(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)


def check_uniqueness(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count rows that duplicate an id or another unique key. Keys containing nulls are ignored."""

    def count_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
        if len(key) > 1 or not _is_integer(df, *key):
            return df.groupBy(*key).agg((F.count("*") - 1).alias("count"))
        word, bit = _bitmap_position(*key)
        return df.groupBy(word).agg(
            (F.count("*") - F.bit_count(F.bit_or(bit))).alias("count")
        )

    return union_all(
        _aggregate_rule_results(
            count_duplicates(df.dropna(subset=key), key),
            _build_rule_result(table, key, "unique", F.sum("count")),
        )
        for table, df in tables.items()
        for key in _unique_keys(table)
    )


def _has_unknown_ids(df: DataFrame, column: str, parents: DataFrame) -> bool:
    (word, bit), (parent_word, parent_bit) = _bitmap_position(column), _bitmap_position(
        "id"
    )
    child_bitmap = df.groupBy(word).agg(F.bit_or(bit).alias("used"))
    parent_bitmap = parents.groupBy(parent_word).agg(
        F.bit_or(parent_bit).alias("known")
    )
    return (
        child_bitmap.join(parent_bitmap, "word", "left")
        .filter("(used & ~zeroifnull(known)) <> 0")
        .count()
        > 0
    )


def check_references(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count orphaned rows for each foreign key. A missing parent table is treated as empty."""

    def count_orphans(df: DataFrame, key: ForeignKey) -> DataFrame:
        df = df.dropna(subset=[key.column])
        parents = tables.get(key.parent)
        if (
            parents is not None
            and _is_integer(df, key.column)
            and _is_integer(parents, "id")
        ):
            # Fast path: most tables have no orphans, which the bitmaps alone can confirm.
            if not _has_unknown_ids(df, key.column, parents):
                df = df.limit(0)
        key_counts = df.groupBy(F.col(key.column).alias("id")).count()
        return (
            key_counts
            if parents is None
            else key_counts.join(parents, "id", "left_anti")
        )

    return union_all(
        _aggregate_rule_results(
            count_orphans(df, key),
            _build_rule_result(table, [key.column], "reference", F.sum("count")),
        )
        for table, df in tables.items()
        for key in table.foreign_keys
    )


def check_tables(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``column_name``, ``rule`` and ``broken_rows`` for each constraint."""
    return union_all(
        check(tables) for check in (check_values, check_uniqueness, check_references)
    )


def _violation_columns(rule: Column | str, columns: Sequence[str]) -> list[Column]:
    string_cols = [F.col(name).cast("string") for name in columns]
    value = F.concat_ws(",", *string_cols) if len(string_cols) > 1 else string_cols[0]
    names = F.lit(",".join(columns))
    return [
        F.lit(rule).alias("rule"),
        names.alias("column_name"),
        value.alias("bad_value"),
    ]


def to_violation_rows(df: DataFrame, rule: str, *columns: str) -> DataFrame:
    """Convert rows that violate ``rule`` on ``columns`` to the :func:`broken_rows` schema."""
    return df.select("row_no", "id", *_violation_columns(rule, columns))


def broken_rows(tables: Mapping[Table, DataFrame], table: Table) -> DataFrame:
    """Return one row for each violation that :func:`check_tables` counts in ``table``.

    Input rows need a unique ``row_no``; every row after the first with a given key is a duplicate.
    The result has ``row_no``, ``id``, ``rule``, ``column_name`` and ``bad_value`` as a string.
    """
    df = tables[table]

    def find_duplicates(key: Sequence[str]) -> DataFrame:
        numbered = df.dropna(subset=key).withColumn("line_no", F.col("row_no"))
        candidates = lookup(
            numbered, find_first_occurrences(numbered, key, "original"), key, "inner"
        )
        return to_violation_rows(
            candidates.filter(is_duplicate("original")), "unique", *key
        )

    def find_orphans(key: ForeignKey) -> DataFrame:
        parent_ids = tables[key.parent].select(F.col("id").alias(key.column)).distinct()
        orphans = lookup(
            df.dropna(subset=[key.column]), parent_ids, [key.column], "left_anti"
        )
        return to_violation_rows(orphans, "reference", key.column)

    checks = (
        F.struct(*_violation_columns(_stored_violation(f), [f.name]))
        for f in table.fields
    )
    invalid = df.select("row_no", "id", F.inline(F.array(*checks))).filter(
        F.isnotnull("rule")
    )
    return union_all(
        [
            invalid,
            *map(find_duplicates, _unique_keys(table)),
            *map(find_orphans, table.foreign_keys),
        ]
    )


def enforce_constraints(results: DataFrame) -> None:
    """Raise :class:`ConstraintError` if ``results``, one row per constraint, reports violations."""
    if failures := results.filter(F.col("broken_rows") > 0).collect():
        raise ConstraintError(
            "; ".join(
                f"{row_count} row(s) break the {rule} rule on {table}({column})"
                for table, column, rule, row_count in sorted(failures)
            )
        )
