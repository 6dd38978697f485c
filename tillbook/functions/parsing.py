"""Strict parsers that convert feed strings to typed values. Invalid input yields null.

Spark's casts accept more than the feed format allows (``2026-1``, ``1d``, zone names), and failed
casts are slow, so each parser validates with a regex before casting. The most common format is
tried first because it needs no rewriting. Leading and trailing whitespace is ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import stripped

NUMBER = "decimal(28,10)"

_SPACE = r"\p{IsWhite_Space}*+"

_MANTISSA = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER = rf"{_SPACE}{_MANTISSA}(?:[eE][+-]?[0-9]++)?{_SPACE}"

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET = r"Z|[+-][0-9]{2}:[0-5][0-9]"
_TIMESTAMP = (
    rf"{_SPACE}{_DATE}(?:{_TIME_OF_DAY}(?:\.[0-9]{{1,6}})?(?:{_OFFSET})?)?{_SPACE}"
)


def _matches(field: str, pattern: str) -> Column:
    return F.rlike(field, F.lit(rf"\A(?:{pattern})\z"))


def _clamp_exponent(field: str) -> Column:
    """Clamp the number's exponent so the cast cannot expand it to millions of digits.

    Any exponent beyond the field length plus the decimal precision underflows or overflows anyway.
    """
    max_exponent = F.length(field) + 28
    exponent = F.regexp_extract(field, "[eE]([+-]?[0-9]+)", 1).try_cast("double")
    clamped_exponent = F.greatest(F.least(exponent, max_exponent), -max_exponent).cast(
        "bigint"
    )
    return F.concat(F.regexp_extract(field, _MANTISSA, 0), F.lit("e"), clamped_exponent)


def parse_number(field: str) -> Column:
    """Parse ``+7``, ``-.25``, ``1.2e2`` etc. as a decimal with scale 10 and magnitude below 10^18."""
    scientific = F.when(
        _matches(field, r"[^eE1-9]*+[1-9][^eE]*+[eE](?s:.*)"), _clamp_exponent(field)
    )
    return (
        F.when(_matches(field, r"[0-9]++\.?+[0-9]*+"), F.col(field))
        .when(
            _matches(field, _NUMBER),
            scientific.otherwise(F.regexp_extract(field, _MANTISSA, 0)),
        )
        .try_cast(NUMBER)
    )


def parse_integer(field: str) -> Column:
    """Parse a number and truncate toward zero, so ``17``, ``17.0`` and ``17.9`` all yield 17."""
    plain_digits = F.when(_matches(field, "[0-9]{1,18}+"), F.col(field).cast("bigint"))
    return plain_digits.otherwise(parse_number(field).cast("bigint"))


def parse_timestamp(field: str, time_zone: str = "UTC") -> Column:
    """Parse an ISO date or datetime as a timestamp, using ``time_zone`` if it has no offset."""
    with_time = F.regexp_replace(stripped(field), r"\A.{10}\z", "$0 00:00:00")
    with_zone = F.regexp_replace(with_time, r"\A.{19}[.0-9]*+\z", f"$0 {time_zone}")
    return (
        F.when(
            _matches(field, _DATE + _TIME_OF_DAY),
            F.concat(field, F.lit(f" {time_zone}")),
        )
        .when(_matches(field, _TIMESTAMP), with_zone)
        .try_cast("timestamp_ltz")
    )
