"""DuckDB equivalents of the column functions, used to build each package's ``sql`` module.

Those modules define each job's expected output in plain SQL, over views named after the files in a
shop folder. Jobs never run these reference queries; the tests compare job output against them.
"""

from tillbook.functions.text import MISSING_TOKENS
from tillbook.schema import Table

_SPACE = r"[\t-\r\x{85}\p{Z}]+"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_OFFSET = r"(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))"

NET = "quantity::DECIMAL(19, 0) * unit_price * (100 - discount_percentage) * 0.01"
STATUSES = "('pending', 'processing', 'shipped', 'delivered', 'cancelled')"
METHODS = "('cash', 'card', 'bank_transfer', 'online')"


def stripped(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_SPACE}|{_SPACE}$', '', 'g')"


def normalised(text: str) -> str:
    """Return SQL that trims and lowercases the text."""
    return f"lower({stripped(text)})"


def blank(text: str) -> str:
    """Return SQL that checks whether the text is null, empty or only whitespace."""
    return f"coalesce({stripped(text)}, '') = ''"


def number(text: str) -> str:
    """Return SQL that parses the text as a decimal with scale 10, or null if invalid."""
    return (
        f"TRY_CAST(regexp_extract({stripped(text)}, '^{_NUMBER}$') AS DECIMAL(28, 10))"
    )


def integer(text: str) -> str:
    """Return SQL that parses the text as a number truncated toward zero, or null if invalid."""
    return f"trunc({number(text)})::BIGINT"


def time(text: str) -> str:
    """Return SQL that parses the text as a timestamp, or null if invalid."""
    value = stripped(text)
    return f"""coalesce(
        TRY_CAST(regexp_extract({value}, '^{_DATE}({_TIME_OF_DAY})?$') AS TIMESTAMP) AT TIME ZONE 'UTC',
        TRY_CAST(regexp_extract({value}, '^{_DATE}{_TIME_OF_DAY}{_OFFSET}$') AS TIMESTAMPTZ))"""


def utc(timestamp: str) -> str:
    """Return SQL that converts the timestamp to UTC wall-clock time."""
    return f"({timestamp} AT TIME ZONE 'UTC')"


def start_of(unit: str, timestamp: str) -> str:
    """Return SQL for the start date of the timestamp's UTC day, week or month."""
    return f"date_trunc('{unit}', {utc(timestamp)})::DATE"


def round_to_cents(amount: str) -> str:
    """Return SQL that rounds the amount to cents."""
    return f"round({amount}, 2)::DECIMAL(38, 2)"


def address_part(address: str, key: str, types: str = "'VARCHAR', 'UBIGINT'") -> str:
    """Return SQL that extracts a top-level JSON field as a string if its type is in ``types``."""
    json = f"CASE WHEN json_valid({address}) THEN {address} END"
    value = f"json_extract_string({json}, '$.{key}')"
    return f"CASE WHEN json_type({json}, '$.{key}') IN ({types}) THEN {value} END"


def feed(table: Table) -> str:
    """Return a subquery over the table's raw feed that replaces missing-value tokens with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    fields = (
        f"if({name} IN ({tokens}), NULL, {name}) AS {name}" for name in table.columns
    )
    return f"(SELECT line_no, {', '.join(fields)} FROM {table.name}_raw)"
