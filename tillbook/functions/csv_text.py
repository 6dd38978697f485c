"""Parse and format CSV in string columns, for files whose schema varies by row or section."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted segment, or unquoted text up to an LF or CRLF. A lone CR is not a line ending.
_RECORD_PART = r'(?:"[^"]*+"?|[^"\r\n]++|\r(?!\n))'
_FIELD = r'((?:"[^"]*+")++|[^,]*+),'


def split_records(text: Column) -> Column:
    """Split file content into records, dropping a leading BOM, line endings and empty lines."""
    content = F.regexp_replace(text, "\\A\ufeff", "")
    return F.regexp_extract_all(content, F.lit(f"{_RECORD_PART}++"), 0)


def split_terminated_records(text: Column) -> Column:
    """Split file content into records, keeping empty ones. Each must have a line ending."""
    return F.regexp_extract_all(text, F.lit(rf"({_RECORD_PART}*+)\r?\n"), 1)


def split_fields(record: Column) -> Column:
    """Split a record into fields, removing enclosing quotes and unescaping doubled quotes."""

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        value = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"') & field.endswith('"'), value).otherwise(
            field
        )

    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD), 1)
    return F.transform(fields, unquote)


def count_fields(record: Column) -> Column:
    """Count the fields in a record."""
    return F.regexp_count(F.concat(record, F.lit(",")), F.lit(_FIELD))


def join_fields(values: Iterable[Column]) -> Column:
    """Join values into a CSV record with minimal quoting, writing nulls as empty fields."""

    def format_field(value: Column) -> Column:
        text = F.coalesce(value.cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)

    return F.concat_ws(",", *map(format_field, values))
