"""String cleaning applied to feed fields before validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that spreadsheets and DataFrame libraries write to CSV for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_if_missing(field: str) -> Column:
    """Replace missing-value tokens with null. Matching is exact, so ``" NA"`` is kept."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return F.expr(
        f"CASE WHEN `{field}` NOT IN ({tokens}) THEN `{field}` END AS `{field}`"
    )


def stripped(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalised(text: Column | str) -> Column:
    """Trim and lowercase the text to match how emails, statuses and payment methods are stored."""
    return F.lower(stripped(text))


def null_if_empty(text: Column) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace. The result is never null."""
    return F.coalesce(stripped(text) == "", F.lit(True))


def format_message(template: str, *values: Column | str) -> Column:
    """Fill the template's ``%s`` placeholders with ``values``, rendering nulls as empty strings."""
    return F.format_string(
        template, *(F.coalesce(value, F.lit("")) for value in values)
    )


def fingerprint(record: Column | str) -> Column:
    """Hash a struct to a 32-byte digest, to compare wide rows without shuffling or storing them."""
    return F.unhex(F.sha2(F.to_json(record), 256))
