"""Parse and serialise customer addresses stored as JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each address field's column name to its JSON key, in serialisation order.
ADDRESS_KEYS = {
    "street": "street",
    "city": "city",
    "state": "state",
    "postal_code": "postalCode",
    "country": "country",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_DIGITS_ONLY = r"(?<![-+.0-9eE])([0-9]++)(?![.eE])"
_TEXT_MARKER = "="

# Fast path: nearly every address is an object of strings without escapes, which needs no parser.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_MEMBER = f"{_PLAIN_STRING}: ?{_PLAIN_STRING}"
_PLAIN_OBJECT = rf"\A\{{{_PLAIN_MEMBER}(?:, ?{_PLAIN_MEMBER})*+\}}\z"


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one strictly valid JSON value. False for null.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text
    is parsed both as an object member and as an array element, since no trailing content is valid
    in both positions. Unlike ``try_parse_json``, this accepts duplicate keys.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        document = F.concat(
            F.lit('{"value":' + prefix), text, F.lit(suffix + ',"end":true}')
        )
        return F.from_json(document, "end boolean", _STRICT_JSON_OPTIONS).eqNullSafe(
            F.struct(F.lit(True).alias("end"))
        )

    is_valid = parses_when_wrapped("", "") & parses_when_wrapped("[", "]")
    return F.when(text.rlike(_PLAIN_OBJECT), True).otherwise(is_valid)


def is_json_object(json: Column) -> Column:
    """Return whether a valid JSON string is an object."""
    return json.rlike(r"\A[ \t\r\n]*+\{")


def json_kind(text: Column) -> Column:
    """Classify text as ``missing``, ``invalid``, ``object`` or ``other`` (any other JSON value)."""
    return (
        F.when(text.isNull(), "missing")
        .when(~is_json(text), "invalid")
        .when(is_json_object(text), "object")
        .otherwise("other")
    )


def address_parts(json: Column, *, digits: bool = True) -> Column:
    """Parse valid JSON into a struct of the ``ADDRESS_KEYS`` fields, or null if not an object.

    Fields are extracted from top-level strings and, if ``digits`` is set, from digit-only numbers,
    which are common for postal codes. Any other value yields null. For duplicate keys, the last
    value is used.
    """
    # Spark returns every value as a string, making true and "true" indistinguishable. Prefix the
    # accepted tokens, including keys, with a marker so they can be identified after parsing.
    pattern, token = (
        (f"{_STRING}|{_DIGITS_ONLY}", "$1$2") if digits else (_STRING, "$1")
    )
    marked_json = F.regexp_replace(json, pattern, f'"{_TEXT_MARKER}{token}"')
    schema = ", ".join(f"`{_TEXT_MARKER}{key}` string" for key in ADDRESS_KEYS.values())

    def strip_markers(members: Column) -> Column:
        values = {
            name: members[_TEXT_MARKER + key] for name, key in ADDRESS_KEYS.items()
        }
        return F.struct(
            *(
                F.when(value.startswith(_TEXT_MARKER), F.substr(value, F.lit(2))).alias(
                    name
                )
                for name, value in values.items()
            )
        )

    # Pass the parsed object through a lambda so the JSON is parsed once, not once per field.
    parts = F.transform(F.array(F.from_json(marked_json, schema)), strip_markers)[0]
    return F.when(is_json_object(json), parts)


def address_json(parts: Column) -> Column:
    """Serialise an address struct to compact JSON, omitting null fields. Null input yields null."""
    members = F.struct(*(parts[name].alias(key) for name, key in ADDRESS_KEYS.items()))
    return F.when(parts.isNotNull(), F.to_json(members, {"ignoreNullFields": "true"}))
