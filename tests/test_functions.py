"""The column functions. All broken numbers, times, JSON and CSV here are made up for the tests."""

import csv
import io
import json
import random
import sys
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.shops import at
from tillbook.functions import address, csv_text, dates, labels, money, parsing, text
from tillbook.functions.draws import RowRandom


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates an expression on column ``value`` as ``{input: result}``."""

    def run(expression, values, dtype="string"):
        df = frame(f"value {dtype}", [(value,) for value in values])
        return dict(zip(values, df.select(expression).toArrow().column(0).to_pylist()))

    return run


def test_missing_tokens_are_matched_exactly(evaluate):
    non_missing = [" NA", "na", "Null", " ", "0"]
    missing = [None, "", "NA", "#N/A N/A", "-1.#IND", "<NA>"]
    expected = dict.fromkeys(missing) | dict(zip(non_missing, non_missing))
    assert evaluate(text.null_if_missing("value"), expected) == expected


def test_stripped_trims_only_unicode_whitespace(evaluate):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = {chr(n) for n in range(sys.maxunicode) if chr(n).isspace()} - set(
        separators
    )
    expected = {f"{space}a{space}b{space}": f"a{space}b" for space in spaces}
    expected |= {f"{char}a": f"{char}a" for char in "\u200b\ufeff\x00\x1f"}
    assert evaluate(text.stripped("value"), expected) == expected


def test_normalisation_and_blank_detection(evaluate):
    expected = {"\xa0ÄNN@X.Example\t": "änn@x.example", None: None}
    assert evaluate(text.normalised("value"), expected) == expected
    expected_blank = {None: True, "": True, "\t\u2003": True, " x ": False}
    assert evaluate(text.is_blank("value"), expected_blank) == expected_blank


def test_parse_number(evaluate):
    valid = {
        "+7": "7",
        "007": "7",
        "-.25": "-0.25",
        "5.": "5",
        "\t1.2E2\xa0": "120",
        "1e-10": "0.0000000001",
        "1e0002": "100",
        "999999999999999999": "999999999999999999",
        "0" * 60 + "1": "1",
        "0e99999999999": "0",
        "1e-99999999999": "0",
        "0." + "0" * 9999 + "7e10000": "7",
        "7" + "0" * 1000 + "e-10000": "0",
    }
    malformed = [
        "",
        ".",
        "+",
        "e5",
        "1e",
        "1e5e5",
        "1 2",
        "12,5",
        "$1",
        "1d",
        "0x1F",
        "1_0",
        "١٢",
    ]
    too_large = [
        "1e18",
        "1" + "0" * 18,
        "1e99999999999",
        "Infinity",
        f"0.{7:01000}e10000",
    ]
    expected = {raw: Decimal(value) for raw, value in valid.items()}
    expected |= dict.fromkeys([None, *malformed, *too_large])
    assert evaluate(parsing.parse_number("value"), expected) == expected


def test_parse_integer_truncates_toward_zero(evaluate):
    expected = {"17": 17, " 17.0": 17, "2.7": 2, "-2.7": -2, "0.5": 0, "17e1": 170}
    expected |= {"9" * 18: 10**18 - 1, "9" * 19: None, "17\x00": None, "two": None}
    assert evaluate(parsing.parse_integer("value"), expected) == expected


def test_parse_timestamp(evaluate):
    valid = {
        "2026-03-08": "2026-03-08T00:00:00",
        "2026-03-08T02:30:00": "2026-03-08T02:30:00",
        " 2024-02-29 23:59:59.5\n": "2024-02-29T23:59:59.5",
        "2026-01-01T00:00:00.123456Z": "2026-01-01T00:00:00.123456",
        "2026-01-01T00:00:00+18:00": "2025-12-31T06:00:00",
        "1500-01-01T00:00:00-03:30": "1500-01-01T03:30:00",
    }
    invalid = [
        "2026",
        "2026-1-1",
        "2026-02-29",
        "0000-01-01",
        "01/02/2026",
        "2026-01-01Z",
        "2026-01-01T10:00",
        "2026-01-01T24:00:00",
        "2026-01-01T23:59:60",
        "2026-01-01T00:00:00.1234567",
        "2026-01-01T00:00:00+18:01",
        "2026-01-01T00:00:00 UTC",
        "now",
    ]
    expected = {raw: at(value) for raw, value in valid.items()}
    expected |= dict.fromkeys(invalid)
    assert evaluate(parsing.parse_timestamp("value"), expected) == expected


def test_feed_timezone_applies_only_to_timestamps_without_offset(evaluate):
    expected = {
        "2026-07-01": at("2026-06-30T22:00:00"),
        "2026-01-01T12:00:00": at("2026-01-01T11:00:00"),
        "2026-01-01T12:00:00Z": at("2026-01-01T12:00:00"),
    }
    assert (
        evaluate(parsing.parse_timestamp("value", "Europe/Berlin"), expected)
        == expected
    )


def test_calendar_functions_use_utc(evaluate):
    parts = F.array(
        *(
            function("value").cast("string")
            for function in (
                dates.utc_day,
                dates.utc_week,
                dates.utc_hour,
                dates.iso_seconds,
            )
        )
    )
    expected = {
        at("2026-03-01T00:00:00"): [
            "2026-03-01",
            "2026-02-23",
            "0",
            "2026-03-01T00:00:00",
        ],
        at("1969-12-31T23:59:59.9"): [
            "1969-12-31",
            "1969-12-29",
            "23",
            "1969-12-31T23:59:59",
        ],
    }
    assert evaluate(parts, expected, "timestamp") == expected
    months = {at("2026-03-01T00:00:00"): date(2026, 3, 1)}
    assert evaluate(dates.utc_month("value"), months, "timestamp") == months


@pytest.mark.parametrize(
    ("zone", "time", "start"),
    [
        ("+05:00", "2026-01-31T19:00:00", "2026-01-31T19:00:00"),
        ("+05:00", "2026-01-31T18:59:59", "2025-12-31T19:00:00"),
        ("America/New_York", "2026-04-01T03:59:59", "2026-03-01T05:00:00"),
    ],
)
def test_month_start_uses_given_timezone(evaluate, zone, time, start):
    actual = evaluate(dates.zoned_month_start("value", zone), [at(time)], "timestamp")
    assert actual == {at(time): at(start)}


def test_money_is_exact_and_rounds_half_away_from_zero(frame, evaluate):
    quantity = 2**31 - 1
    price = Decimal("99999999.99")
    discount = Decimal("33.33")
    schema = "quantity int, unit_price decimal(10,2), discount_percentage decimal(5,2)"
    net = (
        frame(schema, [(quantity, price, discount)]).select(money.line_net()).first()[0]
    )
    assert net == quantity * price * (1 - discount / 100)
    expected = {
        Decimal("0.125"): Decimal("0.13"),
        Decimal("-0.125"): Decimal("-0.13"),
        None: 0,
    }
    assert (
        evaluate(money.round_to_cents_or_zero("value"), expected, "decimal(10,3)")
        == expected
    )


def test_availability_and_status_group_labels(evaluate):
    stock_labels = {0: "Low Stock", 9: "Low Stock", 10: "In Stock", None: "In Stock"}
    assert (
        evaluate(labels.availability(F.col("value")), stock_labels, "int")
        == stock_labels
    )
    status_groups = {
        "pending": "In Progress",
        "cancelled": "Not Completed",
        "Shipped": None,
    }
    assert evaluate(labels.status_group(F.col("value")), status_groups) == status_groups


def _make_corrupted_json(count):
    rng = random.Random(3)
    originals = [
        '{"street": "1 Elm St", "city": "Oz", "postalCode": "007"}',
        '{"city": "a", "city": 12, "state": true, "country": "true", "postalCode": 1.5}',
        r'{"city": "\"q\" \\ \n", "extra": {"state": "x"}, "postalCode": -3, "street": [1]}',
        ' {"postalCode": 123456789012345678901234567890, "City": "x", "state": "=", "street": 1e2}',
        '[1, "two", null, {}]',
        '"text"',
        "-0.5e3",
        "null",
    ]
    tokens = [*"{}[]\",:'\\ \t\n0-.e/", "", "", "NaN", "true", "//", "\xa0"]
    documents = {*originals, "{} {}", '1,"end":true', "1] , [2", " "}
    while len(documents) < count:
        original = rng.choice(originals)
        offset = rng.randrange(len(original) + 1)
        documents.add(
            original[:offset]
            + rng.choice(tokens)
            + original[offset + rng.randrange(3) :]
        )
    return sorted(documents)


def _parse_address(document):
    def reject_constant(constant):
        raise ValueError(constant)

    def keep_if_unsigned(literal):
        return literal if literal.isdigit() else None

    try:
        value = json.loads(
            document, parse_constant=reject_constant, parse_int=keep_if_unsigned
        )
    except ValueError:
        return {"kind": "invalid", "parts": None}
    if not isinstance(value, dict):
        return {"kind": "other", "parts": None}
    fields = {name: value.get(key) for name, key in address.ADDRESS_KEYS.items()}
    parts = {
        name: part if isinstance(part, str) else None for name, part in fields.items()
    }
    return {"kind": "object", "parts": parts}


def test_address_parsing_matches_strict_json_parser(evaluate):
    kind = address.json_kind(F.col("value"))
    parts = F.when(kind == "object", address.address_parts(F.col("value")))
    actual = evaluate(
        F.struct(kind.alias("kind"), parts.alias("parts")), _make_corrupted_json(3000)
    )
    assert actual == {document: _parse_address(document) for document in actual}


def test_address_json_is_compact_with_fixed_key_order(evaluate):
    expected = {
        '{"country": "Ü/", "postalCode": 7, "city": null, "street": "a\\u000a\\"b"}': (
            '{"street":"a\\n\\"b","postalCode":"7","country":"Ü/"}'
        ),
        '{"other": 1}': "{}",
        '"1 Elm St"': None,
        None: None,
    }
    serialised = address.address_json(address.address_parts(F.col("value")))
    assert evaluate(serialised, expected) == expected


def test_csv_text_round_trip(evaluate):
    rng = random.Random(4)

    def generate_field():
        tokens = ['"', ",", "\n", "\r\n", "\\", " ", "a", "😀"]
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    expected = {}
    for _ in range(300):
        records = [
            [generate_field() for _ in range(rng.randint(2, 4))]
            for _ in range(rng.randrange(4))
        ]
        content = io.StringIO(newline="")
        csv.writer(
            content, lineterminator=rng.choice(["\n", "\r\n", "\n\r\n"])
        ).writerows(records)
        expected[rng.choice(["", "\ufeff"]) + content.getvalue()] = records
    parsed = F.transform(csv_text.split_records(F.col("value")), csv_text.split_fields)
    assert evaluate(parsed, expected) == expected


def test_long_strings_are_parsed_without_truncation(evaluate):
    city = '"a' * 100_000
    document = json.dumps({"city": city})
    record = '"' + document.replace('"', '""') + '"'
    field = csv_text.split_fields(csv_text.split_records(F.col("value"))[0])[0]
    parsed_city = F.when(address.is_json(field), address.address_parts(field)["city"])
    assert evaluate(parsed_city, [record]) == {record: city}


def test_random_values_are_uniform_and_independent_of_partitioning(spark):
    def generate_pairs(num_partitions):
        rng = RowRandom(7, F.col("id"))
        ids_df = spark.range(36_000, numPartitions=num_partitions)
        return ids_df.select(
            rng.integer("first", 1, 6), rng.integer("second", 1, 6)
        ).collect()

    counts = Counter(generate_pairs(1))
    assert generate_pairs(1) == generate_pairs(5)
    assert len(counts) == 36
    assert all(850 < count < 1150 for count in counts.values())
