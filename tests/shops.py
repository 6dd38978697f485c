"""Build small shop datasets for tests. All people, contact details and malformed text are synthetic."""

import json
import random
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.schema import TABLES, Table

type Rows = list[dict]

_DEFAULT_VALUES = {
    "name": "Test Person",
    "email": "person{n}@shop.example",
    "title": "Product {n}",
    "category": "tools",
    "price": "10.00",
    "unit_price": "10.00",
    "amount": "10.00",
    "total_amount": "0.00",
    "discount_percentage": "0",
    "stock_quantity": "50",
    "quantity": "1",
    "customer_id": "1",
    "order_id": "1",
    "product_id": "1",
    "status": "delivered",
    "method": "card",
    "id": "{n}",
    **dict.fromkeys(["created_at", "updated_at"], "2026-01-15T12:00:00"),
    **dict.fromkeys(["order_date", "payment_date"], "2026-01-15T12:00:00"),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _column_values(rows: Rows, column: str) -> list:
    default = _DEFAULT_VALUES.get(column)
    return [
        row.get(column, default and default.format(n=n))
        for n, row in enumerate(rows, 1)
    ]


def _to_arrow_array(values: list, dtype: str) -> pa.Array:
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", dtype):
        arrow_type, convert = pa.decimal128(*map(int, decimal_match.groups())), Decimal
    else:
        arrow_type, convert = {
            "string": (pa.string(), str),
            "int": (pa.int32(), int),
            "bigint": (pa.int64(), int),
            "timestamp_ltz": (pa.timestamp("us", "UTC"), at),
        }[dtype]
    return pa.array(
        [None if value is None else convert(str(value)) for value in values], arrow_type
    )


def _feed(table: Table, rows: Rows) -> pa.Table:
    line_numbers = _to_arrow_array(
        [row.get("line_no", n) for n, row in enumerate(rows, 1)], "bigint"
    )
    columns = {
        name: _to_arrow_array(_column_values(rows, name), "string")
        for name in table.columns
    }
    return pa.table({"line_no": line_numbers, **columns})


def write_shop(folder: Path, **tables: Rows) -> str:
    """Write every shop table as Parquet. A table is empty unless rows are passed under its file name.

    Rows only need the columns under test; the rest get valid defaults, with ids starting at 1.
    """
    for table in TABLES:
        rows = tables.pop(f"stored_{table.name}", [])
        stored = pa.table(
            {
                f.name: _to_arrow_array(_column_values(rows, f.name), f.dtype)
                for f in table.fields
            }
        )
        pq.write_table(stored, folder / f"stored_{table.name}.parquet")
        feed = _feed(table, tables.pop(f"{table.name}_raw", []))
        pq.write_table(feed, folder / f"{table.name}_raw.parquet")
    schema = pa.schema(
        {"file_id": pa.int64(), "file_name": pa.string(), "csv_text": pa.string()}
    )
    customer_files = pa.Table.from_pylist(tables.pop("customer_files", []), schema)
    pq.write_table(customer_files, folder / "customer_files.parquet")
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def read_rows(shop_dir: str, table_name: str) -> Rows:
    """Read a shop table as a list of dicts."""
    return pq.read_table(f"{shop_dir}/{table_name}.parquet").to_pylist()


def _edge_case_store(rng: random.Random) -> dict[str, Rows]:
    choice = rng.choice
    addresses = [
        None,
        '"1 Main St"',
        "[]",
        "{}",
        '{"country": " ELBONIA ", "state": "", "postalCode": 1234}',
        '{"country": "elbonia", "state": 7, "city": {"x": 1}}',
        json.dumps({"street": 'a "b"\n\\c', "country": "Ünland", "state": "N/A"}),
    ]
    names = [
        "NA",
        " padded ",
        'Quote "Q", Jr.',
        "two\nlines",
        "cr\r\nlf",
        "😀" * 100,
        "back\\",
    ]
    customers = [
        {
            "id": 3 * n - 10,
            "name": choice(names),
            "email": f"{choice('cC')}{n}@shop.example",
            "phone": choice([None, "", "007 123 4567", f"55501{n:02d}x9", "😀" * 20]),
            "address": choice(addresses),
            "created_at": choice(["2024-12-31T23:59:59.999999", "2025-01-01T00:00:00"]),
        }
        for n in range(30)
    ]
    products = [
        {
            "id": 2**40 + 7 * n,
            "title": choice([f"Item {n}", f"Item {n // 2}", f"\xa0Item {n // 3}\t"]),
            "description": choice([None, "", "word " * 9000]),
            "category": choice(["tools", "Tools", 'a,"b"', "x\ny", ""]),
            "brand": choice([None, "", "Acme", "acme"]),
            "stock_quantity": choice([0, 0, 9, 10, 2**31 - 1]),
            "availability_status": choice([None, "In Stock", "Low Stock", "low stock"]),
        }
        for n in range(40)
    ]
    boundary_times = [
        "2026-01-31T19:00",
        "2026-03-01T00:00",
        "2026-03-08T05:30",
        "2025-11-02T04:30",
    ]
    boundary_times += ["2026-06-01T00:00", "2026-05-02T00:00", "2024-02-29T00:00"]
    orders = [
        {
            "id": n,
            "customer_id": choice([customers[0], choice(customers[:24])])["id"],
            "order_date": at(choice(boundary_times))
            - timedelta(microseconds=choice([0, 0, 1])),
            "status": choice(
                ["pending", "processing", "shipped", "delivered", "cancelled"]
            ),
            "total_amount": choice(["0", "0.25", "99999999.99"]),
        }
        for n in range(150)
    ]
    order_items = [
        {
            "order_id": order["id"],
            "product_id": product["id"],
            "quantity": choice([1] * 30 + [3, 2**31 - 1]),
            "unit_price": choice(
                ["0", "0.25", "0.25", "10.00", "10.05", "99999999.99"]
            ),
            "discount_percentage": choice(["0", "0", "50", "33.33", "100"]),
        }
        for order in orders
        for product in rng.sample(products[: choice([5, 30])], choice([0, 1, 1, 2, 4]))
    ]
    delays = [0, 0, 600, 600.5, -1.5, 259_200, -259_200, 259_200.000001]
    payments = [
        {
            "order_id": order["id"],
            "amount": choice(["10.00", "10.00", "0.01", "99999999.99"]),
            "payment_date": order["order_date"] + timedelta(seconds=choice(delays)),
            "method": choice(["cash", "card", "bank_transfer", "online"]),
        }
        for order in [*rng.choices(orders, k=120), *[orders[1]] * 60]
    ]
    tables = (customers, products, orders, order_items, payments)
    return {f"stored_{table.name}": rows for table, rows in zip(TABLES, tables)}


def _edge_case_feeds(rng: random.Random) -> dict[str, Rows]:
    choice = rng.choice

    def maybe_invalid(valid: object, *invalid: str) -> object:
        return (
            valid
            if rng.random() < 0.88
            else choice([*invalid, *invalid, None, "", "N/A", " ", 'x,"y"\n'])
        )

    def make_key(max_id: int) -> object:
        n = rng.randint(1, max_id)
        return maybe_invalid(
            choice([n, n, f"{n}.0", f" {n}", f"+0{n}.9", f"{n}0e-1"]),
            "9999",
            "-1",
            "#4",
        )

    def make_timestamp() -> object:
        valid = [
            "2026-03-01",
            "2026-03-01T05:00:00+05:00",
            "\t2026-08-09 10:11:12.5",
            "2025-01-01",
        ]
        return maybe_invalid(
            choice(valid),
            "2026-02-30",
            "2026-01-01T24:00:00",
            "2026-1-1",
            "2026-01-01Z",
        )

    def make_amount() -> object:
        valid = choice(["10.5", "10.50", "0.25", "1.2e2", "5.195", "99999999.994"])
        return maybe_invalid(
            valid, "0", "-0.004", "0.004", "-1", "99999999.995", "12,5", "$1", "1e18"
        )

    def make_percentage() -> object:
        return maybe_invalid(
            choice(["0", "50", "100.004", "-0.004"]), "100.005", "-1", "1000"
        )

    row_factories = {
        "customers": lambda: {
            "id": make_key(40),
            "name": maybe_invalid(
                choice([" Ann ", 'B, "b"', "é" * 100]), "é" * 101, "\u2003"
            ),
            "email": maybe_invalid(
                f"{choice(['c', 'C', ' c'])}{rng.randint(15, 60)}@shop.example",
                "c.example",
            ),
            "phone": choice(
                [None, "007", "1" * 20, "1" * 20 + " ", "n/a", "07 123-4567 ext 2"]
            ),
            "address": maybe_invalid(
                choice(['{"city": " X "}', "1", '{"postalCode": 5}']),
                "{'a': 1}",
                "{} x",
            ),
            "created_at": make_timestamp(),
        },
        "products": lambda: {
            "id": make_key(15),
            "title": maybe_invalid(
                f"{choice(['', ' '])}{choice('IIi')}tem {rng.randint(0, 60)}", "t" * 201
            ),
            "category": maybe_invalid(choice(["tools", "new"]), "c" * 101),
            "brand": maybe_invalid("Acme", "b" * 101),
            "price": make_amount(),
            "discount_percentage": make_percentage(),
            "stock_quantity": maybe_invalid(
                choice(["9.9", "10", "-0.5"]), "-1", "2147483648"
            ),
            "rating": maybe_invalid("5.004", "5.005", "10"),
            "minimum_order_quantity": maybe_invalid("1", "0.9"),
            "created_at": make_timestamp(),
            "updated_at": make_timestamp(),
        },
        "orders": lambda: {
            "id": make_key(120),
            "customer_id": make_key(40),
            "order_date": make_timestamp(),
            "status": maybe_invalid(
                choice(["pending", " SHIPPED\xa0", "cancelled"]), "returned", "s" * 31
            ),
            "total_amount": make_amount(),
        },
        "order_items": lambda: {
            "order_id": make_key(choice([3, 120])),
            "product_id": make_key(16),
            "quantity": maybe_invalid(
                choice(["1", "2.7", "2147483647"]), "0.5", "-3e9", "3e9", "two"
            ),
            "unit_price": make_amount(),
            "discount_percentage": make_percentage(),
        },
        "payments": lambda: {
            "order_id": make_key(choice([2, 120])),
            "amount": make_amount(),
            "payment_date": make_timestamp(),
            "method": maybe_invalid(choice(["card", "CARD"]), "cheque"),
        },
    }
    feeds = {}
    for name, make_row in row_factories.items():
        rows = [make_row() for _ in range(150 if name == "customers" else 300)]
        rows += rng.choices(rows, k=20) + [rows[0]] * 100
        line_numbers = rng.sample(
            [*range(-200, 200), *(n << 50 for n in range(1, 200))], len(rows)
        )
        feeds[f"{name}_raw"] = [
            {**row, "line_no": n} for row, n in zip(rows, line_numbers)
        ]
    return feeds


def edge_case_tables(seed: int = 1) -> dict[str, Rows]:
    """Generate valid stored tables with extreme values, and raw feeds with many invalid rows."""
    rng = random.Random(seed)
    return _edge_case_store(rng) | _edge_case_feeds(rng)
