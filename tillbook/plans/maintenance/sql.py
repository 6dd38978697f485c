"""DuckDB SQL queries for the expected results of the update and delete jobs."""

from tillbook.functions.sql import METHODS, STATUSES, round_to_cents, stripped
from tillbook.plans.reports.sql import SALES

RECOMPUTE_ORDER_TOTALS = f"""{SALES}
SELECT order_id, total_amount AS old_total, {round_to_cents("coalesce(net, total_amount)")} AS total_amount,
       line_count > 0 AND order_value <> total_amount AS changed
FROM valued"""

REFRESH_AVAILABILITY = """
SELECT *, old_status IS DISTINCT FROM availability_status AS changed
FROM (
    SELECT id AS product_id, stock_quantity, availability_status AS old_status,
           if(stock_quantity < 10, 'Low Stock', 'In Stock') AS availability_status
    FROM stored_products
)"""

MERGE_DUPLICATE_PRODUCTS = f"""
WITH members AS (
    SELECT id AS product_id, max(id) OVER same_title AS survivor_id,
           (SELECT count(*) FROM stored_order_items i WHERE i.product_id = p.id) AS lines_before
    FROM stored_products p
    WINDOW same_title AS (PARTITION BY {stripped("title")})
    QUALIFY count(*) OVER same_title > 1
),
conflicts AS (
    SELECT survivor_id FROM members JOIN stored_order_items USING (product_id)
    GROUP BY survivor_id, order_id HAVING count(*) > 1
),
decided AS (
    SELECT *, CASE WHEN survivor_id IN (SELECT survivor_id FROM conflicts) THEN 'conflict'
                   WHEN survivor_id = product_id THEN 'kept' ELSE 'merged' END AS outcome
    FROM members
)
SELECT product_id, survivor_id, outcome, lines_before,
       CASE outcome WHEN 'conflict' THEN lines_before WHEN 'merged' THEN 0
            ELSE sum(lines_before) OVER (PARTITION BY survivor_id) END::BIGINT AS lines_after
FROM decided"""

DELETE_ORDERS_CASCADE = """
SELECT order_id, if(payments > 0, 'refused', 'deleted') AS outcome, payments AS blocking_payments,
       if(payments > 0, 0, lines) AS lines_deleted, if(payments > 0, lines, 0) AS lines_left
FROM (
    SELECT id AS order_id,
           (SELECT count(*) FROM stored_payments p WHERE p.order_id = o.id) AS payments,
           (SELECT count(*) FROM stored_order_items i WHERE i.order_id = o.id) AS lines
    FROM stored_orders o WHERE status = 'cancelled'
)"""

DELETE_CUSTOMERS_RESTRICT = """
SELECT c.id AS customer_id, if(count(o.id) > 0, 'refused', 'deleted') AS outcome,
       count(o.id) AS blocking_orders
FROM stored_customers c LEFT JOIN stored_orders o ON o.customer_id = c.id
WHERE c.created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY c.id"""

DELETE_PRODUCTS_RESTRICT = """
SELECT p.id AS product_id, brand, count(i.id) AS blocking_lines,
       if(max(count(i.id)) OVER (PARTITION BY brand) > 0, 'refused', 'deleted') AS outcome
FROM stored_products p LEFT JOIN stored_order_items i ON i.product_id = p.id
WHERE stock_quantity = 0
GROUP BY p.id, brand"""

# The constraints are restated here, independently of the schema definitions used by the jobs.
_PERCENT_RANGE_CHECK = "BETWEEN 0 AND 100"
_BRANCH_RULES = {
    "customers": {
        "not_null": "id name email created_at",
        "type": {"name": 100, "phone": 20},
        "json": "address",
        "unique": "id email",
    },
    "products": {
        "not_null": "id title category price discount_percentage stock_quantity created_at"
        " updated_at",
        "type": {
            "title": 200,
            "category": 100,
            "brand": 100,
            "availability_status": 30,
        },
        "check": {
            "price": ">= 0",
            "discount_percentage": _PERCENT_RANGE_CHECK,
            "stock_quantity": ">= 0",
            "rating": "BETWEEN 0 AND 5",
            "minimum_order_quantity": "> 0",
        },
        "unique": "id",
    },
    "orders": {
        "not_null": "id customer_id order_date status total_amount",
        "type": {"status": 30},
        "check": {
            "status": f"IN {STATUSES} OR length(status) > 30",
            "total_amount": ">= 0",
        },
        "unique": "id",
        "reference": {"customer_id": "customers"},
    },
    "order_items": {
        "not_null": "id order_id product_id quantity unit_price discount_percentage",
        "check": {
            "quantity": "> 0",
            "unit_price": ">= 0",
            "discount_percentage": _PERCENT_RANGE_CHECK,
        },
        "unique": "id order_id,product_id",
        "reference": {"order_id": "orders", "product_id": "products"},
    },
    "payments": {
        "not_null": "id order_id amount payment_date method",
        "type": {"method": 30},
        "check": {"amount": "> 0", "method": f"IN {METHODS} OR length(method) > 30"},
        "unique": "id",
        "reference": {"order_id": "orders"},
    },
}


def _breaches(table: str, rules: dict) -> str:
    def concat_key(key: str) -> str:
        return " || ',' || ".join(f"{column}::VARCHAR" for column in key.split(","))

    checks = [
        ("not_null", column, f"WHERE {column} IS NULL")
        for column in rules["not_null"].split()
    ]
    checks += [
        ("type", c, f"WHERE length({c}) > {max_length}")
        for c, max_length in rules.get("type", {}).items()
    ]
    checks += [
        ("type", c, f"WHERE NOT json_valid({c})") for c in rules.get("json", "").split()
    ]
    checks += [
        ("check", c, f"WHERE NOT ({c} {predicate})")
        for c, predicate in rules.get("check", {}).items()
    ]
    for key in rules["unique"].split():
        is_duplicate = f"row_no > min(row_no) OVER (PARTITION BY {key})"
        checks.append(
            (
                "unique",
                key,
                f"WHERE {concat_key(key)} IS NOT NULL QUALIFY {is_duplicate}",
            )
        )
    for column, parent in rules.get("reference", {}).items():
        parent_ids = f"SELECT id FROM branch_{parent} WHERE id IS NOT NULL"
        valid_ids = (
            f"{parent_ids} AND row_no NOT IN (SELECT row_no FROM {parent}_breaches)"
        )
        checks.append(("reference", column, f"WHERE {column} NOT IN ({parent_ids})"))
        checks.append(
            (
                "parent_quarantined",
                column,
                f"WHERE {column} IN ({parent_ids} EXCEPT {valid_ids})",
            )
        )
    return " UNION ALL ".join(
        f"""(SELECT '{table}' AS table_name, row_no, '{rule}' AS rule, '{key}' AS column_name,
                    {concat_key(key)} AS bad_value FROM branch_{table} {condition})"""
        for rule, key, condition in checks
    )


BRANCH_VIOLATIONS = f"""
WITH {", ".join(f"{t}_breaches AS ({_breaches(t, rules)})" for t, rules in _BRANCH_RULES.items())}
{" UNION ALL ".join(f"SELECT * FROM {table}_breaches" for table in _BRANCH_RULES)}"""
