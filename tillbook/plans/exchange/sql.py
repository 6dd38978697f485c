"""DuckDB SQL equivalents of the export and transfer queries."""

from tillbook.functions.address import ADDRESS_KEYS
from tillbook.functions.sql import NET, address_part, round_to_cents, utc

_ISO_TIMESTAMP_FORMAT = "'%Y-%m-%dT%H:%M:%S'"
_ADDRESS_JSON_MEMBERS = ", ".join(
    f"""'"{key}":' || to_json({address_part("address", key)})"""
    for key in ADDRESS_KEYS.values()
)

EXPORT_CUSTOMER_FEED = f"""
SELECT id::VARCHAR AS id, nullif(name, '') AS name, nullif(email, '') AS email,
       nullif(phone, '') AS phone,
       if(json_type(address) = 'OBJECT', '{{' || concat_ws(',', {_ADDRESS_JSON_MEMBERS}) || '}}', NULL)
       AS address,
       strftime({utc("created_at")}, {_ISO_TIMESTAMP_FORMAT}) AS created_at
FROM stored_customers"""

EXPORT_SALES_FEEDS = f"""
SELECT o.id AS order_id, customer_id, strftime({utc("order_date")}, {_ISO_TIMESTAMP_FORMAT}) AS order_date,
       status,
       (SELECT {round_to_cents(f"coalesce(sum(round({NET}, 2)), 0)")}
        FROM stored_order_items i WHERE i.order_id = o.id) AS total_amount,
       (SELECT count(*) FROM stored_order_items i WHERE i.order_id = o.id) AS line_count,
       (SELECT count(*) FROM stored_payments p WHERE p.order_id = o.id) AS payment_count
FROM stored_orders o"""

DATABASE_TRANSFER = """
SELECT 'customers' AS table_name, id, name AS label, address AS detail, NULL AS amount,
       created_at AS stamped_at
FROM stored_customers
UNION ALL SELECT 'products', id, title, description, price, created_at FROM stored_products
UNION ALL SELECT 'orders', id, status, NULL, total_amount, order_date FROM stored_orders
UNION ALL SELECT 'order_items', id, NULL, NULL, unit_price, NULL FROM stored_order_items
UNION ALL SELECT 'payments', id, method, NULL, amount, payment_date FROM stored_payments"""
