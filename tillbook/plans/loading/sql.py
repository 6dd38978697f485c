"""DuckDB SQL queries for the expected results of the load jobs.

A load is a chain of common table expressions. For a load called ``run``, ``run_<table>_feed`` is
its input, ``run_<table>_rows`` has each row's outcome, ``run_<table>_ids`` is the id map and
``run_<table>`` is the table after the load.
"""

from collections.abc import Callable, Iterable

from tillbook.functions.sql import (
    METHODS,
    NET,
    STATUSES,
    blank,
    round_to_cents,
    feed,
    integer,
    normalised,
    number,
    stripped,
    time,
)
from tillbook.plans.reports.sql import report_ctes, sales_ctes
from tillbook.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PARENT_TABLES,
    PAYMENTS,
    PRODUCTS,
    TABLES,
    Table,
)

LOAD_TIME = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"


def union_per_table(
    build_query: Callable[[Table], str], tables: Iterable[Table] = TABLES
) -> str:
    """Union one query per table, adding the table name as ``source_table``."""
    return "\nUNION ALL BY NAME\n".join(
        f"SELECT '{table.name}' AS source_table, * FROM ({build_query(table)})"
        for table in tables
    )


def _cast_decimal(expr: str, precision: int) -> str:
    return f"TRY_CAST(round({number(expr)}, 2) AS DECIMAL({precision}, 2))"


def _cast_int(expr: str) -> str:
    return f"TRY_CAST({integer(expr)} AS INTEGER)"


def _customers(run: str, baseline: str) -> str:
    return f"""
    SELECT * REPLACE (CASE
        WHEN verdict IN ('inserted', 'phone_too_long', 'constraint_violation')
         AND line_no > min(line_no) FILTER (verdict = 'inserted') OVER (PARTITION BY email)
        THEN 'duplicate_email' ELSE verdict END AS verdict)
    FROM (
        SELECT line_no, s.id AS matched_id, f.name, {normalised("f.email")} AS email, f.phone,
               f.address, {time("f.created_at")} AS created_at,
               CASE
                   WHEN line_no > min(line_no) OVER (
                       PARTITION BY f.id, f.name, f.email, f.phone, f.address, f.created_at
                   ) THEN 'duplicate_row'
                   WHEN {blank("f.name")} THEN 'missing_name'
                   WHEN {blank("f.email")} THEN 'missing_email'
                   WHEN NOT contains(f.email, '@') THEN 'invalid_email'
                   WHEN s.id IS NOT NULL THEN 'matched'
                   WHEN length(f.phone) > 20 THEN 'phone_too_long'
                   WHEN length(f.name) > 100 OR NOT json_valid(f.address)
                     OR {time("f.created_at")} IS NULL THEN 'constraint_violation'
                   ELSE 'inserted'
               END AS verdict
        FROM {run}_customers_feed f
        LEFT JOIN {baseline}_customers s ON s.email = {normalised("f.email")}
    )"""


def _products(run: str, baseline: str) -> str:
    return f"""
    SELECT t.*, matched_id,
           if(t.stock_quantity < 10, 'Low Stock', 'In Stock') AS availability_status,
           CASE
               WHEN {blank("f.title")} THEN 'missing_title'
               WHEN matched_id IS NOT NULL THEN 'matched'
               WHEN {number("f.price")} IS NULL THEN 'invalid_price'
               WHEN {number("f.price")} < 0 THEN 'negative_price'
               WHEN length(t.title) <= 200 AND length(t.category) <= 100
                AND (f.brand IS NULL OR length(t.brand) <= 100) AND t.price >= 0
                AND t.discount_percentage BETWEEN 0 AND 100 AND t.stock_quantity >= 0
                AND (f.rating IS NULL OR t.rating BETWEEN 0 AND 5)
                AND (f.minimum_order_quantity IS NULL OR t.minimum_order_quantity > 0)
                AND t.created_at IS NOT NULL THEN 'inserted'
               ELSE 'constraint_violation'
           END AS verdict
    FROM {run}_products_feed f
    JOIN (
        SELECT line_no, title, description, category, brand, {_cast_decimal("price", 10)} AS price,
               {_cast_decimal("discount_percentage", 5)} AS discount_percentage,
               {_cast_int("stock_quantity")} AS stock_quantity, {_cast_decimal("rating", 3)} AS rating,
               {_cast_int("minimum_order_quantity")} AS minimum_order_quantity,
               {time("created_at")} AS created_at, {LOAD_TIME} AS updated_at,
               {time("updated_at")} AS sent_updated_at
        FROM {run}_products_feed
    ) t ON t.line_no = f.line_no
    LEFT JOIN (
        SELECT {stripped("title")} AS known, max(id) AS matched_id FROM {baseline}_products GROUP BY 1
    ) ON known = {stripped("f.title")}"""


def _orders(run: str) -> str:
    return f"""
    SELECT f.line_no, NULL::BIGINT AS matched_id, stored_id AS customer_id,
           {time("order_date")} AS order_date, {normalised("status")} AS status,
           0::DECIMAL(10, 2) AS total_amount,
           CASE
               WHEN {blank("f.customer_id")} THEN 'missing_customer_id'
               WHEN {number("f.customer_id")} IS NULL THEN 'invalid_customer_id'
               WHEN coalesce({normalised("f.status")}, '') NOT IN {STATUSES} THEN 'invalid_status'
               WHEN stored_id IS NULL THEN 'orphan_customer'
               WHEN {time("f.order_date")} IS NULL THEN 'constraint_violation'
               ELSE 'inserted'
           END AS verdict
    FROM {run}_orders_feed f LEFT JOIN {run}_customers_ids ON raw_id = {integer("f.customer_id")}"""


def _order_items(run: str, products_run: str) -> str:
    return f"""
    SELECT * REPLACE (CASE
        WHEN verdict = 'inserted'
         AND line_no > min(line_no) OVER (PARTITION BY verdict, order_id, product_id)
        THEN 'duplicate_item' ELSE verdict END AS verdict)
    FROM (
        SELECT f.line_no, NULL::BIGINT AS matched_id, o.stored_id AS order_id,
               p.stored_id AS product_id, {_cast_int("quantity")} AS quantity,
               {_cast_decimal("unit_price", 10)} AS unit_price,
               {_cast_decimal("discount_percentage", 5)} AS discount_percentage,
               CASE
                   WHEN {number("f.quantity")} IS NULL THEN 'invalid_quantity'
                   WHEN {integer("f.quantity")} <= 0 THEN 'nonpositive_quantity'
                   WHEN (f.order_id IS NOT NULL AND {number("f.order_id")} IS NULL)
                     OR (f.product_id IS NOT NULL AND {number("f.product_id")} IS NULL)
                   THEN 'invalid_key'
                   WHEN o.stored_id IS NULL THEN 'orphan_order'
                   WHEN p.stored_id IS NULL THEN 'orphan_product'
                   WHEN {_cast_int("f.quantity")} > 0 AND {_cast_decimal("f.unit_price", 10)} >= 0
                    AND {_cast_decimal("f.discount_percentage", 5)} BETWEEN 0 AND 100 THEN 'inserted'
                   ELSE 'constraint_violation'
               END AS verdict
        FROM {run}_order_items_feed f
        LEFT JOIN {run}_orders_ids o ON o.raw_id = {integer("f.order_id")}
        LEFT JOIN {products_run}_products_ids p ON p.raw_id = {integer("f.product_id")}
    )"""


def _payment_outcomes_sql(run: str) -> str:
    return f"""
    SELECT * REPLACE (CASE
        WHEN line_no > min(line_no) FILTER (verdict = 'inserted') OVER (PARTITION BY sent)
        THEN 'duplicate_payment' ELSE verdict END AS verdict)
    FROM (
        SELECT f.line_no, NULL::BIGINT AS matched_id, stored_id AS order_id,
               {_cast_decimal("amount", 10)} AS amount, {time("payment_date")} AS payment_date,
               {normalised("method")} AS method,
               [{integer("f.order_id")}::VARCHAR, {number("f.amount")}::VARCHAR, f.method,
                f.payment_date] AS sent,
               CASE
                   WHEN {number("f.amount")} IS NULL THEN 'invalid_amount'
                   WHEN {number("f.amount")} <= 0 THEN 'nonpositive_amount'
                   WHEN coalesce({normalised("f.method")}, '') NOT IN {METHODS}
                   THEN 'invalid_method'
                   WHEN f.order_id IS NOT NULL AND {number("f.order_id")} IS NULL
                   THEN 'invalid_order_id'
                   WHEN stored_id IS NULL THEN 'orphan_order'
                   WHEN {_cast_decimal("f.amount", 10)} > 0 AND {time("f.payment_date")} IS NOT NULL
                   THEN 'inserted'
                   ELSE 'constraint_violation'
               END AS verdict
        FROM {run}_payments_feed f LEFT JOIN {run}_orders_ids ON raw_id = {integer("f.order_id")}
    )"""


def _stage_ctes(
    run: str, baseline: str, table: Table, feed_sql: str, outcomes_sql: str
) -> str:
    name = f"{run}_{table.name}"
    columns = ", ".join(table.columns)
    return f"""
    {name}_feed AS MATERIALIZED {feed_sql},
    {name}_rows AS MATERIALIZED (
        SELECT *, if(verdict IN ('inserted', 'matched'), verdict, 'rejected') AS outcome,
               if(verdict IN ('inserted', 'matched'), NULL, verdict) AS reason,
               CASE verdict
                   WHEN 'matched' THEN matched_id
                   WHEN 'inserted' THEN (SELECT coalesce(max(id), 0) FROM {baseline}_{table.name})
                                        + row_number() OVER (PARTITION BY verdict ORDER BY line_no)
               END AS id
        FROM ({outcomes_sql})
    ),
    {name}_ids AS (
        SELECT {integer("f.id")} AS raw_id, r.id AS stored_id, line_no, outcome,
               count(*) OVER (PARTITION BY raw_id) AS candidate_count
        FROM {name}_rows r JOIN {name}_feed f USING (line_no)
        WHERE outcome <> 'rejected' AND raw_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY outcome, line_no DESC) = 1
    ),
    {name} AS (
        SELECT {columns} FROM {baseline}_{table.name}
        UNION ALL SELECT {columns} FROM {name}_rows WHERE outcome = 'inserted'
    )"""


def _load_ctes(
    run: str, baseline: str, get_feed: Callable[[Table], str], products_run: str
) -> str:
    outcomes_sql = {
        CUSTOMERS: _customers(run, baseline),
        PRODUCTS: _products(run, baseline),
        ORDERS: _orders(run),
        ORDER_ITEMS: _order_items(run, products_run),
        PAYMENTS: _payment_outcomes_sql(run),
    }
    return ",".join(
        _stage_ctes(run, baseline, table, get_feed(table), outcomes_sql[table])
        for table in TABLES
    )


def _feed_report_sql(table: Table, id_alias: str, columns: str) -> str:
    return f"""
    SELECT line_no, outcome, reason, id AS {id_alias}, {columns}
    FROM (SELECT line_no, outcome, reason, id FROM first_{table.name}_rows)
    LEFT JOIN (SELECT line_no, {columns} FROM first_{table.name}_rows WHERE outcome = 'inserted')
    USING (line_no)"""


def _outcome_counts_sql(run: str, table: Table) -> str:
    return f"""
    SELECT count(*) AS feed_rows, count(*) FILTER (outcome = 'inserted') AS inserted,
           count(*) FILTER (outcome = 'matched') AS matched,
           count(*) FILTER (outcome = 'rejected') AS rejected,
           (SELECT count(*) FROM {run}_{table.name}) AS stored_rows,
           (SELECT max(id) FROM {run}_{table.name}) AS max_id
    FROM {run}_{table.name}_rows"""


def money_sum(table: Table, relation: str) -> str:
    return f"(SELECT sum({table.money or 'NULL'})::DECIMAL(38, 2) FROM {relation}) AS money_sum"


def _summary_sql(table: Table) -> str:
    relation = "totalled_orders" if table is ORDERS else f"first_{table.name}"
    return f"SELECT *, {money_sum(table, relation)} FROM ({_outcome_counts_sql('first', table)})"


def rejected(table: Table) -> str:
    """Build a query for the feed rows rejected by the first load, with their reject reasons."""
    return f"""
    SELECT line_no, reason, f.* EXCLUDE (line_no)
    FROM first_{table.name}_feed f JOIN first_{table.name}_rows USING (line_no)
    WHERE outcome = 'rejected'"""


def _repaired_rejects_sql(table: Table) -> str:
    projection = "* REPLACE (NULL::VARCHAR AS phone)" if table is CUSTOMERS else "*"
    return f"""(
        SELECT {projection} FROM ({rejected(table)})
        WHERE reason IN ('phone_too_long', 'orphan_customer', 'orphan_order'))"""


def _replay_outcomes_sql(table: Table) -> str:
    return f"SELECT line_no, outcome, reason, id AS stored_id FROM second_{table.name}_rows"


FIRST_LOAD = f"""
WITH RECURSIVE {_load_ctes("first", "stored", feed, "first")},
totalled_orders AS (
    SELECT o.* REPLACE ({round_to_cents("coalesce(net, total_amount)")} AS total_amount)
    FROM first_orders o
    LEFT JOIN (
        SELECT order_id, sum({NET}) AS net FROM first_order_items
        WHERE EXISTS (SELECT 1 FROM first_order_items_rows WHERE outcome = 'inserted')
        GROUP BY 1
    ) ON order_id = o.id
)"""

LOAD_CUSTOMERS = FIRST_LOAD + _feed_report_sql(
    CUSTOMERS, "customer_id", "name, email, phone, created_at"
)

LOAD_PRODUCTS = FIRST_LOAD + _feed_report_sql(
    PRODUCTS,
    "product_id",
    "title, category, brand, price, stock_quantity, availability_status, updated_at",
)

LOAD_ORDERS = FIRST_LOAD + _feed_report_sql(
    ORDERS, "order_id", "customer_id, order_date, status, total_amount"
)

_LINE_COLUMNS = "order_id, product_id, quantity, unit_price, discount_percentage"

LOAD_ORDER_ITEMS = f"""{FIRST_LOAD}
SELECT r.*, total_amount AS order_total
FROM ({_feed_report_sql(ORDER_ITEMS, "item_id", _LINE_COLUMNS)}) r
LEFT JOIN totalled_orders ON id = order_id"""

LOAD_PAYMENTS = FIRST_LOAD + _feed_report_sql(
    PAYMENTS, "payment_id", "order_id, amount, payment_date, method"
)

FEED_ID_MAPS = FIRST_LOAD + union_per_table(
    lambda t: f"SELECT * FROM first_{t.name}_ids", PARENT_TABLES
)

REJECTED_FIELDS = FIRST_LOAD + union_per_table(rejected)

LOADED_TABLES = {
    table: f"{FIRST_LOAD} SELECT * FROM {'totalled' if table is ORDERS else 'first'}_{table.name}"
    for table in TABLES
}

LOAD_ALL_FEEDS = FIRST_LOAD + union_per_table(_summary_sql)

LOAD_CHANGES = f"""{FIRST_LOAD}
SELECT source_table AS table_name, id, outcome AS change, NULL AS changed_columns
FROM ({union_per_table(lambda table: f"SELECT id, outcome FROM first_{table.name}_rows")})
WHERE outcome = 'inserted'
UNION ALL
SELECT 'orders', id, 'updated', 'total_amount'
FROM stored_orders ANTI JOIN totalled_orders USING (id, total_amount)"""

LOAD_RERUN = f"""{FIRST_LOAD}, {_load_ctes("second", "first", feed, "second")}
SELECT 1 AS run_no, * EXCLUDE (feed_rows) FROM ({union_per_table(lambda t: _outcome_counts_sql("first", t))})
UNION ALL
SELECT 2, * EXCLUDE (feed_rows) FROM ({union_per_table(lambda t: _outcome_counts_sql("second", t))})"""

LOAD_RESUME = f"""{FIRST_LOAD}
SELECT o.id AS order_id, customer_id, status, total_amount,
       (SELECT count(*) FROM first_order_items i WHERE i.order_id = o.id) AS line_count,
       (SELECT count(*) FROM first_payments p WHERE p.order_id = o.id) AS payment_count,
       (SELECT {round_to_cents("coalesce(sum(amount), 0)")} FROM first_payments p WHERE p.order_id = o.id)
       AS paid
FROM totalled_orders o"""

REPLAY_REPAIRED_REJECTS = f"""{FIRST_LOAD}, {_load_ctes("second", "first", _repaired_rejects_sql, "first")}
{union_per_table(_replay_outcomes_sql)}"""

LOAD_THEN_REPORT = f"""{FIRST_LOAD}, {report_ctes("first")}
SELECT 'category' AS section,
       row_number() OVER (ORDER BY total_revenue DESC, category)::INTEGER AS place,
       category AS label, total_revenue AS amount, NULL AS order_count, NULL AS revenue_change
FROM by_category
UNION ALL
SELECT 'customer', row_number() OVER (ORDER BY total_spend DESC, customer_id)::INTEGER,
       email, total_spend, NULL, NULL
FROM by_customer
UNION ALL
SELECT 'status', row_number() OVER (ORDER BY order_count DESC, status)::INTEGER,
       status, NULL, order_count, NULL
FROM by_status
UNION ALL
SELECT 'month', row_number() OVER (ORDER BY month)::INTEGER,
       strftime(month, '%Y-%m'), revenue, NULL, revenue_change
FROM by_month"""

UPSERT_PRODUCTS = f"""{FIRST_LOAD},
winners AS (
    SELECT r.id, s.title, r.price, r.discount_percentage, r.stock_quantity, r.availability_status,
           sent_updated_at
    FROM first_products_rows r JOIN stored_products s USING (id)
    WHERE r.price >= 0 AND r.discount_percentage BETWEEN 0 AND 100 AND r.stock_quantity >= 0
      AND sent_updated_at > s.updated_at
    QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY sent_updated_at DESC, line_no DESC) = 1
)
SELECT id AS product_id, if(id IN (SELECT id FROM stored_products), 'kept', 'inserted') AS change,
       title, price, discount_percentage, stock_quantity, availability_status, updated_at
FROM first_products ANTI JOIN winners USING (id)
UNION ALL
SELECT id, 'updated', * EXCLUDE (id) FROM winners"""

LOAD_ORDERS_IF_ABSENT = f"""{FIRST_LOAD},
accepted AS (
    SELECT line_no, customer_id, order_date, known_id,
           min(line_no) OVER (PARTITION BY customer_id, order_date) AS first_line_no
    FROM first_orders_rows
    LEFT JOIN (SELECT customer_id, order_date, min(id) AS known_id FROM stored_orders GROUP BY ALL)
    USING (customer_id, order_date)
    WHERE outcome = 'inserted'
)
SELECT line_no,
       CASE WHEN known_id IS NOT NULL THEN 'matched' WHEN line_no = first_line_no THEN 'inserted'
            ELSE 'repeat' END AS outcome,
       coalesce(known_id, (SELECT coalesce(max(id), 0) FROM stored_orders)
                + dense_rank() OVER (PARTITION BY known_id ORDER BY first_line_no)) AS order_id,
       customer_id, order_date
FROM accepted"""

REFRESH_REVENUE_SUMMARY = f"""{FIRST_LOAD}, {sales_ctes("first")}
SELECT month, category,
       {round_to_cents("coalesce(sum(net) FILTER (is_old), 0)")} AS revenue_before,
       {round_to_cents("coalesce(sum(net) FILTER (NOT is_old), 0)")} AS revenue_added,
       {round_to_cents("sum(net)")} AS revenue,
       CASE WHEN bool_and(is_old) THEN 'kept' WHEN bool_or(is_old) THEN 'updated'
            ELSE 'inserted' END AS change
FROM (SELECT *, id IN (SELECT id FROM stored_order_items) AS is_old FROM sales)
GROUP BY 1, 2"""
