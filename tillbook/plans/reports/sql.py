"""Reference DuckDB SQL queries for the reports."""

from tillbook.functions.sql import (
    NET,
    address_part,
    round_to_cents,
    normalised,
    start_of,
    utc,
)


def sales_ctes(prefix: str = "stored") -> str:
    """Build the shared sales CTEs over the tables whose names start with ``prefix``."""
    return f"""
    facts AS (
        SELECT i.*, {NET.replace("discount_percentage", "i.discount_percentage")} AS net,
               o.customer_id, o.status, o.order_date, p.title, p.category, p.brand,
               {start_of("day", "o.order_date")} AS sales_day,
               {start_of("month", "o.order_date")} AS month
        FROM {prefix}_order_items i
        JOIN {prefix}_orders o ON o.id = i.order_id
        JOIN {prefix}_products p ON p.id = i.product_id
    ),
    sales AS (SELECT * FROM facts WHERE status <> 'cancelled'),
    valued AS (
        SELECT o.id AS order_id, customer_id, order_date, status, total_amount, net,
               status <> 'cancelled' AS live, coalesce(lines, 0) AS line_count,
               {round_to_cents("coalesce(net, 0)")} AS order_value
        FROM {prefix}_orders o
        LEFT JOIN (SELECT order_id, sum(net) AS net, count(*) AS lines FROM facts GROUP BY 1) n
               ON n.order_id = o.id
    )"""


def _month_over_month_sql(alias: str, month_expr: str) -> str:
    return f"""
    SELECT {alias}, {round_to_cents("net")} AS revenue,
           {round_to_cents("lag(net) OVER earlier")} AS previous_month_revenue,
           {round_to_cents("net - lag(net) OVER earlier")} AS revenue_change
    FROM (SELECT {month_expr} AS {alias}, sum(net) AS net FROM sales GROUP BY 1)
    WINDOW earlier AS (ORDER BY {alias})"""


def status_counts_sql(orders_relation: str) -> str:
    """Build the query that counts the orders in ``orders_relation`` by status."""
    return f"""
    SELECT status, count(*) AS order_count, any_value(status_group) AS status_group
    FROM {orders_relation}
    LEFT JOIN (
        VALUES ('pending', 'In Progress'), ('processing', 'In Progress'), ('shipped', 'In Transit'),
               ('delivered', 'Completed'), ('cancelled', 'Not Completed')
    ) known(status, status_group) USING (status)
    GROUP BY status"""


def report_ctes(prefix: str = "stored") -> str:
    """Build the CTEs for the four core reports."""
    return f"""{sales_ctes(prefix)},
    by_category AS (SELECT category, {round_to_cents("sum(net)")} AS total_revenue FROM sales GROUP BY 1),
    by_customer AS (
        SELECT customer_id, name, email, {round_to_cents("sum(net)")} AS total_spend
        FROM sales JOIN {prefix}_customers c ON c.id = customer_id
        GROUP BY ALL ORDER BY total_spend DESC, customer_id LIMIT 5
    ),
    by_status AS ({status_counts_sql(f"{prefix}_orders")}),
    by_month AS ({_month_over_month_sql("month", "month")})"""


def _section_sql(
    section_no: int, title: str, relation: str, columns: str, order_by: str
) -> str:
    fields = ", ".join(f"coalesce({name}::VARCHAR, '')" for name in columns.split(","))
    return rf"""
    SELECT {section_no} AS section, -1 AS place, '# {title}' AS record
    UNION ALL SELECT {section_no}, 0, '{columns}'
    UNION ALL SELECT {section_no}, NULL, ''
    UNION ALL
    SELECT {section_no}, row_number() OVER (ORDER BY {order_by}), array_to_string([
        CASE WHEN regexp_matches(f, '[,"\r\n]') THEN '"' || replace(f, '"', '""') || '"' ELSE f END
        FOR f IN [{fields}]], ',')
    FROM {relation}"""


def _region_sql(key: str) -> str:
    return f"nullif({normalised(address_part('address', key, types="'VARCHAR'"))}, '')"


SALES = f"WITH {sales_ctes()}"

REVENUE_BY_CATEGORY = f"WITH {report_ctes()} SELECT * FROM by_category"

TOP_CUSTOMERS = f"WITH {report_ctes()} SELECT * FROM by_customer"

ORDERS_BY_STATUS = status_counts_sql("stored_orders")

MONTHLY_REVENUE = f"WITH {report_ctes()} SELECT * FROM by_month"

_LOCAL_MONTH = f"date_trunc('month', {utc('order_date')} + INTERVAL 5 HOUR)"

MONTHLY_REVENUE_ZONED = SALES + _month_over_month_sql(
    "month_start", f"({_LOCAL_MONTH} - INTERVAL 5 HOUR) AT TIME ZONE 'UTC'"
)

_MONTH_COLUMNS = "month,revenue,previous_month_revenue,revenue_change"

SALES_REPORT_EXPORT = f"""
WITH {report_ctes()},
shown_months AS (SELECT * REPLACE (month || ' 00:00:00+00:00' AS month) FROM by_month)
SELECT row_number() OVER (ORDER BY section, place NULLS LAST) AS record_no, record
FROM (
    {_section_sql(1, "Revenue by Category", "by_category", "category,total_revenue",
              "total_revenue DESC, category")}
    UNION ALL
    {_section_sql(2, "Top 5 Customers by Spend", "by_customer", "customer_id,name,email,total_spend",
              "total_spend DESC, customer_id")}
    UNION ALL
    {_section_sql(3, "Orders by Status", "by_status", "status,order_count,status_group",
              "order_count DESC, status")}
    UNION ALL
    {_section_sql(4, "Month-over-Month Revenue", "shown_months", _MONTH_COLUMNS, "month")}
)"""

SALES_FACT_TABLE = f"""{SALES}
SELECT f.id AS item_id, order_id, product_id, customer_id, month, status, email, category, brand,
       quantity, {round_to_cents("quantity::DECIMAL(19, 0) * unit_price")} AS gross,
       net::DECIMAL(38, 6) AS net
FROM facts f JOIN stored_customers c ON c.id = customer_id"""

WEEKLY_SALES = f"""{SALES},
dated AS (SELECT *, {start_of("week", "order_date")} AS week_start FROM valued),
weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
           AS week_start
    FROM dated
),
totals AS (
    SELECT week_start, count(*) FILTER (live) AS order_count,
           count(*) FILTER (NOT live) AS cancelled_count,
           count(DISTINCT customer_id) FILTER (live) AS buyer_count,
           coalesce(sum(net) FILTER (live), 0) AS net
    FROM weeks LEFT JOIN dated USING (week_start) GROUP BY 1
)
SELECT * EXCLUDE (net), {round_to_cents("net")} AS revenue,
       {round_to_cents("net - lag(net) OVER (ORDER BY week_start)")} AS revenue_change
FROM totals"""

DAILY_CATEGORY_TREND = f"""{SALES},
days AS (
    SELECT category,
           unnest(generate_series(min(sales_day), max(sales_day), INTERVAL 1 DAY))::DATE
           AS sales_day
    FROM sales GROUP BY 1
),
totals AS (
    SELECT category, sales_day, coalesce(sum(net), 0) AS net
    FROM days LEFT JOIN sales USING (category, sales_day) GROUP BY ALL
)
SELECT category, sales_day, {round_to_cents("net")} AS revenue,
       {round_to_cents("sum(net) OVER seven_days")} AS revenue_7d,
       {round_to_cents("sum(net) OVER month_so_far")} AS revenue_mtd
FROM totals
WINDOW seven_days AS (PARTITION BY category ORDER BY sales_day RANGE INTERVAL 6 DAY PRECEDING),
       month_so_far AS (PARTITION BY category, date_trunc('month', sales_day) ORDER BY sales_day)"""

DISCOUNT_ROLLUP = f"""{SALES}
SELECT CASE grouping(category, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END
       AS grain,
       category, brand, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
       {round_to_cents("sum(quantity::DECIMAL(19, 0) * unit_price)")} AS gross,
       {round_to_cents("sum(net)")} AS revenue, {round_to_cents("gross - revenue")} AS discount_amount
FROM sales GROUP BY ROLLUP (category, brand) HAVING count(*) > 0"""

REVENUE_BY_REGION = f"""{SALES}
SELECT {_region_sql("country")} AS country, {_region_sql("state")} AS state,
       count(DISTINCT customer_id) AS buyer_count, count(DISTINCT order_id) AS order_count,
       {round_to_cents("sum(net)")} AS revenue
FROM sales JOIN stored_customers c ON c.id = customer_id GROUP BY 1, 2"""

TOP_PRODUCTS_BY_CATEGORY_MONTH = f"""{SALES}
SELECT month, category,
       row_number() OVER (PARTITION BY month, category ORDER BY revenue DESC, product_id)::INTEGER
       AS place,
       product_id, title, units, revenue
FROM (
    SELECT month, category, product_id, title, sum(quantity)::BIGINT AS units,
           {round_to_cents("sum(net)")} AS revenue
    FROM sales GROUP BY ALL
)
QUALIFY place <= 5"""
