"""DuckDB SQL equivalents of the streaming jobs' final output."""

from tillbook.functions.sql import (
    STATUSES,
    round_to_cents,
    feed,
    integer,
    normalised,
    utc,
)
from tillbook.plans.loading.sql import FIRST_LOAD
from tillbook.plans.reports.sql import SALES, status_counts_sql
from tillbook.schema import ORDERS

STREAM_LOAD_CUSTOMERS = f"""{FIRST_LOAD}
SELECT line_no, outcome, reason, id AS customer_id, if(outcome = 'rejected', NULL, email) AS email
FROM first_customers_rows"""

STREAM_LOAD_PAYMENTS = f"""{FIRST_LOAD}
SELECT line_no, order_id, amount, payment_date, method
FROM first_payments_rows WHERE outcome = 'inserted'"""

STREAM_ORDER_TOTALS = f"""{SALES}
SELECT order_id, line_count, {round_to_cents("coalesce(net, total_amount)")} AS total_amount FROM valued"""

STREAM_CATEGORY_REVENUE = f"""{SALES}
SELECT month, category, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       {round_to_cents("sum(net)")} AS revenue
FROM sales GROUP BY 1, 2"""

STREAM_ORDER_STATUS_COUNTS = f"""
WITH newest AS (
    SELECT {normalised("status")} AS status FROM {feed(ORDERS)}
    WHERE {integer("id")} IS NOT NULL AND {normalised("status")} IN {STATUSES}
    QUALIFY line_no = max(line_no) OVER (PARTITION BY {integer("id")})
)
{status_counts_sql("newest")}"""

STREAM_HOURLY_TAKINGS = f"""
SELECT date_trunc('hour', {utc("payment_date")}) AT TIME ZONE 'UTC' AS hour_start, method,
       count(*) AS payment_count, {round_to_cents("sum(amount)")} AS paid, max(amount) AS largest_payment
FROM stored_payments GROUP BY 1, 2"""

STREAM_ORDER_PAYMENT_MATCH = """
SELECT o.id AS order_id, p.id AS payment_id, order_date, amount
FROM stored_orders o
LEFT JOIN stored_payments p
       ON p.order_id = o.id AND abs(epoch_us(payment_date) - epoch_us(order_date)) <= 259200000000
WHERE status <> 'cancelled'"""
