"""DuckDB SQL reference queries for the analytics jobs."""

from tillbook.functions.sql import round_to_cents, start_of
from tillbook.plans.reports.sql import SALES


def _ageing_bucket_sql(condition: str) -> str:
    return round_to_cents(f"coalesce(sum(balance) FILTER ({condition}), 0)")


def _quintile_score_sql(order_by: str) -> str:
    """Return SQL for a score of 1 to 5. ``order_by`` must sort from worst to best."""
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INTEGER"


PAYMENT_RECONCILIATION = f"""{SALES}
SELECT order_id, {round_to_cents("if(live, order_value, 0)")} AS due, count(p.id) AS payment_count,
       {round_to_cents("coalesce(sum(amount), 0)")} AS paid, {round_to_cents("due - paid")} AS balance,
       CASE WHEN NOT live AND payment_count > 0 THEN 'refund_due'
            WHEN balance BETWEEN -0.05 AND 0.05 THEN 'settled'
            WHEN payment_count = 0 THEN 'unpaid'
            WHEN balance > 0 THEN 'underpaid' ELSE 'overpaid' END AS state
FROM valued LEFT JOIN stored_payments p USING (order_id)
GROUP BY order_id, live, order_value"""

_AS_OF_TIME = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"

RECEIVABLES_AGEING = f"""{SALES}
SELECT customer_id, count(*) AS open_orders, {_ageing_bucket_sql("age <= 30")} AS due_0_30,
       {_ageing_bucket_sql("age BETWEEN 31 AND 60")} AS due_31_60, {_ageing_bucket_sql("age BETWEEN 61 AND 90")} AS due_61_90,
       {_ageing_bucket_sql("age > 90")} AS due_over_90, {_ageing_bucket_sql("true")} AS total_due
FROM (
    SELECT customer_id, DATE '2026-06-01' - {start_of("day", "order_date")} AS age,
           order_value - (SELECT coalesce(sum(amount), 0) FROM stored_payments p
                          WHERE p.order_id = v.order_id AND payment_date < {_AS_OF_TIME}) AS balance
    FROM valued v WHERE live AND order_date < {_AS_OF_TIME}
)
WHERE balance > 0.05 GROUP BY 1"""

CUSTOMER_LEDGER = f"""{SALES}
SELECT *, {round_to_cents("sum(amount) OVER statement")} AS balance
FROM (
    SELECT 'charge' AS entry_type, order_id AS entry_id, customer_id, order_date AS entry_time,
           order_value AS amount
    FROM valued WHERE live
    UNION ALL
    SELECT 'payment', id, customer_id, payment_date, -amount
    FROM stored_payments JOIN valued USING (order_id)
)
WINDOW statement AS (PARTITION BY customer_id ORDER BY entry_time, entry_type, entry_id)"""

DOUBLE_CHARGES = """
SELECT id AS payment_id, lag(id) OVER alike AS previous_payment_id, order_id, amount,
       (epoch_us(payment_date) - epoch_us(lag(payment_date) OVER alike)) // 1000000 AS gap_seconds,
       method = lag(method) OVER alike AS same_method
FROM stored_payments
WINDOW alike AS (PARTITION BY order_id, amount ORDER BY payment_date, id)
QUALIFY epoch_us(payment_date) - epoch_us(lag(payment_date) OVER alike) <= 600000000"""

PAYMENT_METHOD_MIX = f"""
SELECT month, method, count(*) AS payment_count, {round_to_cents("sum(amount)")} AS paid,
       sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY month), 0)::DOUBLE
       AS month_share,
       median(epoch_us(payment_date) - epoch_us(order_date)) / 1e6 AS median_delay_seconds
FROM (SELECT *, {start_of("month", "payment_date")} AS month FROM stored_payments)
JOIN stored_orders o ON o.id = order_id
GROUP BY 1, 2"""

PRODUCT_ABC_CLASSES = f"""{SALES},
ranked AS (
    SELECT *, row_number() OVER best_first AS place,
           {round_to_cents("sum(revenue) OVER best_first")} AS cumulative_revenue,
           sum(revenue) OVER () AS total
    FROM (
        SELECT p.id AS product_id, {round_to_cents("coalesce(sum(net), 0)")} AS revenue
        FROM stored_products p LEFT JOIN sales s ON s.product_id = p.id GROUP BY 1
    )
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT * EXCLUDE (total),
       CASE WHEN cumulative_revenue - revenue < 0.80 * total THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

CUSTOMER_RFM_SCORES = f"""{SALES}
SELECT *, {_quintile_score_sql("recency_days DESC")} AS r_score, {_quintile_score_sql("order_count")} AS f_score,
       {_quintile_score_sql("total_spend")} AS m_score
FROM (
    SELECT customer_id, (max(max(order_day)) OVER () - max(order_day))::INTEGER AS recency_days,
           count(*) AS order_count, {round_to_cents("coalesce(sum(net), 0)")} AS total_spend
    FROM (SELECT *, {start_of("day", "order_date")} AS order_day FROM valued WHERE live)
    GROUP BY 1
)"""

CUSTOMER_COHORT_RETENTION = f"""{SALES},
members AS (
    SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM (SELECT *, {start_of("month", "order_date")} AS month FROM valued WHERE live)
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       {round_to_cents("coalesce(sum(net), 0)")} AS revenue
FROM members
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY 1)
USING (cohort_month)
GROUP BY 1, 2, 3"""

CUSTOMER_ORDER_SEQUENCE = f"""{SALES}
SELECT order_id, customer_id, row_number() OVER history AS order_no, order_value,
       lag(order_id) OVER history AS previous_order_id,
       (epoch_us(order_date) - epoch_us(lag(order_date) OVER history)) // 1000000 AS gap_seconds,
       {round_to_cents("order_value - lag(order_value) OVER history")} AS value_change
FROM valued WHERE live
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)"""

STOCK_COVER = f"""{SALES},
recent AS (
    SELECT * FROM sales
    WHERE sales_day > (SELECT {start_of("day", "max(order_date)")} - 30 FROM valued WHERE live)
)
SELECT p.id AS product_id, stock_quantity, coalesce(sum(quantity), 0)::BIGINT AS units_30d,
       stock_quantity < 10 AS low_stock,
       30 * stock_quantity::DOUBLE / nullif(units_30d, 0) AS days_of_cover
FROM stored_products p LEFT JOIN recent r ON r.product_id = p.id
GROUP BY 1, 2 HAVING low_stock OR stock_quantity < units_30d"""

PRODUCT_PRICE_HISTORY = f"""{SALES},
daily AS (
    SELECT product_id, sales_day, unit_price FROM facts GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY product_id, sales_day ORDER BY count(*) DESC, unit_price
    ) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sales_day)
              - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY sales_day) AS run
    FROM daily
)
SELECT product_id, min(sales_day) AS valid_from,
       lead(min(sales_day)) OVER (PARTITION BY product_id ORDER BY min(sales_day)) AS valid_to,
       unit_price, count(*) AS selling_days
FROM runs GROUP BY product_id, unit_price, run"""

PRODUCT_PAIRS = f"""{SALES},
baskets AS (SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS held FROM sales)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.held AS orders_a, b.held AS orders_b, pair_orders / orders_a AS confidence,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.held * b.held) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 5"""
