"""Sales reports, their file exports and published tables."""

from tillbook.plans.reports.core import (
    monthly_revenue,
    monthly_revenue_zoned,
    orders_by_status,
    revenue_by_category,
    top_customers,
)
from tillbook.plans.reports.estimates import (
    approx_distinct_buyers,
    approx_order_value_quantiles,
)
from tillbook.plans.reports.export import sales_report_export
from tillbook.plans.reports.published import sales_fact_table
from tillbook.plans.reports.trends import (
    daily_category_trend,
    discount_rollup,
    revenue_by_region,
    top_products_by_category_month,
    weekly_sales,
)

__all__ = [
    "approx_distinct_buyers",
    "approx_order_value_quantiles",
    "daily_category_trend",
    "discount_rollup",
    "monthly_revenue",
    "monthly_revenue_zoned",
    "orders_by_status",
    "revenue_by_category",
    "revenue_by_region",
    "sales_fact_table",
    "sales_report_export",
    "top_customers",
    "top_products_by_category_month",
    "weekly_sales",
]
