"""Read-only data quality checks for feeds, loads and stores."""

from tillbook.plans.audits.feeds import (
    approx_heavy_feed_keys,
    audit_feed_keys,
    audit_feed_references,
    audit_feed_values,
    feed_profile,
    late_feed_orders,
    parse_addresses,
)
from tillbook.plans.audits.loads import (
    customer_feed_changes,
    feed_total_check,
    orphan_root_causes,
    reject_reason_summary,
    similar_product_titles,
)
from tillbook.plans.audits.store import audit_store, audit_store_rows, repeated_orders

__all__ = [
    "approx_heavy_feed_keys",
    "audit_feed_keys",
    "audit_feed_references",
    "audit_feed_values",
    "audit_store",
    "audit_store_rows",
    "customer_feed_changes",
    "feed_profile",
    "feed_total_check",
    "late_feed_orders",
    "orphan_root_causes",
    "parse_addresses",
    "reject_reason_summary",
    "repeated_orders",
    "similar_product_titles",
]
