"""Validate feeds and load them into a store."""

from tillbook.plans.loading.erasure import erase_inactive_customers
from tillbook.plans.loading.merges import (
    load_orders_if_absent,
    refresh_revenue_summary,
    upsert_products,
)
from tillbook.plans.loading.recovery import (
    load_rerun,
    load_resume,
    replay_repaired_rejects,
)
from tillbook.plans.loading.resending import load_resent_delivery
from tillbook.plans.loading.trials import (
    feed_id_maps,
    load_all_feeds,
    load_changes,
    load_customers,
    load_order_items,
    load_orders,
    load_payments,
    load_products,
    load_then_report,
    rejected_records,
)

__all__ = [
    "erase_inactive_customers",
    "feed_id_maps",
    "load_all_feeds",
    "load_changes",
    "load_customers",
    "load_order_items",
    "load_orders",
    "load_orders_if_absent",
    "load_payments",
    "load_products",
    "load_rerun",
    "load_resent_delivery",
    "load_resume",
    "load_then_report",
    "refresh_revenue_summary",
    "rejected_records",
    "replay_repaired_rejects",
    "upsert_products",
]
