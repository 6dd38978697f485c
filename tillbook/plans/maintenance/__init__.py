"""Updates and deletes on a store."""

from tillbook.plans.maintenance.catalogue import (
    merge_duplicate_products,
    refresh_availability,
)
from tillbook.plans.maintenance.deletes import (
    delete_customers_restrict,
    delete_orders_cascade,
    delete_products_restrict,
)
from tillbook.plans.maintenance.quarantine import quarantine_broken_rows
from tillbook.plans.maintenance.totals import recompute_order_totals

__all__ = [
    "delete_customers_restrict",
    "delete_orders_cascade",
    "delete_products_restrict",
    "merge_duplicate_products",
    "quarantine_broken_rows",
    "recompute_order_totals",
    "refresh_availability",
]
