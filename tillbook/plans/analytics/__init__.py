"""Payment, customer, product and market basket analytics."""

from tillbook.plans.analytics.baskets import (
    frequent_product_sets,
    product_copurchase_rank,
    product_pairs,
)
from tillbook.plans.analytics.customers import (
    customer_cohort_retention,
    customer_identity_clusters,
    customer_order_sequence,
    customer_rfm_scores,
)
from tillbook.plans.analytics.payments import (
    customer_ledger,
    double_charges,
    payment_method_mix,
    payment_reconciliation,
    receivables_ageing,
)
from tillbook.plans.analytics.products import (
    product_abc_classes,
    product_price_history,
    stock_cover,
)

__all__ = [
    "customer_cohort_retention",
    "customer_identity_clusters",
    "customer_ledger",
    "customer_order_sequence",
    "customer_rfm_scores",
    "double_charges",
    "frequent_product_sets",
    "payment_method_mix",
    "payment_reconciliation",
    "product_abc_classes",
    "product_copurchase_rank",
    "product_pairs",
    "product_price_history",
    "receivables_ageing",
    "stock_cover",
]
