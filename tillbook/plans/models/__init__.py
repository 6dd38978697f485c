"""Models trained on the stored tables."""

from tillbook.plans.models.anomalies import unusual_payments
from tillbook.plans.models.classifiers import (
    predict_order_cancellation,
    predict_product_category,
)
from tillbook.plans.models.forecast import forecast_category_revenue
from tillbook.plans.models.recommendations import recommend_products
from tillbook.plans.models.segments import customer_segments

__all__ = [
    "customer_segments",
    "forecast_category_revenue",
    "predict_order_cancellation",
    "predict_product_category",
    "recommend_products",
    "unusual_payments",
]
