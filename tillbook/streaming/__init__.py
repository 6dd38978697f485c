"""Structured Streaming jobs that update tables incrementally.

Each job takes streaming DataFrames and a store and returns a ``DataStreamWriter``; the caller sets
a trigger and starts it. Each also has a companion function that replays a shop folder through it.
"""

from tillbook.streaming.loads import stream_load_customers, stream_load_payments
from tillbook.streaming.matching import stream_order_payment_match
from tillbook.streaming.summaries import (
    stream_category_revenue,
    stream_hourly_takings,
    stream_order_status_counts,
    stream_order_totals,
)

__all__ = [
    "stream_category_revenue",
    "stream_hourly_takings",
    "stream_load_customers",
    "stream_load_payments",
    "stream_order_payment_match",
    "stream_order_status_counts",
    "stream_order_totals",
]
