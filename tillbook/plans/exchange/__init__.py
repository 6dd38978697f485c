"""Data import and export: file ingestion, exports, synthetic feeds, samples and databases."""

from tillbook.plans.exchange.customer_files import (
    load_customer_files,
    read_customer_files,
)
from tillbook.plans.exchange.exports import (
    export_customer_feed,
    export_sales_feeds,
    sample_store,
)
from tillbook.plans.exchange.generator import generate_feeds

__all__ = [
    "export_customer_feed",
    "export_sales_feeds",
    "generate_feeds",
    "load_customer_files",
    "read_customer_files",
    "sample_store",
]
