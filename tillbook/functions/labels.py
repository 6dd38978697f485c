"""Business labels for stock levels and order statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW_STOCK_BELOW = 10

# Maps each order status to its group in the status report.
STATUS_GROUPS = {
    "pending": "In Progress",
    "processing": "In Progress",
    "shipped": "In Transit",
    "delivered": "Completed",
    "cancelled": "Not Completed",
}


def is_low_stock(stock: Column) -> Column:
    """Return whether the stock level is below the low-stock threshold."""
    return stock < LOW_STOCK_BELOW


def availability(stock: Column) -> Column:
    """Return the catalogue availability label for a stock level."""
    return F.when(is_low_stock(stock), "Low Stock").otherwise("In Stock")


def status_group(status: Column) -> Column:
    """Return the group for an order status, or null for an unknown status."""
    groups = F.create_map(
        *(F.lit(text) for pair in STATUS_GROUPS.items() for text in pair)
    )
    return F.try_element_at(groups, status)


def is_not_cancelled() -> Column:
    """Return whether an order is not cancelled and therefore counts toward revenue."""
    return F.col("status") != "cancelled"
