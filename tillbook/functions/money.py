"""Exact money arithmetic. Amounts stay decimal and are rounded once, after aggregation."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
EXACT_MONEY = "decimal(38,6)"


def line_gross() -> Column:
    """Return an order line's amount before discount."""
    return F.col("quantity") * F.col("unit_price")


def line_net() -> Column:
    """Return an order line's unrounded amount after its line-level discount."""
    return line_gross() * ((100 - F.col("discount_percentage")) * Decimal("0.01"))


def round_to_cents(amount: Column | str) -> Column:
    """Round the amount to cents, with ties rounded away from zero."""
    return F.round(amount, 2).cast(MONEY)


def round_to_cents_or_zero(amount: Column | str) -> Column:
    """Apply :func:`round_to_cents`, replacing null (such as a sum over no rows) with 0.00."""
    return F.coalesce(round_to_cents(amount), F.lit(0).cast(MONEY))
