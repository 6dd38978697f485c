"""Load, validate and analyse retail order data with Spark."""
