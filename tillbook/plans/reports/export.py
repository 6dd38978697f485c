"""Export of the four core sales reports as sections of a single CSV file."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import iso_seconds, zoned_month_start
from tillbook.operators.joins import union_all
from tillbook.plans.reports import core
from tillbook.plans.sales import read_active_order_lines
from tillbook.schema import ORDERS
from tillbook.sources.scratch import materialize, new_output_path
from tillbook.sources.sectioned_csv import Section, read_records, write_sections
from tillbook.sources.store import Store

logger = logging.getLogger(__name__)


class SalesReport(NamedTuple):
    """The sections of the report, in output order."""

    category: Section
    customer: Section
    status: Section
    month: Section


def _build_section(title: str, summary: DataFrame, *order_by: Column | str) -> Section:
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return Section(title, summary.withColumn("place", row_number))


def sales_report(store: Store, time_zone: str = "UTC") -> SalesReport:
    """Build the sales report for a store.

    Month boundaries use ``time_zone``, and each month is labelled with its start time in UTC.
    A single pass over the order lines computes the totals for all three revenue sections.
    """
    month = zoned_month_start("order_date", time_zone).alias("month")
    keys = ["product_id", "customer_id", "month"]
    grouped = read_active_order_lines(store, "customer_id", month).groupingSets(
        [[key] for key in keys], *keys
    )
    totals = materialize(grouped.agg(F.sum("net").alias("net")))
    product_totals, customer_totals, monthly_totals = (
        totals.select(key, "net").dropna() for key in keys
    )

    categories = core.rank_categories(store, product_totals)
    customers = core.rank_customers(store, customer_totals, core.TOP_CUSTOMER_COUNT)
    statuses = core.count_by_status(store.read(ORDERS))
    month_start = F.concat(
        F.replace(iso_seconds("month"), F.lit("T"), F.lit(" ")), F.lit("+00:00")
    )
    trend = core.month_over_month(monthly_totals, "month").withColumn(
        "month", month_start
    )
    return SalesReport(
        _build_section(
            "Revenue by Category", categories, F.desc("total_revenue"), "category"
        ),
        _build_section(
            "Top 5 Customers by Spend", customers, F.desc("total_spend"), "customer_id"
        ),
        _build_section("Orders by Status", statuses, F.desc("order_count"), "status"),
        _build_section("Month-over-Month Revenue", trend, "month"),
    )


def export_sales_report(
    spark: SparkSession, store_dir: str, output_path: str, time_zone: str = "UTC"
) -> int:
    """Write the report to the file ``output_path`` and return the number of data rows."""
    row_count = write_sections(
        sales_report(Store(spark, store_dir), time_zone), output_path
    )
    logger.info("Wrote %d data rows to %s", row_count, output_path)
    return row_count


def sales_report_export(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Write the sales report file and return its records in order."""
    path = f"{new_output_path(spark, 'report')}/sales_report.csv"
    export_sales_report(spark, shop_dir, path)
    return read_records(spark, path)


def combine_report_sections(report: SalesReport) -> DataFrame:
    """Union all sections into one DataFrame with ``section``, ``place`` and ``label`` columns."""
    column_mappings = {
        "category": {"category": "label", "total_revenue": "amount"},
        "customer": {"email": "label", "total_spend": "amount"},
        "status": {"status": "label"},
        "month": {"month": "label", "revenue": "amount"},
    }
    combined = union_all(
        section.rows.withColumnsRenamed(column_mappings[name]).withColumn(
            "section", F.lit(name)
        )
        for name, section in report._asdict().items()
    )
    label = F.when(F.col("section") == "month", F.substring_index("label", "-", 2))
    return combined.select(
        "section",
        "place",
        label.otherwise(F.col("label")).alias("label"),
        "amount",
        "order_count",
        "revenue_change",
    )
