"""Payment and receivables analytics. Order values come from order lines, not stated totals."""

from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    MICROS_PER_SECOND,
    instant,
    micros_between,
    utc_day,
    utc_month,
    whole_seconds,
)
from tillbook.functions.labels import is_not_cancelled
from tillbook.functions.money import round_to_cents, round_to_cents_or_zero
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import (
    exact_median,
    with_window_measures,
    previous_row,
    sum_before,
)
from tillbook.plans.sales import sum_payments_by_order, read_orders_with_value
from tillbook.schema import ORDERS, PAYMENTS
from tillbook.sources.store import Store

# Balances within this tolerance come from per-line rounding and are treated as settled.
TOLERANCE = Decimal("0.05")


def _payments_with_order(store: Store, column: str) -> DataFrame:
    orders = store.read(ORDERS).select(F.col("id").alias("order_id"), column)
    return store.read(PAYMENTS).join(orders, "order_id")


def _compute_balances(orders: DataFrame, payments: DataFrame) -> DataFrame:
    amounts = {
        "due": round_to_cents_or_zero(F.when(is_not_cancelled(), F.col("order_value"))),
        "payment_count": F.zeroifnull("payment_count"),
        "paid": round_to_cents_or_zero("paid"),
    }
    return (
        orders.join(sum_payments_by_order(payments), "order_id", "left")
        .withColumns(amounts)
        .withColumn("balance", round_to_cents(F.col("due") - F.col("paid")))
    )


def payment_reconciliation(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Reconcile orders with payments as settled, unpaid, underpaid, overpaid or refund due."""
    store = Store(spark, shop_dir)
    has_payments = F.col("payment_count") > 0
    balance = F.col("balance")
    state = (
        F.when(~is_not_cancelled() & has_payments, "refund_due")
        .when(F.abs(balance) <= TOLERANCE, "settled")
        .when(~has_payments, "unpaid")
        .when(balance > 0, "underpaid")
        .otherwise("overpaid")
    )
    orders = _compute_balances(read_orders_with_value(store), store.read(PAYMENTS))
    return orders.select(
        "order_id", "due", "payment_count", "paid", balance, state.alias("state")
    )


def receivables_ageing(
    spark: SparkSession,
    shop_dir: str,
    closing: datetime = datetime(2026, 6, 1, tzinfo=UTC),
) -> DataFrame:
    """Bucket each customer's outstanding balances by order age, as of ``closing`` (exclusive)."""
    store = Store(spark, shop_dir)
    cutoff = instant(closing)
    orders = _compute_balances(
        read_orders_with_value(store).filter(
            is_not_cancelled() & (F.col("order_date") < cutoff)
        ),
        store.read(PAYMENTS).filter(F.col("payment_date") < cutoff),
    )
    age = F.datediff(utc_day(cutoff), utc_day("order_date"))

    def sum_balance(in_bucket: Column) -> Column:
        return round_to_cents_or_zero(F.sum(F.when(in_bucket, F.col("balance"))))

    return (
        orders.filter(F.col("balance") > TOLERANCE)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("open_orders"),
            sum_balance(age <= 30).alias("due_0_30"),
            sum_balance(age.between(31, 60)).alias("due_31_60"),
            sum_balance(age.between(61, 90)).alias("due_61_90"),
            sum_balance(age > 90).alias("due_over_90"),
            round_to_cents(F.sum("balance")).alias("total_due"),
        )
    )


def customer_ledger(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return each customer's charges and payments with a chronological running balance."""
    store = Store(spark, shop_dir)
    orders = read_orders_with_value(store).filter(is_not_cancelled())
    charges = orders.select(
        F.lit("charge"), "order_id", "customer_id", "order_date", "order_value"
    )
    payments = _payments_with_order(store, "customer_id").select(
        F.lit("payment"),
        "id",
        "customer_id",
        "payment_date",
        round_to_cents(-F.col("amount")),
    )
    columns = ["entry_type", "entry_id", "customer_id", "entry_time", "amount"]
    # "charge" sorts before "payment", which is the intended tie-break for equal timestamps.
    entries = with_window_measures(
        charges.union(payments).toDF(*columns),
        ["customer_id"],
        ["entry_time", "entry_type", "entry_id"],
        opening=sum_before(F.col("amount")),
    )
    return entries.select(
        *columns, round_to_cents(F.col("opening") + F.col("amount")).alias("balance")
    )


def double_charges(
    spark: SparkSession, shop_dir: str, within_seconds: int = 600
) -> DataFrame:
    """Find likely duplicate payments: same order and amount, at most ``within_seconds`` apart."""
    stored = Store(spark, shop_dir).read(PAYMENTS)
    charge_key = ["order_id", "amount"]
    # Most keys occur only once, so filter them out before sorting.
    duplicate_keys = stored.groupBy(*charge_key).count().filter(F.col("count") > 1)
    payments = with_window_measures(
        lookup(stored, duplicate_keys, charge_key, "left_semi"),
        charge_key,
        ["payment_date", "id"],
        previous=previous_row("id", "payment_date", "method"),
    )
    gap = micros_between("previous.payment_date", "payment_date")
    return payments.filter(gap <= within_seconds * MICROS_PER_SECOND).select(
        F.col("id").alias("payment_id"),
        F.col("previous.id").alias("previous_payment_id"),
        "order_id",
        "amount",
        whole_seconds(gap).alias("gap_seconds"),
        (F.col("method") == F.col("previous.method")).alias("same_method"),
    )


def payment_method_mix(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return each payment method's monthly total, share of the month and median time to pay."""
    store = Store(spark, shop_dir)
    group_keys = ["month", "method"]
    month = utc_month("payment_date").alias("month")
    delay = micros_between("order_date", "payment_date").alias("delay")
    delays = _payments_with_order(store, "order_date").select(month, "method", delay)
    totals = (
        store.read(PAYMENTS)
        .groupBy(month, "method")
        .agg(
            F.count("*").alias("payment_count"),
            round_to_cents(F.sum("amount")).alias("paid"),
        )
    )
    month_total = F.sum("paid").over(Window.partitionBy("month")).cast("double")
    return totals.join(
        exact_median(delays, group_keys, "delay", "median"), group_keys
    ).select(
        *totals.columns,
        F.try_divide(F.col("paid").cast("double"), month_total).alias("month_share"),
        (F.col("median") / MICROS_PER_SECOND).alias("median_delay_seconds"),
    )
