"""Match orders to payments with a stream-stream join."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.functions.dates import MICROS_PER_SECOND, SECONDS_PER_HOUR, micros_between
from tillbook.functions.labels import is_not_cancelled
from tillbook.operators.joins import union_all
from tillbook.schema import ORDERS, PAYMENTS, Field, FieldKind, Table
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Step, Store
from tillbook.streaming.replay import ReplaySource, estimate_batch_count, replay
from tillbook.streaming.sinks import append_batch, commit_batches

MATCHES = "order_payment_matches"
LATE_ARRIVALS = "late_orders_and_payments"

_ARRIVED_ORDERS = f"streams/{MATCHES}/orders"
_EVENT_TIMES = {ORDERS: "order_date", PAYMENTS: "payment_date"}

# In seconds: the end marker's event time (far beyond the year 9999) and the watermark offset
# (a little over 2,000 years).
_END_OF_TIME = 10**12
_CLOCK_LEAD = 2**36

_SALTS = 4
_PAYMENTS_PER_SALT = 10_000


def build_end_marker(spark: SparkSession, table: Table) -> DataFrame:
    """Build the sentinel row that a producer sends to permanently end an order or payment stream.

    An order counts as unpaid only once both streams have passed its deadline. When both markers
    have arrived, in any batches, all pending orders are finalized. Markers never reach the output.
    """

    def build_placeholder(field: Field) -> Column:
        value = (
            F.timestamp_seconds(F.lit(_END_OF_TIME))
            if field.kind is FieldKind.TIME
            else F.lit(0)
        )
        return value.cast(field.stored_type).alias(field.name)

    return spark.range(1, numPartitions=1).select(*map(build_placeholder, table.fields))


def _to_watermark_time(time_col: str) -> Column:
    """Shift event time forward so that no date falls behind Spark's initial watermark of 1970."""
    return F.timestamp_seconds(F.unix_seconds(time_col) + _CLOCK_LEAD)


def _select_event_times(df: DataFrame, table: Table) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS source_table", "id", f"{_EVENT_TIMES[table]} AS dated"
    )


def _commit_match_batch(
    store: Store, batch: DataFrame, step: Step, disorder: int, salts: int
) -> None:
    """Commit a batch of join results and input events, with each stream's maximum event time."""

    def union_with_stored(name: str, new_df: DataFrame) -> DataFrame:
        return store.read(name).unionByName(new_df) if name in store else new_df

    batch_df = materialize(batch)
    event_seconds = F.unix_seconds("dated")
    events_df = batch_df.select("source_table", "id", "dated").dropna()
    mark_names = {
        table.name: f"streams/{MATCHES}/newest_{table.name}" for table in _EVENT_TIMES
    }
    prev_max = {
        name: store.mark(mark, -_END_OF_TIME) for name, mark in mark_names.items()
    }
    batch_max = events_df.groupBy("source_table").agg(F.max(event_seconds)).collect()
    new_max = prev_max | {name: max(ts, prev_max[name]) for name, ts in batch_max}

    data_events_df = events_df.filter(event_seconds != _END_OF_TIME)
    source_max = F.coalesce(
        *(F.when(F.col("source_table") == n, ts) for n, ts in prev_max.items())
    )
    late_df = data_events_df.filter(event_seconds <= source_max - disorder)
    orders = data_events_df.filter(F.col("source_table") == ORDERS.name).select(
        "id", "dated"
    )
    orders = orders.toDF("order_id", "order_date")

    # All salted copies of an order expire in the same batch; the order is unpaid if none matched.
    joined_df = batch_df.filter(F.unix_seconds("order_date") != _END_OF_TIME)
    counts_df = joined_df.groupBy(
        "order_id", "payment_id", "order_date", "amount"
    ).count()
    result_df = counts_df.filter(
        F.isnotnull("payment_id") | (F.col("count") == salts)
    ).drop("count")
    if min(prev_max.values()) == _END_OF_TIME:
        result_df = result_df.limit(0)
    elif min(new_max.values()) == _END_OF_TIME:
        # Flush unpaid orders: a restart loses an idle stream's watermark, so they would not expire.
        unpaid_df = union_with_stored(_ARRIVED_ORDERS, orders).join(
            union_with_stored(MATCHES, result_df), "order_id", "anti"
        )
        result_df = union_all([result_df, unpaid_df])
    changes = {MATCHES: result_df, LATE_ARRIVALS: late_df, _ARRIVED_ORDERS: orders}
    append_batch(
        store, changes, step, {mark_names[name]: ts for name, ts in new_max.items()}
    )


def match_orders_with_payments(
    orders: DataFrame,
    payments: DataFrame,
    store: Store,
    *,
    within_hours: int = 72,
    disorder: timedelta = timedelta(hours=1),
    salts: int = _SALTS,
) -> DataStreamWriter:
    """Left join orders to payments within a time window and append the results to ``MATCHES``.

    State holds only the rows whose window is still open. Cancelled orders are ignored.

    Args:
        within_hours: Maximum time between an order and its payment, in either direction.
        disorder: Watermark delay, or how far out of event-time order each stream may be. A row that
            arrives later than this may miss its match, and is recorded in ``LATE_ARRIVALS``.
        salts: Number of state keys to spread each order's payments across. Spark does not split
            skewed keys in a streaming join, so each order is replicated once per salt.
    """
    active_df = orders.filter(is_not_cancelled())
    delay_seconds = int(disorder.total_seconds())
    orders_df = (
        active_df.select(
            "id",
            "order_date",
            _to_watermark_time("order_date"),
            F.explode(F.lit([*range(salts)])),
        )
        .toDF("order_id", "order_date", "ordered", "salt")
        .withWatermark("ordered", f"{delay_seconds} seconds")
    )
    payments_df = (
        payments.select(
            "id",
            "order_id",
            "payment_date",
            "amount",
            _to_watermark_time("payment_date"),
        )
        .toDF("payment_id", "paid_order_id", "payment_date", "amount", "paid")
        .withWatermark("paid", f"{delay_seconds} seconds")
    )
    # The watermark columns only drive state eviction. The extra hours cover DST changes.
    time_bound = F.expr(f"INTERVAL {within_hours + 3:d} HOURS")
    gap_micros = F.abs(micros_between("order_date", "payment_date"))
    conditions = [
        F.col("order_id") == F.col("paid_order_id"),
        F.col("salt") == F.pmod(F.hash("payment_id"), salts),
        F.col("paid").between(
            F.col("ordered") - time_bound, F.col("ordered") + time_bound
        ),
        gap_micros <= within_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND,
    ]
    joined_df = orders_df.join(payments_df, conditions, "left").drop(
        "ordered", "paid", "salt", "paid_order_id"
    )
    events_df = union_all(
        [
            joined_df,
            _select_event_times(active_df, ORDERS),
            _select_event_times(payments, PAYMENTS),
        ]
    )
    commit = partial(_commit_match_batch, store, disorder=delay_seconds, salts=salts)
    return commit_batches(events_df, store, MATCHES, commit)


def estimate_salt_count(payments: DataFrame) -> int:
    """Size the salt count for the order with the most payments. Each salt copies every order."""
    max_payments = (
        payments.groupBy("order_id").count().agg(F.max("count")).first()[0] or 0
    )
    return min(_SALTS, 1 + max_payments // _PAYMENTS_PER_SALT)


def stream_order_payment_match(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Replay orders and payments by event time and return matched payments and unmatched orders."""
    shop = Store(spark, shop_dir)
    root = Store.create(spark).root
    num_batches = estimate_batch_count(*map(shop.read, _EVENT_TIMES))
    salts = estimate_salt_count(shop.read(PAYMENTS))

    def create_source(table: Table) -> ReplaySource:
        terminated_df = shop.read(table).unionByName(build_end_marker(spark, table))
        return ReplaySource(
            terminated_df, F.unix_seconds(_EVENT_TIMES[table]), num_batches
        )

    def build_writer(orders: DataFrame, payments: DataFrame) -> DataStreamWriter:
        return match_orders_with_payments(
            orders, payments, Store(spark, root), salts=salts
        )

    replay(build_writer, *run_concurrently(spark, _EVENT_TIMES, create_source).values())
    return Store(spark, root).read(MATCHES)
