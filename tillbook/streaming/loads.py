"""Streaming loads that apply the same rules as the batch load. Feeds arrive in ``line_no`` order.

A duplicate can arrive arbitrarily late, so no watermark can bound the deduplication state. Keys
from earlier batches are therefore kept in an index, committed together with their rows, rather than
in the executors' state store. Each batch reads only the index buckets that its keys fall in.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.operators.keys import assign_ids
from tillbook.operators.verdicts import INSERTED, REJECTED, has_outcome
from tillbook.plans.loading import rules
from tillbook.plans.loading.rejects import build_reject_rows, write_rejects
from tillbook.plans.loading.run import Load, write_outcomes
from tillbook.plans.loading.trials import run_trial_load
from tillbook.schema import CUSTOMERS, ORDERS, PAYMENTS, Table
from tillbook.sources import files
from tillbook.sources.feeds import FeedFolder, clean_feed
from tillbook.sources.key_index import KeyIndex
from tillbook.sources.store import Step, Store
from tillbook.streaming.replay import ReplaySource, replay
from tillbook.streaming.sinks import append_batch, commit_batches

# Outcome recorded in the index for customers that existed before the stream started.
_STORED = "stored"


def get_log_table_name(table: Table) -> str:
    """Return the name of the table that logs each streamed row's outcome, stored id and keys."""
    return f"streams/{table.name}/log"


def rejects_folder(store: Store, table: Table) -> str:
    """Return the path for a stream's rejected rows, with one subfolder per batch that has any."""
    return f"{store.root}/rejects/stream-{table.name}"


def _process_batch(
    index: KeyIndex,
    seed_df: DataFrame,
    table: Table,
    validated_df: DataFrame,
    classify: Callable[[DataFrame], DataFrame],
    step: Step,
) -> None:
    """Classify a batch against the key index, then commit its rows, log and index entries.

    The first batch initializes the index from ``seed_df``, which also defines the index columns.
    Rejects are written first: if the commit fails, Spark retries the batch and skips that write.
    """
    store = index.store
    is_first_batch = index.name not in index.store
    outcomes_df = classify(seed_df if is_first_batch else index.near(validated_df))
    max_id_marker = f"streams/{table.name}/highest_id"
    max_id = store.highest_id(table, at_least=store.mark(max_id_marker))
    key_columns = [
        name for name in seed_df.columns if name not in (*table.columns, "outcome")
    ]
    log = write_outcomes(store, table, assign_ids(outcomes_df, max_id), key_columns)

    rejected = log.part(REJECTED)
    path = f"{rejects_folder(store, table)}/batch-{step.number}"
    if rejected.folders and not files.exists(store.spark, path):
        write_rejects(
            build_reject_rows(validated_df, store.read(rejected), table), path
        )
    new_keys_df = store.read(log).select(seed_df.columns)
    index_entries = index.entries(
        new_keys_df.union(seed_df) if is_first_batch else new_keys_df
    )
    changes = {
        table: log.part(INSERTED),
        get_log_table_name(table): log,
        **index_entries,
    }
    append_batch(store, changes, step, {max_id_marker: max_id})


def load_customer_stream(
    feed: DataFrame, store: Store, time_zone: str = "UTC"
) -> DataStreamWriter:
    """Insert new customers, deduplicated by email. Only those predating the stream can match."""
    index = KeyIndex(store, f"streams/{CUSTOMERS.name}/keys", "email")
    seed_df = store.read(CUSTOMERS).selectExpr(
        "email", "id", f"'{_STORED}' AS outcome", "binary(NULL) AS fingerprint"
    )

    def commit(batch_df: DataFrame, step: Step) -> None:
        def classify(keys_df: DataFrame) -> DataFrame:
            stored, inserted = (
                keys_df.filter(has_outcome(kind)) for kind in (_STORED, INSERTED)
            )
            seen = keys_df.filter(~has_outcome(_STORED))
            return rules.decide_customers(
                validated_df, stored, seen_rows=seen, taken_emails=inserted
            )

        validated_df = rules.check_customers(batch_df, time_zone)
        _process_batch(index, seed_df, CUSTOMERS, validated_df, classify, step)

    return commit_batches(clean_feed(feed, CUSTOMERS), store, CUSTOMERS.name, commit)


def stream_load_customers(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Replay the customer feed through the streaming load and return each row's outcome."""
    root = Store(spark, shop_dir).fork(CUSTOMERS).root
    source = ReplaySource(
        FeedFolder(spark, shop_dir).read_verbatim(CUSTOMERS), F.col("line_no")
    )
    replay(lambda feed: load_customer_stream(feed, Store(spark, root)), source)
    log_df = Store(spark, root).read(get_log_table_name(CUSTOMERS))
    email = F.when(~has_outcome(REJECTED), F.col("email")).alias("email")
    return log_df.select(
        "line_no", "outcome", "reason", F.col("id").alias("customer_id"), email
    )


def load_payment_stream(feed: DataFrame, orders_load: Load) -> DataStreamWriter:
    """Append valid, deduplicated payments to the store that their orders were loaded into."""
    store = orders_load.store
    prefix = f"streams/{PAYMENTS.name}"
    index = KeyIndex(store, f"{prefix}/keys", "sent_order_id")
    order_ids = KeyIndex(store, f"{prefix}/order_ids", "sent_order_id")
    order_ids.mirror(
        orders_load.id_map(ORDERS).selectExpr("raw_id AS sent_order_id", "stored_id")
    )

    def commit(batch_df: DataFrame, step: Step) -> None:
        def classify(keys_df: DataFrame) -> DataFrame:
            id_map_df = order_ids.near(validated_df).toDF("raw_id", "stored_id")
            inserted = keys_df.filter(has_outcome(INSERTED))
            return rules.decide_payments(
                validated_df, lambda _: id_map_df, taken_keys=inserted
            )

        validated_df = rules.check_payments(batch_df, orders_load.time_zone)
        seed_df = validated_df.select(
            *rules.PAYMENT_KEY, F.lit(INSERTED).alias("outcome")
        ).limit(0)
        _process_batch(index, seed_df, PAYMENTS, validated_df, classify, step)

    return commit_batches(clean_feed(feed, PAYMENTS), store, PAYMENTS.name, commit)


def stream_load_payments(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Load the orders, replay the payment feed against them, and return the inserted payments."""
    load = run_trial_load(spark, shop_dir, ORDERS)
    root = load.store.root
    source = ReplaySource(
        FeedFolder(spark, shop_dir).read_verbatim(PAYMENTS), F.col("line_no")
    )
    replay(
        lambda feed: load_payment_stream(feed, replace(load, store=Store(spark, root))),
        source,
    )
    inserted_df = (
        Store(spark, root)
        .read(get_log_table_name(PAYMENTS))
        .filter(has_outcome(INSERTED))
    )
    return inserted_df.select("line_no", "order_id", "amount", "payment_date", "method")
