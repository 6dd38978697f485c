"""Load one delivery of feeds into a store in resumable stages."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import UTC, datetime
from enum import IntEnum
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import MONEY
from tillbook.operators.joins import union_all
from tillbook.operators.keys import IdMaps, assign_ids, id_map
from tillbook.operators.verdicts import INSERTED, MATCHED, REJECTED, has_outcome
from tillbook.plans.loading import rules
from tillbook.plans.loading.rejects import (
    read_rejects,
    build_reject_rows,
    write_rejects,
)
from tillbook.plans.maintenance.totals import write_order_totals
from tillbook.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PARENT_TABLES,
    PAYMENTS,
    PRODUCTS,
    TABLES,
    Table,
)
from tillbook.session import background
from tillbook.sources import files
from tillbook.sources.feeds import FeedFolder
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.store import Changes, Step, Store, Written

logger = logging.getLogger(__name__)

# Load time for jobs that run on a fork of the store, fixed to make their results reproducible.
TRIAL_LOAD_TIME = datetime(2027, 1, 1, tzinfo=UTC)

type Feeds = Callable[[Table], DataFrame]


class Stage(IntEnum):
    """The stages of a load, in execution order."""

    CUSTOMERS = 0
    PRODUCTS = 1
    ORDERS = 2
    ORDER_ITEMS = 3
    ORDER_TOTALS = 4
    PAYMENTS = 5

    @classmethod
    def of(cls, table: Table) -> "Stage":
        """Return the stage that loads the table's feed."""
        return cls[table.name.upper()]

    @property
    def table(self) -> Table | None:
        """The table whose feed this stage loads, if any."""
        return next((table for table in TABLES if Stage.of(table) is self), None)


def check_feed(
    table: Table, feed: DataFrame, load_time: datetime, time_zone: str = "UTC"
) -> DataFrame:
    """Parse the table's feed and apply its row-level validation rules."""
    validators = {
        CUSTOMERS: rules.check_customers,
        PRODUCTS: partial(rules.check_products, load_time=load_time),
        ORDERS: rules.check_orders,
        ORDER_ITEMS: rules.check_order_items,
        PAYMENTS: rules.check_payments,
    }
    return validators[table](feed, time_zone=time_zone)


def drop_unused_raw_numbers(table: Table, validated_df: DataFrame) -> DataFrame:
    """Drop the wide numeric ``sent_*`` columns that no rule reads after :func:`check_feed`."""
    required_columns = {
        *(f"sent_{key.column}" for key in table.foreign_keys),
        *rules.PAYMENT_KEY,
    }
    return validated_df.drop(
        *({f"sent_{name}" for name in table.columns} - required_columns)
    )


def decide_feed(
    table: Table,
    validated_df: DataFrame,
    store: Store,
    id_maps: IdMaps,
    *,
    known_orders: bool = False,
) -> DataFrame:
    """Apply the table's matching, deduplication and foreign key rules.

    Set ``known_orders`` if ``id_maps`` may resolve to previously stored orders.
    """
    stored_df = store.read(table) if known_orders or not table.foreign_keys else None
    handlers = {
        CUSTOMERS: lambda: rules.decide_customers(validated_df, stored_df),
        PRODUCTS: lambda: rules.decide_products(validated_df, stored_df),
        ORDERS: lambda: rules.decide_orders(validated_df, id_maps),
        ORDER_ITEMS: lambda: rules.decide_order_items(validated_df, id_maps, stored_df),
        PAYMENTS: lambda: rules.decide_payments(validated_df, id_maps, stored_df),
    }
    return handlers[table]()


def write_outcomes(
    store: Store, table: Table, outcomes_df: DataFrame, key_columns: Sequence[str] = ()
) -> Written:
    """Write each feed row's outcome, id and values, plus any ``key_columns`` later batches need.

    The output is partitioned by outcome. The inserted partition can be appended to the table
    without being rewritten, and each stored row retains its source line number for lineage.
    """
    audit_columns = ["line_no", "raw_id", "outcome", "reason", "misfit"]
    return store.write(
        table,
        outcomes_df.select(*table.columns, *audit_columns, *key_columns),
        "outcome",
    )


def compute_control_totals(store: Store) -> DataFrame:
    """Return each table's ``stored_rows``, ``max_id`` and ``money_sum`` for load reconciliation."""
    return union_all(
        store.read(table).agg(
            F.lit(table.name).alias("source_table"),
            F.count("*").alias("stored_rows"),
            F.max("id").alias("max_id"),
            (F.sum(table.money) if table.money else F.lit(None))
            .cast(MONEY)
            .alias("money_sum"),
        )
        for table in TABLES
    )


@dataclass(frozen=True)
class Load:
    """A resumable load of one delivery into a store.

    Each stage commits its new rows, outcomes and id map atomically. A ``Load`` keeps no progress
    in memory, so another instance with the same ``run_id`` resumes where this one stopped.

    Attributes:
        time_zone: Time zone for feed timestamps without a UTC offset.
        borrowed_ids: Id maps from an earlier load, for parent feeds missing from this delivery.
    """

    store: Store
    load_time: datetime
    run_id: str = field(default_factory=lambda: files.generate_unique_name("load"))
    time_zone: str = "UTC"
    borrowed_ids: Mapping[Table, DataFrame] = field(default_factory=dict)

    def run(self, read_feed: Feeds, stages: Iterable[Stage] = Stage) -> None:
        """Run the given stages, skipping any that have already finished.

        Feeds are parsed concurrently. Stages commit in order, but each proceeds as soon as its
        inputs are committed. If a feed cannot be opened or a stage fails, earlier stages still
        commit and write their rejects, and the error is raised.
        """
        read_validated = cache(lambda table: self.check(table, read_feed(table)))
        stage_futures: dict[Stage, Future] = {}

        def write_stage_rejects(stage: Stage) -> None:
            stage_futures[stage].result()
            if stage.table:
                self.write_rejects(stage.table, read_validated)

        with scratch_scope(self.store.spark), background(self.store.spark) as submit:
            for stage in sorted(stages):
                stage_futures[stage] = submit(
                    self._run_stage, stage, read_validated, dict(stage_futures)
                )
            for future in [
                submit(write_stage_rejects, stage) for stage in stage_futures
            ]:
                if error := future.exception():
                    error.add_note(
                        f"Run the load again with run id {self.run_id} to finish it."
                    )
                    raise error

    def is_finished(self, stage: Stage) -> bool:
        """Return whether the load has progressed past the stage."""
        return self.store.is_done(self._step(stage))

    def check(self, table: Table, feed: DataFrame) -> DataFrame:
        """Validate the feed with :func:`check_feed`. No other step reads the raw feed."""
        return check_feed(table, feed, self.load_time, self.time_zone)

    def decide(
        self, table: Table, validated_df: DataFrame, id_maps: IdMaps | None = None
    ) -> DataFrame:
        """Assign an outcome to each row of a validated feed, using this load's id maps by default."""
        id_maps = id_maps or self.id_map
        return decide_feed(
            table,
            validated_df,
            self.store,
            id_maps,
            known_orders=self._has_known_orders(),
        )

    def number(
        self, table: Table, validated_df: DataFrame, id_maps: IdMaps
    ) -> DataFrame:
        """Assign an outcome and an id to each row of a validated feed."""
        with background(self.store.spark) as submit:
            max_id_future = submit(self.store.highest_id, table)
            outcomes_df = self.decide(table, validated_df, id_maps)
        return assign_ids(outcomes_df, max_id_future.result())

    def map_ids(self, outcomes_df: DataFrame) -> DataFrame:
        """Map each ``raw_id`` of a parent feed to the ``stored_id`` that foreign keys resolve to."""
        return id_map(outcomes_df)

    def write(self, table: Table, outcomes_df: DataFrame) -> dict[Table | str, Written]:
        """Write the data a stage appends: new rows, outcomes and, for a parent table, the id map."""
        written = write_outcomes(self.store, table, outcomes_df)
        appends = {
            table: written.part(INSERTED),
            self._side_table(table, "outcomes"): written,
        }
        if table in PARENT_TABLES:
            id_map_table = self._side_table(table, "ids")
            appends[id_map_table] = self.store.write(
                id_map_table, self.map_ids(self.store.read(written))
            )
        return appends

    def finish(
        self, stage: Stage, append: Changes, replace: Changes | None = None
    ) -> None:
        """Atomically commit the stage's changes and mark it as finished."""
        self.store.commit(append=append, replace=replace, step=self._step(stage))
        logger.info("%s: finished %s", self.run_id, stage.name.lower())

    def loaded_tables(self) -> list[Table]:
        """Return the tables whose feeds this load has committed."""
        return [
            table
            for table in TABLES
            if self._side_table(table, "outcomes") in self.store
        ]

    def outcomes(self, table: Table) -> DataFrame:
        """Read the rows that :func:`write_outcomes` wrote for a loaded feed."""
        return self.store.read(self._side_table(table, "outcomes"))

    def fates(self) -> DataFrame:
        """Return the ``outcome``, ``reason`` and ``stored_id`` of every row in the loaded feeds."""
        column_exprs = ("line_no", "outcome", "reason", "id AS stored_id")
        return union_all(
            self.outcomes(table).selectExpr(
                f"'{table.name}' AS source_table", *column_exprs
            )
            for table in self.loaded_tables()
        )

    def id_map(self, table: Table) -> DataFrame:
        """Return the mapping from source ids to stored ids for a loaded parent feed."""
        if table in self.borrowed_ids:
            return self.borrowed_ids[table]
        return self.store.read(self._side_table(table, "ids"))

    def inserted(self, table: Table) -> DataFrame:
        """Return the rows this load appended to the table, with their ``line_no``."""
        return self.store.read(self._part(table, INSERTED)).select(
            "line_no", *table.columns
        )

    @property
    def rejects_folder(self) -> str:
        """The reject output folder, with one subfolder for each feed that has rejects."""
        return f"{self.store.root}/rejects/{self.run_id}"

    def write_rejects(self, table: Table, read_validated: Feeds) -> None:
        """Write a loaded feed's rejects, if any, unless an earlier attempt already wrote them."""
        rejected = self._part(table, REJECTED)
        path = f"{self.rejects_folder}/{table.name}"
        if rejected.folders and not files.exists(self.store.spark, path):
            write_rejects(
                build_reject_rows(
                    read_validated(table), self.store.read(rejected), table
                ),
                path,
            )

    def rejects(self, *tables: Table) -> DataFrame:
        """Read the reject output for ``tables``, or for all feeds if none are given."""
        return read_rejects(
            self.store.spark, self.rejects_folder, *(t.name for t in tables)
        )

    def summary(self) -> DataFrame:
        """Return each table's feed row counts by outcome, joined to :func:`compute_control_totals`."""
        counts_df = union_all(
            self.outcomes(table).select(
                F.lit(table.name).alias("source_table"), "outcome"
            )
            for table in self.loaded_tables()
        )
        outcomes = [INSERTED, MATCHED, REJECTED]
        counts_df = counts_df.groupBy("source_table").agg(
            F.count("*").alias("feed_rows"),
            *(F.count_if(has_outcome(outcome)).alias(outcome) for outcome in outcomes),
        )
        summary_df = counts_df.join(
            compute_control_totals(self.store), "source_table", "right"
        )
        return summary_df.fillna(0, ["feed_rows", *outcomes])

    def _run_stage(
        self,
        stage: Stage,
        read_validated: Feeds,
        upstream_futures: Mapping[Stage, Future],
    ) -> None:
        def wait_for(*required_stages: Stage) -> None:
            """Wait for the given stages. Also raise if any other upstream stage has already failed."""
            for upstream_stage, future in upstream_futures.items():
                if upstream_stage in required_stages or future.done():
                    future.result()

        def get_id_map(parent: Table) -> DataFrame:
            wait_for(Stage.of(parent))
            return self.id_map(parent)

        if self.is_finished(stage):
            return
        if table := stage.table:
            validated_df = drop_unused_raw_numbers(table, read_validated(table))
            append = self.write(table, self.number(table, validated_df, get_id_map))
            replace = {}
        else:
            wait_for(Stage.ORDER_ITEMS)
            append, replace = {}, self._order_totals()
        wait_for(*upstream_futures)
        self.finish(stage, append, replace)

    def _order_totals(self) -> Changes:
        """Recompute order totals, leaving them all unchanged if no order items were inserted."""
        inserted_items = self._part(ORDER_ITEMS, INSERTED)
        if not inserted_items.folders:
            return {}
        if self._has_known_orders():
            return write_order_totals(self.store)
        inserted_partitions = {
            ORDERS: self._part(ORDERS, INSERTED),
            ORDER_ITEMS: inserted_items,
        }
        return write_order_totals(self.store, inserted_partitions)

    def _has_known_orders(self) -> bool:
        """Return whether order items and payments may reference orders this load did not insert."""
        matched = ORDERS in self.loaded_tables() and self._part(ORDERS, MATCHED).folders
        return ORDERS in self.borrowed_ids or bool(matched)

    def _part(self, table: Table, outcome: str) -> Written:
        return self.store.written(self._side_table(table, "outcomes")).part(outcome)

    def _step(self, stage: Stage) -> Step:
        return Step(self.run_id, stage.value)

    def _side_table(self, table: Table, kind: str) -> str:
        return f"loads/{self.run_id}/{table.name}_{kind}"


def load_feeds(
    spark: SparkSession,
    feed_dir: str,
    store_dir: str,
    load_time: datetime,
    *,
    run_id: str | None = None,
    time_zone: str = "UTC",
    multiline: bool = True,
    stop_after: Stage = Stage.PAYMENTS,
) -> Load:
    """Validate the five feeds in ``feed_dir`` and load the valid rows into the store at ``store_dir``.

    Args:
        load_time: The ``updated_at`` timestamp for new products.
        run_id: Identifies the delivery. Reusing the id of an interrupted load resumes it, and
            reusing that of a finished load is a no-op. With a new id, existing customers and
            products are matched, but orders, order items and payments are inserted again.
        time_zone: Time zone for feed timestamps without a UTC offset.
        multiline: Whether CSV fields may contain line breaks; see :class:`FeedFolder`.
        stop_after: The last stage to run in this call.
    """
    load = Load(
        Store(spark, store_dir),
        load_time,
        run_id or files.generate_unique_name("load"),
        time_zone,
    )
    stages = [stage for stage in Stage if stage <= stop_after]
    load.run(FeedFolder(spark, feed_dir, multiline).read, stages)
    return load
