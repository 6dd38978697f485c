"""Create a store, load feeds into it, report from it, or run any job of the library."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from tillbook import streaming
from tillbook.plans import (
    analytics,
    audits,
    exchange,
    loading,
    maintenance,
    models,
    reports,
)
from tillbook.plans.exchange.generator import (
    FeedRecipe,
    count_feed_rows,
    write_generated_feeds,
)
from tillbook.plans.exchange.transfer import pull_from_database, push_to_database
from tillbook.plans.loading.erasure import erase_customers
from tillbook.plans.loading.opening import initialise_store, read_seed_data
from tillbook.plans.loading.resending import load_feeds_once
from tillbook.plans.loading.run import compute_control_totals, load_feeds
from tillbook.plans.reports.export import export_sales_report
from tillbook.schema import TABLES
from tillbook.session import build_session
from tillbook.sources.database import Database
from tillbook.sources.scratch import output_scope, scratch_scope
from tillbook.sources.store import Store

_PACKAGES = (
    loading,
    reports,
    audits,
    maintenance,
    exchange,
    analytics,
    models,
    streaming,
)
JOBS = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}

# The environment variables for a database login, which keeps it off the command line.
_CREDENTIAL_ENV_VARS = {"user": "TILLBOOK_DB_USER", "password": "TILLBOOK_DB_PASSWORD"}

# How the text of a job's parameter is read, by the parameter's type. Others stay text.
_TYPE_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple[int, ...]: lambda text: tuple(map(int, text.split(","))),
}

_GENERATED_ROW_COUNTS = {"customers": 300, "products": 60, "orders": 500}

type Command = Callable[[SparkSession, argparse.Namespace], None]


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a store, empty or with opening data."""
    rows = read_seed_data(spark, args.opening_data) if args.opening_data else {}
    compute_control_totals(
        initialise_store(spark, rows, args.load_time, args.store)
    ).show()


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write five related CSV feeds of invented data."""
    sizes = (
        (getattr(args, f"{name}_from"), getattr(args, name))
        for name in _GENERATED_ROW_COUNTS
    )
    ids = (range(first, first + count) for first, count in sizes)
    recipe = FeedRecipe(*ids, end=args.end, seed=args.seed)
    count_feed_rows(write_generated_feeds(spark, recipe, args.feeds)).show()


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate five feeds, add what passes to the store and keep the rejects."""
    finished = (load_feeds_once if args.once else load_feeds)(
        spark,
        args.feeds,
        args.store,
        args.load_time,
        run_id=args.run_id,
        time_zone=args.time_zone,
        multiline=args.multiline,
    )
    finished.summary().orderBy("source_table").show()
    print(f"Any rejected rows are in {finished.rejects_folder}")


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the four sales reports to one CSV file."""
    data_rows = export_sales_report(spark, args.store, args.output, args.time_zone)
    print(f"Wrote {data_rows} rows to {args.output}")


def _database(spark: SparkSession, url: str) -> Database:
    return Database(
        spark,
        url,
        {k: os.environ[v] for k, v in _CREDENTIAL_ENV_VARS.items() if v in os.environ},
    )


def push(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the stored rows that a relational database lacks, and update its order totals."""
    push_to_database(Store(spark, args.store), _database(spark, args.jdbc_url))


def pull(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the five tables of a relational database into a new store."""
    compute_control_totals(
        pull_from_database(_database(spark, args.jdbc_url), args.store)
    ).show()


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small appends of each table into files of even size."""
    store = Store(spark, args.store)
    for table in TABLES:
        store.compact(table)


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a store's successor without the personal data of customers inactive since a time."""
    erase_customers(spark, args.store, args.cutoff, args.new_store)
    print(
        f"Use {args.new_store} from now on. {args.store} still holds the data; destroy it."
    )


def _parse_job_parameters(job: Callable, settings: Sequence[str]) -> dict[str, object]:
    """The values of ``name=text`` settings, in the types that the job declares."""
    declared = dict([*inspect.signature(job).parameters.items()][2:])
    values = {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in declared:
            raise SystemExit(
                f"{job.__name__} has no parameter {name}; it has {[*declared]}."
            )
        try:
            values[name] = _TYPE_PARSERS.get(declared[name].annotation, str)(text)
        except ValueError as error:
            raise SystemExit(f"Cannot read {name}: {error}") from None
    return values


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a shop folder, which stays as it is, and show or save the result."""
    job = JOBS[args.job]
    parameters = _parse_job_parameters(job, args.set)
    if "output_dir" in inspect.signature(job).parameters:
        parameters.setdefault("output_dir", args.output_dir)
    with output_scope(args.output_dir):
        result = job(spark, args.shop, **parameters)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action: Command, *positional: str) -> argparse.ArgumentParser:
        summary = action.__doc__
        added = commands.add_parser(action.__name__, help=summary, description=summary)
        added.set_defaults(action=action)
        for name in positional:
            added.add_argument(name)
        return added

    time = {
        "type": datetime.fromisoformat,
        "default": datetime.now(UTC),
        "help": "default: now",
    }

    options = command(init, "store")
    options.add_argument(
        "--opening-data", help="a folder with a <table>.csv for any of the tables"
    )
    options.add_argument("--load-time", **time)

    options = command(generate, "feeds")
    first_ids = {f"{name}-from": 1 for name in _GENERATED_ROW_COUNTS}
    for name, default in (_GENERATED_ROW_COUNTS | first_ids | {"seed": 42}).items():
        options.add_argument(
            f"--{name}", type=int, default=default, help="default: %(default)s"
        )
    options.add_argument("--end", **time)

    options = command(load, "feeds", "store")
    options.add_argument(
        "--run-id", help="names the delivery; repeat it to finish a stopped load"
    )
    options.add_argument(
        "--once", action="store_true", help="add no stored sale a second time"
    )
    options.add_argument("--load-time", **time)
    options.add_argument(
        "--time-zone", default="UTC", help="of feed times that have no offset"
    )
    options.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether fields may hold line breaks; without any, many tasks can read one file",
    )

    options = command(report, "store", "output")
    options.add_argument("--time-zone", default="UTC", help="in which months are cut")

    command(push, "store", "jdbc_url")
    command(pull, "jdbc_url", "store")
    command(compact, "store")

    options = command(erase, "store", "new_store")
    options.add_argument("cutoff", type=datetime.fromisoformat)

    options = command(run)
    options.add_argument(
        "job", choices=sorted(JOBS), metavar="job", help="one of %(choices)s"
    )
    options.add_argument("shop")
    options.add_argument("--output", help="a new folder for the result as Parquet")
    options.add_argument(
        "--output-dir", help="keeps the models, feeds and stores that it writes"
    )
    options.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Its working files are removed when it ends."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        args.action(spark, args)
