"""Data quality checks on the raw feeds before loading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.address import address_parts, json_kind
from tillbook.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    utc_day,
    whole_seconds,
)
from tillbook.functions.parsing import parse_integer, parse_number, parse_timestamp
from tillbook.functions.text import normalised, null_if_empty, stripped
from tillbook.operators.constraints import feed_violation, parse_feed
from tillbook.operators.joins import union_all
from tillbook.operators.ordered import max_before, with_window_measures
from tillbook.schema import (
    CUSTOMERS,
    FOREIGN_KEYS,
    ORDER_ITEMS,
    ORDERS,
    TABLES,
    ForeignKey,
    Table,
)
from tillbook.sources.feeds import FeedFolder

# A frequent-items sketch tracking k items has a count error of at most about 3.5 / k of all rows.
_MAX_TRACKED_KEYS = 10_000


def _source_table_column(table: Table) -> Column:
    return F.lit(table.name).alias("source_table")


def audit_feed_values(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Find feed values that violate a not-null, type or value constraint of their target column."""
    feeds = FeedFolder(spark, shop_dir)

    def check_values(table: Table) -> DataFrame:
        checks = (
            F.struct(
                F.lit(field.name).alias("column_name"),
                feed_violation(field).alias("violation"),
                F.col("raw")[field.name].alias("raw_value"),
            )
            for field in table.values
        )
        parsed = parse_feed(feeds.read(table), table)
        return parsed.select(
            _source_table_column(table), "line_no", F.inline(F.array(*checks))
        )

    return union_all(map(check_values, TABLES)).filter(F.col("violation").isNotNull())


def _unique_keys(table: Table) -> dict[str, Column]:
    """Return the table's unique keys as string columns, null where a key cannot be parsed."""
    keys = {"id": parse_integer("id").cast("string")}
    if table is CUSTOMERS:
        keys["email"] = null_if_empty(normalised("email"))
    if table is ORDER_ITEMS:
        order, product = (
            parse_integer(name).cast("string") for name in ORDER_ITEMS.unique
        )
        keys["order_product"] = F.concat(order, F.lit(","), product)
    return keys


def audit_feed_keys(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Find duplicate ids, emails and order-product pairs within each feed."""
    feeds = FeedFolder(spark, shop_dir)

    def unpivot_keys(table: Table) -> DataFrame:
        key_cols = [key.alias(name) for name, key in _unique_keys(table).items()]
        id_cols = [_source_table_column(table), "line_no"]
        return feeds.read(table).unpivot(id_cols, key_cols, "key_name", "key_value")

    return (
        union_all(map(unpivot_keys, TABLES))
        .dropna(subset=["key_value"])
        .groupBy("source_table", "key_name", "key_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .filter(F.col("row_count") > 1)
    )


def audit_feed_references(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Find foreign key values that have no matching id in the parent feed."""
    feeds = {table: FeedFolder(spark, shop_dir).read(table) for table in TABLES}

    def find_orphan_keys(child: Table, key: ForeignKey) -> DataFrame:
        refs = feeds[child].groupBy(parse_integer(key.column).alias("parent_id"))
        refs = refs.agg(
            F.count("*").alias("row_count"), F.min("line_no").alias("first_line_no")
        )
        parent_ids = (
            feeds[key.parent].select(parse_integer("id").alias("parent_id")).distinct()
        )
        return (
            refs.dropna(subset=["parent_id"])
            .join(parent_ids, "parent_id", "left_anti")
            .select(
                _source_table_column(child), F.lit(key.column).alias("column_name"), "*"
            )
        )

    return union_all(find_orphan_keys(child, key) for child, key in FOREIGN_KEYS)


def feed_profile(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Profile each feed column with counts of missing, blank, parseable and distinct values."""
    feeds = FeedFolder(spark, shop_dir)
    field_key = ["source_table", "column_name"]
    # Pre-aggregate so that each distinct value is checked only once.
    value_counts = (
        union_all(
            feeds.read(table).unpivot(
                [_source_table_column(table)], table.columns, "column_name", "value"
            )
            for table in TABLES
        )
        .groupBy(*field_key, "value")
        .count()
    )
    # Ensure the columns of an empty feed still appear in the profile.
    all_fields = union_all(
        spark.tvf.explode(F.lit(table.columns))
        .select(_source_table_column(table), "col")
        .toDF(*field_key)
        for table in TABLES
    )

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    return (
        union_all([value_counts, all_fields])
        .groupBy(*field_key)
        .agg(
            count_rows_where(F.lit(True)).alias("row_count"),
            count_rows_where(F.col("value").isNull()).alias("missing_count"),
            count_rows_where(stripped("value") == "").alias("blank_count"),
            count_rows_where(parse_number("value").isNotNull()).alias("number_count"),
            count_rows_where(parse_timestamp("value").isNotNull()).alias("time_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def approx_heavy_feed_keys(
    spark: SparkSession, shop_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate heavy hitters: foreign key values found in at least ``share`` of a feed's rows.

    Each feed is scanned once into fixed-size sketches, and no rows are shuffled. The threshold is
    25% below ``share`` so that sketch error cannot cause false negatives.
    """
    feeds = FeedFolder(spark, shop_dir)
    threshold = 0.75 * share
    k = int(1 / threshold) + 1

    def sketch_column(column: str) -> Column:
        max_tracked = F.lit(max(_MAX_TRACKED_KEYS, 20 * k))
        return F.struct(
            F.lit(column).alias("column_name"),
            F.call_function("approx_top_k", F.col(column), F.lit(k), max_tracked).alias(
                "top"
            ),
            F.count(column).alias("readable_rows"),
        )

    def sketch_foreign_keys(table: Table) -> DataFrame:
        columns = [key.column for key in table.foreign_keys]
        ids = feeds.read(table).select(
            *(parse_integer(name).alias(name) for name in columns)
        )
        summary = ids.agg(F.array(*map(sketch_column, columns)).alias("sketches"))
        return summary.select(_source_table_column(table), F.inline("sketches"))

    return (
        union_all(sketch_foreign_keys(table) for table in TABLES if table.foreign_keys)
        .select("source_table", "column_name", F.inline("top"), "readable_rows")
        .withColumnsRenamed({"item": "raw_id", "count": "estimated_rows"})
        .filter(F.col("raw_id").isNotNull())
        .filter(F.col("estimated_rows") >= threshold * F.col("readable_rows"))
    )


def parse_addresses(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Parse each feed customer's address into columns, with its JSON type in ``kind``."""
    address = F.col("address")
    return (
        FeedFolder(spark, shop_dir)
        .read(CUSTOMERS)
        .withColumn("kind", json_kind(address))
        .withColumn("parts", F.when(F.col("kind") == "object", address_parts(address)))
        .select("line_no", "kind", "parts.*")
    )


def late_feed_orders(
    spark: SparkSession, shop_dir: str, late_after_hours: int = 24
) -> DataFrame:
    """Summarise daily order lateness, relative to the latest order time on preceding feed rows."""
    feed = FeedFolder(spark, shop_dir).read(ORDERS)
    orders = feed.select("line_no", parse_timestamp("order_date").alias("time"))
    orders = with_window_measures(
        orders, [], ["line_no"], newest=max_before(F.col("time"))
    )
    delay = F.greatest(micros_between("time", "newest"), F.lit(0))
    is_late = delay > late_after_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    return (
        orders.filter(F.col("time").isNotNull())
        .groupBy(utc_day("time").alias("order_day"))
        .agg(
            F.count("*").alias("order_rows"),
            F.count_if(is_late).alias("late_rows"),
            whole_seconds(F.max(delay)).alias("max_delay_seconds"),
        )
    )
