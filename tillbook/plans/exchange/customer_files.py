"""Ingest customer CSV files from branches, stored one per table row, each with its own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.csv_text import split_fields, split_records
from tillbook.functions.text import null_if_missing
from tillbook.operators.ordered import number_rows
from tillbook.plans.loading.run import TRIAL_LOAD_TIME, Load, Stage
from tillbook.schema import CUSTOMERS
from tillbook.sources.csv_files import write_csv
from tillbook.sources.scratch import materialize, new_output_path
from tillbook.sources.store import Store

FILES_SCHEMA = "file_id bigint, file_name string, csv_text string"


def parse_customer_files(files: DataFrame) -> DataFrame:
    """Return one row per CSV data record: its file, ``record_no``, raw text and customer fields.

    Fields are matched by header name and are null if missing from the header or a short record.
    A record with more fields than its header is flagged ``malformed``, and all its fields are null.
    """
    records = F.col("records")
    positions = F.transform(
        F.lit(CUSTOMERS.columns),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    parsed = (
        files.select(
            "file_id", "file_name", split_records(F.col("csv_text")).alias("records")
        )
        .withColumn("header", split_fields(F.get(records, 0)))
        .withColumns({"positions": positions, "width": F.size("header")})
        .select(
            "file_id",
            "file_name",
            "positions",
            "width",
            F.posexplode(records).alias("record_no", "record"),
        )
        .filter(F.col("record_no") > 0)
        # Rebalance so that the records of one very large file can be parsed in parallel.
        .hint("rebalance")
        .withColumn("fields", split_fields(F.col("record")))
        .withColumn("malformed", F.size("fields") > F.col("width"))
    )
    field_exprs = {
        name: F.when(~F.col("malformed"), F.get("fields", F.col("positions")[index]))
        for index, name in enumerate(CUSTOMERS.columns)
    }
    return parsed.withColumns(field_exprs).select(
        "file_id",
        "file_name",
        F.col("record_no").cast("bigint"),
        "record",
        "malformed",
        *map(null_if_missing, field_exprs),
    )


def ingest_customer_files(
    spark: SparkSession, shop_dir: str, quarantine_dir: str
) -> DataFrame:
    """Parse ``customer_files`` and write malformed records as CSV to ``quarantine_dir``."""
    files = spark.read.schema(FILES_SCHEMA).parquet(
        f"{shop_dir}/customer_files.parquet"
    )
    records = materialize(parse_customer_files(files))
    malformed = records.filter("malformed").select(
        "file_id", "file_name", "record_no", "record"
    )
    write_csv(malformed, quarantine_dir)
    return records.drop("file_name", "record")


def read_customer_files(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Read the customer files as feed rows, keyed by file id and record number."""
    return ingest_customer_files(spark, shop_dir, new_output_path(spark, "malformed"))


def load_customer_files(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Load the customer files as one feed and return the outcome of each well-formed record."""
    store = Store(spark, shop_dir).fork(CUSTOMERS)
    records = ingest_customer_files(spark, shop_dir, f"{store.root}/malformed")
    record_key = ["file_id", "record_no"]
    feed = number_rows(records.filter(~F.col("malformed")), record_key, "line_no")
    load = Load(store, TRIAL_LOAD_TIME)
    load.run(lambda _: feed, [Stage.CUSTOMERS])
    outcomes = feed.select("line_no", *record_key).join(
        load.outcomes(CUSTOMERS), "line_no"
    )
    return outcomes.select(
        *record_key, "outcome", "reason", F.col("id").alias("customer_id")
    )
