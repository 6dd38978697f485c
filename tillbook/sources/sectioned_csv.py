"""A single CSV file containing several small titled tables, for viewing in a spreadsheet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.csv_text import join_fields, split_terminated_records
from tillbook.operators.joins import union_all
from tillbook.sources import files


@dataclass(frozen=True)
class Section:
    """A titled summary table. The 1-based ``place`` column sorts ``rows`` and is not written."""

    title: str
    rows: DataFrame


def _build_section_records(section_no: int, section: Section) -> DataFrame:
    columns = section.rows.drop("place").columns
    layout_records = {-1: f"# {section.title}", 0: ",".join(columns), 2**31 - 1: ""}
    layout_df = section.rows.sparkSession.tvf.explode(
        F.create_map(
            *(F.lit(part) for entry in layout_records.items() for part in entry)
        )
    )
    data_df = section.rows.select(
        "place", join_fields(map(F.col, columns)), F.lit(True)
    )
    records_df = data_df.union(layout_df.withColumn("is_data", F.lit(False)))
    return records_df.toDF("place", "record", "is_data").withColumn(
        "section", F.lit(section_no)
    )


def write_sections(sections: Sequence[Section], path: str) -> int:
    """Write the sections to a single file at ``path`` and return the number of data rows.

    Each section consists of ``# title``, a header, its rows and a blank line. An existing file is
    replaced only after the new one is fully written.
    """
    spark = sections[0].rows.sparkSession
    observation = Observation()
    records_df = (
        union_all(
            _build_section_records(i, section) for i, section in enumerate(sections)
        )
        .repartition(1)
        .observe(observation, F.count_if("is_data").alias("data_rows"))
        .sortWithinPartitions("section", "place")
    )
    staging_path = files.make_staging_path(path)
    records_df.select("record").write.text(staging_path, compression="none")
    (part_file,) = files.list_names(spark, staging_path)
    # Delete the checksum, or it would move with the file and go stale when the report is edited.
    fs, checksum_path = files.get_fs_and_path(spark, f"{staging_path}/.{part_file}.crc")
    fs.delete(checksum_path, False)
    files.atomic_rename(spark, f"{staging_path}/{part_file}", path, replace=True)
    _, staging_hadoop_path = files.get_fs_and_path(spark, staging_path)
    fs.delete(staging_hadoop_path, True)
    return observation.get["data_rows"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records as strings with a 1-based ``record_no``, preserving quoted line breaks."""
    text_df = spark.read.text(path, wholetext=True)
    records_df = text_df.select(F.posexplode(split_terminated_records(F.col("value"))))
    return records_df.select(
        (F.col("pos") + 1).cast("bigint").alias("record_no"),
        F.col("col").alias("record"),
    )
