"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes a SparkSession, the previous stage's output, and the corpus directory.
All but the last preserve the input columns. See each operator's documentation for how it handles
nulls, empty texts, ties, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.frames import materialise, unwrap_row, wrap_row
from tillbook.llm.jaccard import drop_near_duplicates
from tillbook.llm.mixing import cyclic_weights, plan_mix, repeat_rows, word_count
from tillbook.llm.quality import drop_low_quality
from tillbook.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table
from tillbook.llm.sharding import assign_shards


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outliers for their language and source."""
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item. Keep those with no words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row 0 to 3 times to match the source weights. Null counts as a source."""
    wrapped_df = wrap_row(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), words=word_count()
    )
    mix_plan_df = plan_mix(
        wrapped_df, cyclic_weights(docs, SOURCE_WEIGHTS), size=F.col("words")
    )
    return unwrap_row(repeat_rows(mix_plan_df))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, duplicates included, a unique (``shard``, ``slot``), balanced by bytes."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output to disk."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
