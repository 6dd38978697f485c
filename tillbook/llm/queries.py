"""Jobs that run each text operator, with production settings, on a full table of a corpus.

The corpus directory holds ``documents``, ``pages``, ``labels`` and ``benchmark`` as Parquet tables.
The jobs return a compact summary per row; the underlying operators give the texts, spans and files.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import find_contamination
from tillbook.llm.frames import alias_columns, materialise, text_or_empty
from tillbook.llm.jaccard import jaccard_classes
from tillbook.llm.lines import dedup_lines
from tillbook.llm.mixing import cyclic_weights, plan_mix, word_count
from tillbook.llm.pii import HIGH_CONFIDENCE_DETECTORS, find_personal_data
from tillbook.llm.quality import assess_quality
from tillbook.llm.repeats import find_repeats
from tillbook.llm.sharding import assign_shards, stored_size
from tillbook.llm.spans import remove_spans
from tillbook.llm.toxicity import score_toxicity, train_toxicity
from tillbook.llm.warc import read_warc, write_warc
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import new_scratch_path

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def jaccard_join(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (5-word shingles, Jaccard similarity >= 0.8)."""
    return jaccard_classes(read_table(spark, corpus_dir, "documents"))


def warc_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and report each page's payload and record type.

    A revisit record reports the payload and page id of the response that it refers to.
    """
    warc_dir = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, corpus_dir, "pages"), warc_dir, datetime.now(UTC))
    summary_cols = alias_columns(
        page_id=F.col("headers")["warc-page-id"].cast("bigint"),
        payload_bytes=F.octet_length("payload").cast("bigint"),
        payload_digest=F.sha1("payload"),
        response_id=F.coalesce("refers_to", "record_id"),
    )
    records = materialise(
        read_warc(spark, warc_dir).select(*summary_cols, "record_type")
    )
    responses = records.filter("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_df = lookup(revisits, originals, ["response_id"])
    return responses.unionByName(resolved_df, allowMissingColumns=True).drop(
        "response_id"
    )


def toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% ``held_out`` fold."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    scored_df = score_toxicity(docs, train_toxicity(docs, labels.filter(fold != 2)))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "score", predicted
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, formatted as ``kind:start:end``.

    Emails, IP addresses, cards and international phone numbers also get per-kind counts and a
    combined digest.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    base_kinds = [detector.kind for detector in HIGH_CONFIDENCE_DETECTORS]
    return find_personal_data(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        *alias_columns(
            base_sha256=F.sha2(format_spans(filter_spans(*base_kinds)), 256),
            spans=format_spans(F.col("spans")),
        ),
    )


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to one of eight shards that are contiguous by id and balanced by bytes.

    ``grown_shard`` is null: adding a shard moves every boundary, so assignments are not stable.
    """
    checksum = F.crc32(text_or_empty("text").cast("binary"))
    docs = read_table(spark, corpus_dir, "documents")
    sizes_df = materialise(
        docs.select("doc_id", *alias_columns(size=stored_size(), text_crc32=checksum))
    )
    sharded_df = assign_shards(
        sizes_df, SHARDS, size=F.col("size"), order_by=["doc_id", "text_crc32"]
    )
    strategy, grown_shard = alias_columns(
        law=F.lit("bytes"), grown_shard=F.lit(None).cast("int")
    )
    return sharded_df.select(*sizes_df.columns, strategy, "shard", "slot", grown_shard)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized data mix of at most 3 epochs."""
    docs = read_table(spark, corpus_dir, "documents")
    sizes_df = materialise(docs.select("doc_id", "source", word_count().alias("size")))
    plan_df = plan_mix(
        sizes_df, cyclic_weights(sizes_df, SOURCE_WEIGHTS), size=F.col("size")
    )
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's statistics and quality filter result within its language and source."""
    return assess_quality(read_table(spark, corpus_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", F.round("distance", 3).alias("distance")),
    )


def decontamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarise each document's word 10-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    summary_cols = alias_columns(
        n_items=F.size("items").cast("bigint"),
        items_sha256=F.sha2(F.array_join("items", ","), 256),
        contaminated=F.col("n_hit") > 0,
    )
    contamination_df = find_contamination(docs.select("doc_id", "text"), benchmark)
    return contamination_df.select("doc_id", "n_words", "n_hit", *summary_cols)


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in an earlier document."""
    repeats_df = find_repeats(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    zero = F.lit(0).cast("bigint")
    summary_cols = alias_columns(
        n_bytes=F.octet_length(text_or_empty("text")).cast("bigint"),
        n_removed=F.aggregate(
            "spans", zero, lambda total, s: total + s["end"] - s["start"]
        ),
        n_spans=F.size("spans").cast("bigint"),
        kept_sha256=F.sha2(remove_spans(text_or_empty("text"), F.col("spans")), 256),
    )
    return repeats_df.select("doc_id", *summary_cols)


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduped_df = dedup_lines(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    n_removed = F.size("removed").cast("bigint").alias("n_removed")
    return deduped_df.select(
        "doc_id", n_removed, F.array_join("removed", ",").alias("removed"), "text"
    )
