"""Near-duplicate document detection using a grouped prefix-filter join on word shingle sets.

The join follows Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins" (2012). With shingles
ordered rarest first, two similar sets must share one in their prefixes. Sets with the same size and
prefix form a group; pairs of groups are filtered, and only those that pass are expanded into their
members and verified.

Member pairs are never materialised as rows. Members are partitioned into blocks of bounded size,
with similar members co-located. Each block pair (a tile) that contains a candidate is one small
unit of work, which returns a link count and a component for each of its members. When only
components are needed, members that are known to be connected are not compared.
"""

from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import (
    alias_columns,
    materialise,
    materialise_step,
    unwrap_row,
    integer_divide,
    wrap_row,
)
from tillbook.llm.prefix_sums import with_prefix_sums
from tillbook.llm.shingles import shingle_sets
from tillbook.llm.tiles import meets_threshold, join_tile
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup
from tillbook.operators.sieve import sparse_lookup
from tillbook.session import shuffle_partitions

_BLOCK_MEMBERS = 1024


class _JoinConfig(NamedTuple):
    threshold: Fraction
    block_shingles: int
    count_links: bool


def _digest(*values: Column) -> Column:
    """Return a 128-bit hash of the values."""
    return F.struct(
        *alias_columns(high=F.xxhash64(*values), low=F.xxhash64(F.lit(1), *values))
    )


def _shared_shingle_profiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``shared`` shingles, rarest first, of each distinct set that has enough to match.

    A shingle unique to one set only affects that set's size. Sets that differ in nothing else, such
    as instances of a template, have the same ``profile`` and are joined as a single member.
    """
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    frequencies = materialise(postings.groupBy("shingle").count().filter("count > 1"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    postings_by_set = (
        postings.join(frequencies, "shingle").repartition("set_id").groupBy("set_id")
    )
    shared_count = F.size("shared")
    return (
        postings_by_set.agg(rarest_first.alias("shared"))
        .join(sets.select("set_id", "size", "copies"), "set_id")
        .filter(meets_threshold(shared_count, F.col("size"), shared_count, threshold))
        .withColumn("profile", _digest(F.col("size"), F.col("shared")))
    )


def _assign_blocks(
    members: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Add each member's ``block``, its ``prefix_length`` and its ``group`` within that block.

    Similar sets usually have the same minimum hash, so sorting by it puts them in the same block.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_overlap = integer_divide(
        F.col("size") * numerator + denominator - 1, denominator
    )
    prefix_length = (F.size("shared") - min_overlap + 1).cast("int")
    annotated = members.withColumns(
        {
            "prefix_length": prefix_length,
            "prefix": F.xxhash64("size", F.slice("shared", 1, prefix_length)),
            "anchor": F.array_min("shared"),
            "bulk": F.greatest(
                F.size("shared"), F.lit(block_shingles // _BLOCK_MEMBERS)
            ),
        }
    )
    sort_keys = ["anchor", "size", "prefix", "member"]
    offsets = with_prefix_sums(
        annotated.select(*sort_keys, "bulk"), sort_keys, offset=F.col("bulk")
    )
    block = integer_divide(
        2 * F.col("offset") + F.col("bulk"), 2 * block_shingles
    ).alias("block")
    block_members = annotated.join(offsets.select("member", block), "member")
    return block_members.withColumn("group", F.xxhash64("block", "prefix"))


def _probe_groups(block_members: DataFrame) -> DataFrame:
    """Return one row per ``group`` and ``circle``, for prefix shingles that span multiple blocks.

    ``circle`` is a hash of the shingle's block set: the blocks that have it in a prefix. Shingles
    of a large cluster all have the same block set, so they collapse into one join key. ``rest`` is
    an upper bound on the group's overlap, counted from the first of those shingles.
    """
    prefixes = block_members.select(
        *("group", "block", "size"),
        *alias_columns(
            length=F.size("shared"), prefix=F.slice("shared", 1, F.col("prefix_length"))
        ),
    )
    postings = prefixes.select("*", F.posexplode("prefix").alias("place", "shingle"))
    aggregates = alias_columns(
        circle=F.bit_xor(F.xxhash64("block")), blocks=F.count("*")
    )
    block_sets = (
        postings.select("shingle", "block")
        .distinct()
        .groupBy("shingle")
        .agg(*aggregates)
    )
    return (
        postings.join(materialise(block_sets.filter("blocks > 1")), "shingle")
        .groupBy("circle", "blocks", "group", "block", "size")
        .agg(F.max(F.expr("length - place")).alias("rest"))
    )


def _with_most_common_label(probes: DataFrame, label: str) -> DataFrame:
    """Add ``largest``, the most frequent value of ``label`` within each block set (``circle``)."""
    label_counts = probes.groupBy("circle", label).count().groupBy("circle")
    most_common = F.max(F.struct("count", label))[label].alias("largest")
    return lookup(probes, label_counts.agg(most_common), ["circle"])


def _candidate_blocks(
    probes: DataFrame, label_expr: str, threshold: Fraction
) -> DataFrame:
    """Find each ``other`` block where a group may have a match with a different ``label_expr`` value."""
    labelled = probes.withColumn("camp", F.expr(label_expr))
    # Best-case size and overlap bounds for each label in a block.
    bounds = materialise(
        labelled.groupBy(
            "circle", *alias_columns(other_camp=F.col("camp"), other=F.col("block"))
        ).agg(*alias_columns(other_size=F.min("size"), other_rest=F.max("rest")))
    )
    labels = bounds.select("circle", F.col("other_camp").alias("camp")).distinct()
    other_bounds = bounds.join(labels, "circle").filter("camp <> other_camp")
    may_match = meets_threshold(
        F.least("rest", "other_rest"), F.col("size"), F.col("other_size"), threshold
    )
    candidates = labelled.join(other_bounds, ["circle", "camp"]).filter(
        may_match & F.expr("block <> other")
    )
    return candidates.select("group", "block", "other")


def _verify_candidates(
    block_members: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Run :func:`~tillbook.llm.tiles.join_tile` on the candidate groups of each block pair."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return join_tile(pa.concat_batches(tile.to_batches()), threshold)

    tile_keys = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    return materialise(
        block_members.join(candidates.withColumns(tile_keys), ["block", "group"])
        # Tiles are compute-heavy for their size in bytes, so Spark must not coalesce partitions.
        .repartition(shuffle_partitions(block_members.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(verify_tile, "member bigint, component bigint, links bigint")
    )


def _merge_tile_components(tile_results: DataFrame) -> DataFrame:
    """Merge per-tile results into each member's global ``component`` and total ``links``."""
    components = connected_components(tile_results.select("member", "component")).toDF(
        "member", "lowest"
    )
    totals = tile_results.groupBy("member").agg(F.sum("links").alias("links"))
    component = F.coalesce("lowest", "member").alias("component")
    return totals.join(components, "member", "left").select(
        "member", component, "links"
    )


def _linked_members(members: DataFrame, config: _JoinConfig) -> DataFrame:
    """Return each linked ``member`` with its ``component`` and its count of ``links`` to documents.

    Counting links requires every pair of blocks in a block set. Otherwise, blocks are first compared
    only with the set's largest block, which connects a cluster of any size. A second pass then
    probes only from members outside the set's largest component. In that mode, ``links`` covers
    only the pairs that were compared.
    """
    block_members = materialise(
        _assign_blocks(members, config.threshold, config.block_shingles)
    )
    probes = materialise(_probe_groups(block_members))
    if config.count_links:
        candidates = _candidate_blocks(probes, "block", config.threshold)
    else:
        candidates = _candidate_blocks(
            materialise(_with_most_common_label(probes, "block")),
            "block = largest",
            config.threshold,
        )
    candidates = candidates.union(
        block_members.select("group", "block", "block")
    ).distinct()
    linked = _merge_tile_components(
        _verify_candidates(block_members, candidates, config.threshold)
    )
    unresolved = probes.filter("blocks > 2")
    if config.count_links or unresolved.isEmpty():
        return linked

    labels = block_members.join(linked, "member", "left").selectExpr(
        "block", "group", "coalesce(component, member) AS component"
    )
    labelled = _with_most_common_label(
        materialise(unresolved.join(labels, ["block", "group"])), "component"
    )
    label_expr = "if(component = largest, -1, block)"
    candidates = materialise(
        _candidate_blocks(
            materialise(labelled), label_expr, config.threshold
        ).distinct()
    )
    if candidates.isEmpty():
        return linked
    return _merge_tile_components(
        linked.union(_verify_candidates(block_members, candidates, config.threshold))
    )


def _set_classes(sets: DataFrame, config: _JoinConfig) -> DataFrame:
    """Return the ``class``, ``component_id`` and ``n_links`` for each distinct set's ``digest``."""
    profiles = materialise(_shared_shingle_profiles(sets, config.threshold))
    members = materialise(
        profiles.groupBy("profile", "size").agg(
            *alias_columns(
                member=F.min("set_id"), weight=F.sum("copies"), shared=F.first("shared")
            )
        )
    )
    matches_within_profile = meets_threshold(
        F.size("shared"), F.col("size"), F.col("size"), config.threshold
    )
    member_results = members.join(_linked_members(members, config), "member", "left")
    by_profile = member_results.select(
        *("profile", "links"),
        F.coalesce("component", F.when(matches_within_profile, F.col("member"))).alias(
            "component"
        ),
        F.when(matches_within_profile, F.col("weight")).alias("peers"),
    )
    by_set = profiles.select("set_id", "profile").join(
        materialise(by_profile), "profile"
    )
    classes = materialise(
        sets.join(by_set, "set_id", "left").select(
            *("digest", "first_doc", F.coalesce("component", "set_id").alias("class")),
            (F.coalesce("peers", "copies") - 1 + F.zeroifnull("links")).alias(
                "n_links"
            ),
        )
    )
    component_ids = classes.groupBy("class").agg(
        F.min("first_doc").alias("component_id")
    )
    return materialise(lookup(classes, component_ids, ["class"]))


def _assign_classes(
    rows: DataFrame,
    words: int,
    threshold: float,
    block_shingles: int,
    *,
    count_links: bool,
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size`` and class, which is null for isolated rows."""
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle has at least one word, and the threshold lies in (0, 1]."
        )
    config = _JoinConfig(
        Fraction(threshold).limit_denominator(10_000), block_shingles, count_links
    )
    shingled = shingle_sets(rows, words, config.threshold)
    candidates = shingled.filter(F.size("shingles") > 0)
    candidates = candidates.withColumn("digest", _digest(F.col("shingles")))
    aggregates = alias_columns(
        first_doc=F.min("doc"), copies=F.count("*"), shingles=F.first("shingles")
    )
    sets = candidates.groupBy("digest", "size").agg(*aggregates)
    sets = materialise(sets.withColumn("set_id", F.monotonically_increasing_id()))
    joined = candidates.drop("shingles").join(_set_classes(sets, config), "digest")
    isolated = shingled.filter(F.size("shingles") == 0).drop("shingles")
    return joined.unionByName(isolated, allowMissingColumns=True)


def jaccard_classes(
    docs: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 18,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer ``key``, ``n_shingles``, ``component_id`` and ``n_links``.

    A text's shingle set is its distinct n-grams of ``words`` words, after splitting on ASCII
    whitespace and lowercasing A to Z; a shorter text is a single shingle. Two rows are linked if the
    Jaccard similarity of their sets is at least ``threshold``. ``component_id`` is the smallest key
    in the connected component, and ``n_links`` counts the directly linked rows. Shingles are compared
    by 64-bit hashes; nothing else is approximate. ``block_shingles`` controls the amount of work per
    task and does not affect results.

    A text that is null or has no words has an empty set and matches nothing. Each row is a separate
    document, so duplicate rows link to each other, and sharing a key does not create a link. A row
    with a null key is linked as usual but never supplies the component ID. Other columns are ignored.
    Empty input produces empty output.
    """
    rows = docs.select(*alias_columns(doc=F.col(key).cast("bigint"), text=F.col(text)))
    return _assign_classes(
        rows, words, threshold, block_shingles, count_links=True
    ).select(
        F.col("doc").alias(key),
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 18,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`jaccard_classes` component.

    The row with the smallest key is kept, with nulls last. If several rows tie, one of them is kept.
    Links are not counted, so the cost of a near-duplicate cluster is linear in its size.
    """
    doc_id = F.col(key).cast("bigint")
    identity = F.struct(
        *alias_columns(unnamed=doc_id.isNull(), doc=doc_id, content=F.xxhash64(text))
    )
    rows = docs.select(*alias_columns(identity=identity, doc=doc_id, text=F.col(text)))

    def find_duplicates(rows: DataFrame) -> DataFrame:
        classified = _assign_classes(
            rows, words, threshold, block_shingles, count_links=False
        )
        counts = materialise(
            classified.filter("n_links > 0").groupBy("class", "identity").count()
        )
        representatives = counts.groupBy("class").agg(F.min("identity").alias("first"))
        flagged = lookup(counts, representatives, ["class"]).withColumn(
            "stays", F.expr("identity = first")
        )
        return flagged.filter("NOT stays OR count > 1").select("identity", "stays")

    duplicates = materialise_step(find_duplicates, rows)
    wrapped = wrap_row(docs, identity=identity)
    deduplicated = sparse_lookup(wrapped, duplicates, ["identity"], "anti")
    tied_representatives = duplicates.filter("stays")
    if not tied_representatives.isEmpty():
        deduplicated = deduplicated.unionByName(
            wrapped.join(tied_representatives, "identity", "semi").dropDuplicates(
                ["identity"]
            )
        )
    return unwrap_row(deduplicated)
