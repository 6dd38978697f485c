"""Exact and near-duplicate line removal across a corpus.

Lines are normalised, and each is first compared with its most likely original, which groups most near
duplicates. Lines are then assigned blocking keys such that any two matching lines in different groups
share a key. Lines with a shared key and similar sketches are compared by edit distance, verified pairs
merge their groups, and the first occurrence in each group is kept.

A normalised line is identified by its 64-bit hash (``line``), and an occurrence by its position
(``place``).
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.candidates import (
    SPLITTABLE_PARQUET_OPTIONS,
    deduplicate_blocking_keys,
    find_likely_originals,
    rare_run_keys,
    drop_isolated_lines,
)
from tillbook.llm.edits import (
    may_be_within_distance,
    with_closeness,
    with_encoded_words,
    word_sketches,
)
from tillbook.llm.frames import (
    bind,
    alias_columns,
    materialise,
    materialise_step,
    unwrap_row,
    integer_divide,
    wrap_row,
)
from tillbook.operators.components import connected_components
from tillbook.operators.joins import lookup, repartition_for_fanout, union_all
from tillbook.operators.ordered import top_n_per_group
from tillbook.operators.sieve import split_by_membership

_POSITION_COLUMNS = ("doc", "version", "line_no")
# A member is a line paired with one of its blocking keys, plus the line's occurrence count.
_MEMBER_COLUMNS = ("key", "venue", "line", "count")
_MAX_ID = (1 << 63) - 1

# Explicitly listed characters match with a single lookup, which is much cheaper than a Unicode class.
_LATIN = "abcdefghijklmnopqrstuvwxyz0123456789ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# Capture consecutive space-separated words in one match, because each regex match is expensive.
_PHRASE = rf"(?:[\p{{LD}}\p{{M}}]+[{_LATIN} ]*)++"

_PROBE_GROWTH = 30
_TILE_LINES = 4096
# A key with at most this many lines, nearly all in one group, is resolved in a single iteration.
_SMALL_LINE_COUNT = 256
# A hot key, with more lines than this outside its largest group, is split before further probing.
_CROWD = _PROBE_GROWTH**2


def _normalise_lines(rows: DataFrame) -> DataFrame:
    """Return the position, hash, word count and normalised ``text`` of every line that has a word.

    Normalised text is the line's alphanumeric tokens, lowercased and joined by single spaces.
    """
    raw_lines = rows.select(
        "doc", "version", F.posexplode(F.split("text", "\n")).alias("line_no", "raw")
    )
    text = F.col("text")
    phrases = F.regexp_extract_all(F.lower("raw"), F.lit(_PHRASE), 0)
    cleaned = raw_lines.withColumn("text", F.rtrim(F.concat_ws(" ", phrases)))
    single_spaced = F.when(
        text.contains("  "), F.regexp_replace(text, "  +", " ")
    ).otherwise(text)
    space_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    length = F.when(text == "", 0).otherwise(space_count + 1).cast("bigint")
    line_columns = alias_columns(line=F.xxhash64(text), length=length, text=text)
    normalised = cleaned.withColumn("text", single_spaced).select(
        *_POSITION_COLUMNS, *line_columns
    )
    # Filter after materialising; otherwise predicate pushdown would normalise each line twice.
    return materialise(normalised, **SPLITTABLE_PARQUET_OPTIONS).filter("length > 0")


def _candidate_lines(
    normal: DataFrame, repeated: DataFrame, edits_per_mille: int
) -> DataFrame:
    """Return distinct near-duplicate candidates with their hashed ``words`` and occurrence ``count``."""
    max_edits = integer_divide(F.col("length") * edits_per_mille, 1000)
    eligible = normal.select(
        "line", "length", "text", max_edits.alias("allowed")
    ).filter("allowed > 0")
    duplicate_lines, unique_lines = split_by_membership(
        eligible, repeated, F.col("line")
    )
    counts = materialise(
        duplicate_lines.groupBy(*eligible.columns).count(), **SPLITTABLE_PARQUET_OPTIONS
    )
    distinct_lines = counts.unionByName(unique_lines.withColumn("count", F.lit(1)))
    word_hashes = F.transform(F.split("text", " "), lambda word: F.hash(word))
    return (
        drop_isolated_lines(distinct_lines, 3, words=word_hashes)
        .withColumn("words", word_hashes)
        .drop("text")
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``link`` of each ``line`` and ``probe`` pair that is within both lines' edit limits."""
    line_words = texts.select("line", "words", "allowed")
    joined = pairs.join(line_words.toDF("line", "a", "a_allowed"), "line")
    joined = repartition_for_fanout(
        joined.join(line_words.toDF("probe", "b", "b_allowed"), "probe")
    )
    max_edits = F.least("a_allowed", "b_allowed")
    compared = with_closeness(
        with_encoded_words(joined, "a", "b", max_edits), "a", "b", max_edits
    )
    # Filter after materialising; otherwise the predicate is pushed into the join and runs in few tasks.
    return (
        materialise(compared.select("link", "close")).filter("close").select("link.*")
    )


def _remap_groups(groups: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply ``mapping`` to the ``group`` of each ``line``, leaving unmapped groups unchanged."""
    joined = lookup(groups, mapping.toDF("group", "onward"), ["group"])
    return joined.select("line", F.coalesce("onward", "group").alias("group"))


def _initial_groups(texts: DataFrame, width: int) -> DataFrame:
    """Assign a ``group`` to each ``line`` that matches its most likely original.

    The group ID is that original, or the original's own match if it has one.
    """
    candidate_pairs = find_likely_originals(texts, width).withColumn(
        "link", F.struct("line", "probe")
    )
    groups = _verify_pairs(candidate_pairs, texts).toDF("line", "group")
    return _remap_groups(groups, groups)


def _assign_groups(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each line's ``group``, defaulting to the line's own hash if it is not in ``groups``."""
    joined = lines.join(groups.hint("shuffle_hash"), "line", "left")
    return joined.withColumn("group", F.coalesce("group", "line"))


def _blocking_key_members(texts: DataFrame, groups: DataFrame, width: int) -> DataFrame:
    """Return the members of each blocking key that may match lines from different groups."""
    # Lines in a group share most n-grams, so co-locating them lets counts combine before the shuffle.
    grouped = materialise(_assign_groups(texts, groups).hint("rebalance", "group"))
    keyed = materialise_step(rare_run_keys, grouped, width)
    return deduplicate_blocking_keys(keyed).join(
        texts.select("line", "count").hint("shuffle_hash"), "line"
    )


def _unresolved_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of keys that still span multiple groups and ``venue`` values.

    Adds each member's ``group`` and per-key statistics, including the key's ``largest`` group.
    """
    labelled = materialise(_assign_groups(members.select(*_MEMBER_COLUMNS), groups))
    key_aggregates = alias_columns(
        outsiders=F.sum("count") - F.max("count"),
        largest=F.max_by("group", "count"),
        tiles=F.ceil(F.sum("count") / _TILE_LINES),
        few=F.sum("count") <= _SMALL_LINE_COUNT,
        needed=F.min("low") != F.max("high"),
    )
    group_aggregates = alias_columns(
        count=F.count("*"), low=F.min("venue"), high=F.max("venue")
    )
    key_stats = (
        labelled.groupBy("key", "group")
        .agg(*group_aggregates)
        .groupBy("key")
        .agg(*key_aggregates)
    )
    unresolved_keys = key_stats.filter("outsiders > 0 AND needed").drop("needed")
    return lookup(labelled, unresolved_keys.hint("shuffle_hash"), ["key"], "inner")


def _split_by_rare_words(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Split blocking keys by rare words to separate lines that only share a template.

    Lines that are k edits apart share one of the k + 1 rarest words of each, so no match is lost.
    """
    word = F.explode(F.array_distinct("words")).alias("word")
    member_texts = members.select("key", "line").join(texts, "line")
    words = materialise(member_texts.select("key", "line", "allowed", word))
    frequencies = words.groupBy("key", "word").agg(F.count("*").alias("holders"))
    rank = F.row_number().over(
        Window.partitionBy("key", "line").orderBy("holders", "word")
    )
    ranked = lookup(words, frequencies, ["key", "word"]).withColumn("rank", rank)
    rarest = ranked.filter("rank <= allowed + 1 AND holders > 1")
    rekeyed = deduplicate_blocking_keys(
        materialise(rarest.select(F.xxhash64("key", "word").alias("key"), "line"))
    )
    # Rehash to avoid colliding with an unsplit key that has the same lines but different venue values.
    rekeyed = rekeyed.withColumn("key", F.xxhash64("key"))
    return rekeyed.join(
        members.select(*_MEMBER_COLUMNS).drop("key", "venue").distinct(), "line"
    )


def _find_group_links(
    members: DataFrame, probes: DataFrame, texts: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Return the pairs of groups in which a ``line`` and a ``probe`` share a blocking key and match.

    A group is identified by one of its lines, so all matches between two groups give the same link.
    """
    members, probes = (
        side.join(sketches.hint("shuffle_hash"), "line") for side in (members, probes)
    )
    replicated_probes = probes.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    salted_members = members.withColumn("tile", F.pmod("line", "tiles"))
    # An insertion or deletion flips one bit of a sketch, not two.
    max_distance = (
        F.least("a.allowed", "b.allowed")
        - F.abs(F.col("a.length") - F.col("b.length")) / 2
    )
    pairs = (
        salted_members.alias("a")
        .join(replicated_probes.alias("b"), ["key", "tile"])
        .filter("a.group <> b.group AND a.venue <> b.venue")
        .filter("abs(a.length - b.length) <= least(a.allowed, b.allowed)")
        .filter(
            may_be_within_distance(F.col("a.sketch"), F.col("b.sketch"), max_distance)
        )
        .selectExpr(
            "a.line",
            "b.line AS probe",
            "struct(a.group AS line, b.group AS probe) AS link",
        )
    )
    return _verify_pairs(pairs.distinct(), texts)


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the groups connected by ``links`` and return the new ``group`` of each ``line``."""
    components = connected_components(links).toDF("line", "group")
    return _remap_groups(groups, components).union(
        components.join(groups, "line", "anti")
    )


def _line_groups(members: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Iteratively merge ``groups`` that are connected by a verified pair sharing a blocking key.

    To avoid an all-pairs comparison within a key, one probe from its largest group is compared with its
    lines in other groups and then removed. Later iterations take increasing numbers of probes from
    outside that group until every key has at most one group left, so no link that affects the result
    is missed. A hot key of similar lines is resolved by its first probe, while one of dissimilar lines
    is split. For a small key, all lines outside the largest group are probed in a single iteration.
    """
    most_frequent_first = [F.desc("count"), "line"]
    outside_largest = F.col("group") != F.col("largest")
    is_small_key = F.col("few") & (F.col("outsiders") <= _PROBE_GROWTH)
    members = materialise_step(_unresolved_members, members, groups)
    texts = materialise(
        texts.join(
            members.select("line").distinct().hint("shuffle_hash"), "line", "semi"
        )
    )
    sketches = materialise(word_sketches(texts, "line", "length", "allowed"))
    for iteration in count():
        if members.isEmpty():
            return groups
        is_last_iteration = (
            F.col("outsiders") <= _PROBE_GROWTH**iteration
            if iteration
            else is_small_key
        )
        remaining = members.filter(~is_last_iteration)
        candidates = remaining.filter(
            outside_largest if iteration else ~outside_largest
        )
        top_probes = materialise(
            top_n_per_group(
                candidates, ["key"], most_frequent_first, _PROBE_GROWTH**iteration
            )
        )
        probes = union_all(
            [members.filter(is_last_iteration & outside_largest), top_probes]
        )
        links = _find_group_links(
            (
                members
                if iteration
                else members.filter(is_last_iteration | outside_largest)
            ),
            probes,
            texts,
            sketches,
        )
        if not links.isEmpty():
            groups = materialise_step(_merge_groups, groups, links)
        if top_probes.isEmpty():
            return groups
        members = materialise_step(
            _unresolved_members,
            remaining.join(top_probes, ["key", "line"], "anti"),
            groups,
        )
        is_hot_key = F.col("outsiders") > _CROWD
        if iteration == 1 and not members.filter(is_hot_key).isEmpty():
            rekeyed = _split_by_rare_words(members.filter(is_hot_key), texts).select(
                *_MEMBER_COLUMNS
            )
            members = (
                members.filter(~is_hot_key).select(*_MEMBER_COLUMNS).union(rekeyed)
            )
            members = materialise_step(_unresolved_members, members, groups)


def _near_duplicate_groups(
    normal: DataFrame, repeated: DataFrame, edits_per_mille: int
) -> DataFrame:
    """Return the ``group`` of each near-duplicate ``line``. A group's ID is one of its line hashes."""
    texts = materialise_step(_candidate_lines, normal, repeated, edits_per_mille)
    # Trigrams are far more selective than bigrams, but a high edit rate can alter every trigram.
    width = 3 if 3 * edits_per_mille <= 1000 else 2
    groups = materialise_step(_initial_groups, texts, width)
    return _line_groups(
        materialise_step(_blocking_key_members, texts, groups, width), groups, texts
    )


def _find_duplicate_lines(rows: DataFrame, similarity: float) -> DataFrame:
    """Return the line numbers to drop, as ``removed``, for each affected document."""
    normal = _normalise_lines(rows)
    repeated = materialise(normal.groupBy("line").count().filter("count > 1"))
    groups = materialise_step(
        _near_duplicate_groups, normal, repeated, round(1000 * (1 - similarity))
    )

    occurrences = normal.select("line", F.struct(*_POSITION_COLUMNS).alias("place"))
    matched_lines = union_all(
        [groups, groups.select("group").toDF("line"), repeated.select("line")]
    )
    label = F.coalesce(F.min("group"), "line").alias("group")
    labels = matched_lines.groupBy("line").agg(label).hint("shuffle_hash")
    grouped = materialise(lookup(occurrences, labels, ["line"], "inner"))
    first_occurrences = (
        grouped.groupBy("group").agg(F.min("place").alias("first")).hint("shuffle_hash")
    )
    duplicates = (
        lookup(grouped, first_occurrences, ["group"])
        .filter("place <> first")
        .select("place.*")
    )
    line_numbers = F.sort_array(F.collect_set("line_no")).alias("removed")
    return duplicates.groupBy("doc", "version").agg(line_numbers)


def dedup_lines(
    docs: DataFrame,
    *,
    similarity: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return all rows with duplicate lines dropped and their zero-based numbers in ``removed``.

    Two lines match if, after normalisation, their word-level edit distance is at most
    ``1 - similarity`` times the shorter line's length. No match is missed, regardless of line length.
    Each connected component of matching lines keeps its first occurrence in the row with the smallest
    integer ``key``.

    Lines without a letter or digit are always kept, and null text stays null. Null keys sort last.
    Rows with the same key and text are treated as one document and get the same result; other rows
    with the same key are ordered by a hash of their text. Other columns pass through, except an
    existing ``removed`` column. Empty input produces empty output.
    """
    if not 0.5 <= similarity <= 1:
        raise ValueError("The similarity lies between a half and 1.")
    doc_id = F.coalesce(F.col(key).cast("bigint"), F.lit(_MAX_ID))
    rows = wrap_row(docs, doc=doc_id, version=F.xxhash64(text), text=F.col(text))

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(kept_indices, lambda index: F.get(lines, index)), "\n"
        )

    original_text = F.col("row")[text]
    deduplicated_text = F.when(
        F.isnotnull("removed"), bind(F.split(original_text, "\n"), join_kept_lines)
    )
    output_columns = alias_columns(
        row=F.col("row").withField(text, F.coalesce(deduplicated_text, original_text)),
        removed=F.coalesce("removed", F.array()),
    )
    duplicates = materialise_step(_find_duplicate_lines, rows, similarity)
    affected, unaffected = split_by_membership(rows, duplicates, F.col("doc"))
    annotated = affected.join(
        duplicates.hint("shuffle_hash"), ["doc", "version"], "left"
    )
    return unwrap_row(
        union_all([annotated, unaffected]).select(*output_columns), "removed"
    )
