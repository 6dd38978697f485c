"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
import re
from collections import defaultdict
from itertools import batched, combinations, product

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    DOCS_SCHEMA,
    TextGenerator,
    assert_clashing_columns_intact,
    row_multiset,
    with_clashing_columns,
)
from tillbook.llm.candidates import (
    deduplicate_blocking_keys,
    rare_run_keys,
    drop_isolated_lines,
)
from tillbook.llm.edits import (
    may_be_within_distance,
    sketch,
    encode_words,
    with_closeness,
    with_encoded_words,
    word_sketches,
)
from tillbook.llm.lines import dedup_lines
from tillbook.llm.simhash import PLANES, fingerprints


def simhash(words: list[str], seed_index: int) -> list[tuple[int, int]]:
    """Compute each block's reference SimHash bits by majority vote, along with its weight."""
    seed = xxhash.xxh64_intdigest(seed_index.to_bytes(4, "little"), seed=42)
    blocks = [[] for _ in range(4)]
    for word in words:
        word_hash = xxhash.xxh64_intdigest(word.encode(), seed=seed)
        blocks[word_hash >> 62].append((word_hash, min(len(word.encode()), 8)))

    def has_majority(votes: list[tuple[int, int]], bit: int) -> bool:
        return 2 * sum(word_hash >> bit & 1 for word_hash, _ in votes) > len(votes)

    return [
        (
            sum(has_majority(votes, bit) << bit for bit in range(48)),
            sum(weight for _, weight in votes),
        )
        for votes in blocks
    ]


def simhashes(words: list[str]) -> list[list[tuple[int, int]]]:
    seed_indices = range(2 if len(words) < 16 else 1)
    return [
        simhash(chunk, n)
        for chunk in batched(dict.fromkeys(words), 127)
        for n in seed_indices
    ]


def removed_by_all_pairs(
    docs: list[tuple[int, str]], words_per_edit: int = 5
) -> dict[int, list[int]]:
    locations = defaultdict(list)
    for doc_id, text in docs:
        for line_number, line in enumerate(text.split("\n")):
            if words := re.findall(r"[^\W_]+", line.lower()):
                locations[tuple(words)].append((doc_id, line_number))
    edges = (
        (a, b)
        for a, b in combinations(locations, 2)
        if words_per_edit * brute_force.edit_distance(a, b) <= min(len(a), len(b))
    )
    removed_lines = {doc_id: [] for doc_id, _ in docs}
    for line, component in brute_force.connected_components(locations, edges).items():
        first_location = min(
            location for member in component for location in locations[member]
        )
        for doc_id, line_number in set(locations[line]) - {first_location}:
            removed_lines[doc_id] = sorted([*removed_lines[doc_id], line_number])
    return removed_lines


def removed(frame, docs: list[tuple], **options) -> dict[int, list[int]]:
    return dict(
        dedup_lines(frame(DOCS_SCHEMA, docs), **options)
        .select("doc_id", "removed")
        .collect()
    )


def test_fingerprints_match_reference_simhash(frame):
    generator = TextGenerator(10)
    lines = [generator.words(count) for count in (1, 2, 5, 15, 16, 40, 4000)]
    last_block_words = (word for word in lines[-1].split() if simhash([word], 0)[3][1])
    lines.append(" ".join(last_block_words))
    result_df = fingerprints(
        frame(DOCS_SCHEMA, enumerate(lines)), F.split("text", " "), ["doc_id"]
    )
    expected = [blocks for line in lines for blocks in simhashes(line.split())]
    for blocks, row in zip(expected, sorted(result_df.collect()), strict=True):
        lanes = [
            [row[name] >> 16 * b & 0xFFFF for name in (*PLANES, "weights")]
            for b in range(4)
        ]
        assert [(x | y << 16 | z << 32, w) for x, y, z, w in lanes] == blocks


def test_closeness_matches_reference_edit_distance(frame):
    rng = random.Random(0)
    sequences = [
        rng.choices(["a", "bé", "😀"], k=rng.randrange(9)) for _ in range(2000)
    ]
    pairs = [(n, a, b, n % 5) for n, (a, b) in enumerate(batched(sequences, 2))]
    pairs_df = frame("n int, a array<string>, b array<string>, most int", pairs)
    encoded_df = pairs_df.withColumns(
        {side: encode_words(F.col(side)) for side in "ab"}
    )
    expected = (
        (n, max_edits, brute_force.edit_distance(a, b) <= max_edits)
        for n, a, b, max_edits in pairs
    )
    assert row_multiset(
        with_closeness(encoded_df, "a", "b", F.col("most"))
    ) == row_multiset(expected)


def test_duplicate_groups_match_brute_force(frame, like_a_cluster):
    generator = TextGenerator(11)
    lines = [generator.words(count) for count in range(1, 30)]
    for count in (4, 10, 16):
        original = latest = generator.words(count)
        lines += [original, f"  {original.upper()}!", original.replace(" ", ", ")]
        lines += [
            generator.edited(original, generator.random.randint(1, 4))
            for _ in range(10)
        ]
        lines += [latest := generator.edited(latest, 1) for _ in range(8)]
    # Permutations of the same words share many blocking keys, but few are near duplicates.
    shuffled = generator.words(8).split()
    for _ in range(25):
        generator.random.shuffle(shuffled)
        lines += [" ".join(shuffled), " ".join([*shuffled, shuffled[0]])]
    generator.random.shuffle(lines)
    docs = [(n, "\n".join(lines[n::40])) for n in range(40)]
    assert removed(frame, docs) == removed_by_all_pairs(docs)


def test_long_lines_match_only_within_max_edit_distance(frame):
    generator = TextGenerator(15)
    docs = []
    expected = {}
    # Synthetic lines with evenly spaced word substitutions, insertions or deletions.
    for count, edit_type, excess in product(
        (18, 30, 48, 80, 300), ("swap", "add", "drop"), (0, 1)
    ):
        words = generator.words(count).split()
        edited = [*words]
        n_edits = count // (6 if edit_type == "drop" else 5) + excess
        for n in reversed(range(n_edits)):
            pos = n * count // n_edits + 1
            edited[pos : pos + (edit_type != "add")] = [f"new{len(docs)}x{n}"] * (
                edit_type != "drop"
            )
        expected[len(docs)] = [] if excess else [1]
        docs.append((len(docs), f"{' '.join(words)}\n{' '.join(edited)}"))
    assert removed(frame, docs) == expected


def test_short_lines_of_short_words_match_by_edit_distance_alone(frame):
    # Synthetic lines of two-letter words, with a substitution or insertion at each position.
    rng, docs = random.Random(16), []
    vocabulary = [a + b for a, b in product("abcdefgh", repeat=2)]
    for count, n_replaced in product(range(4, 11), (0, 1)):
        for pos in range(count + 1):
            words = rng.choices(vocabulary, k=count)
            edited = [*words[:pos], "z", *words[pos + n_replaced :]]
            docs.append((len(docs), f"{' '.join(words)}\n{' '.join(edited)}"))
    assert removed(frame, docs) == removed_by_all_pairs(docs)


def test_no_false_negatives_at_minimum_similarity(frame):
    rng = random.Random(17)
    docs = [
        (n, " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 7))))
        for n in range(60)
    ]
    assert removed(frame, docs, similarity=0.5) == removed_by_all_pairs(
        docs, words_per_edit=2
    )


def test_detects_single_word_edits_in_large_clusters_and_long_lines(frame):
    generator = TextGenerator(12)
    lines = [generator.words(generator.random.randint(20, 60)) for _ in range(300)]
    lines.append(generator.words(40_000))
    template = generator.words(20)
    originals = list(enumerate(lines))
    edited = [(1000 + n, generator.edited(line, 1)) for n, line in originals]
    templated_docs = [(2000 + n, f"{template} {n}") for n in range(20_000)]
    actual = removed(frame, originals + edited + templated_docs)
    assert {n for n, line_numbers in actual.items() if not line_numbers} == {
        *dict(originals),
        2000,
    }


def test_removes_only_near_duplicates_among_many_dissimilar_templated_lines(frame):
    template = TextGenerator(14).words(12)
    templated_docs = [(n, f"{template} a{n} b{n} c{n} d{n}") for n in range(5000)]
    near_duplicates = [
        (50_000 + n, f"{text} again") for n, text in templated_docs[::50]
    ]
    actual = removed(frame, templated_docs + near_duplicates)
    assert {n for n, line_numbers in actual.items() if line_numbers} == {
        *dict(near_duplicates)
    }


def test_handles_edge_case_rows(frame):
    cases = [
        (1, "Keep me\n\n---\nkeep ME.\n\n---", "Keep me\n\n---\n\n---", [3]),
        (2, "keep me", "", [0]),
        (3, "twice sent\r\nkeep me\r\n😀", "twice sent\r\n😀", [1]),
        (3, "twice sent\r\nkeep me\r\n😀", "twice sent\r\n😀", [1]),
        (3, "same id", "same id", []),
        (None, "no id\nsame id", "no id", [1]),
        (4, None, None, []),
        (5, "", "", []),
    ]
    docs_df = frame(DOCS_SCHEMA, [case[:2] for case in cases]).withColumn(
        "removed", F.lit("replaced")
    )
    deduped_df = dedup_lines(with_clashing_columns(docs_df))
    assert row_multiset(deduped_df.select("doc_id", "text", "removed")) == row_multiset(
        (c[0], *c[2:]) for c in cases
    )
    assert_clashing_columns_intact(deduped_df)


def test_sketch_filter_keeps_close_pairs_and_prunes_unrelated_pairs(frame):
    generator = TextGenerator(18)
    lines = [generator.words(count) for count in range(10, 200, 5)]
    docs = [
        (n, t)
        for n, line in enumerate(lines)
        for t in (line, generator.edited(line, 2 + n))
    ]
    words_df = frame(DOCS_SCHEMA, docs).withColumn(
        "word", F.explode(F.split("text", " "))
    )
    sketches_df = (
        words_df.groupBy("doc_id", "text").agg(sketch(F.col("word"))).drop("text")
    )
    pairs_df = sketches_df.toDF("a", "left").crossJoin(sketches_df.toDF("b", "right"))
    candidates_df = pairs_df.where(
        may_be_within_distance(F.col("left"), F.col("right"), 2 + F.least("a", "b"))
    )
    assert row_multiset(candidates_df.select("a", "b")) == row_multiset(
        [(n, n) for n in range(len(lines))] * 4
    )


def test_deduplicates_blocking_keys_with_identical_line_sets(frame):
    keyed_lines = [*product(range(50), (1, 2)), *product([50], (1, 2, 3)), (51, 4)]
    blocks_df = deduplicate_blocking_keys(frame("key bigint, line bigint", keyed_lines))
    line_sets = (
        blocks_df.groupBy("key").agg(F.sort_array(F.collect_list("line"))).collect()
    )
    assert sorted(lines for _, lines in line_sets) == [[1, 2], [1, 2, 3]]


def test_deduplication_cleans_up_intermediate_tables(frame, monkeypatch, tmp_path):
    monkeypatch.setattr("tillbook.sources.scratch.shared_root", lambda _: str(tmp_path))
    assert removed(frame, [(1, "a b c d e\na b c d f")]) == {1: [1]}
    table_columns = sorted(
        pq.read_table(table_dir).column_names for table_dir in tmp_path.iterdir()
    )
    assert table_columns == [["_cell", "_lanes"], ["doc", "version", "removed"]]


def make_lines_df(frame, texts: list[str]):
    words = F.split("text", " ")
    derived_columns = {
        "words": words,
        "length": F.size(words),
        "allowed": F.floor(F.size(words) / 5),
    }
    return (
        frame("line bigint, text string", enumerate(texts))
        .withColumns(derived_columns)
        .drop("text")
    )


def test_no_python_runs_on_executors(frame, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    assert removed(frame, [(1, "a b c d e\na b c d f")]) == {1: [1]}
    assert plans and not re.findall("InArrow|InPandas|EvalPython", "".join(plans))


def test_comparison_count_is_linear_for_near_duplicates(frame, monkeypatch):
    generator = TextGenerator(19)
    comparison_counts = []

    def count_comparisons(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return with_closeness(pairs_df, *args)

    monkeypatch.setattr("tillbook.llm.lines.with_closeness", count_comparisons)
    original = generator.words(60)
    lines = [original] * 20 + [
        generator.edited(original, 1 + n % 8) for n in range(2000)
    ]
    actual = removed(frame, list(enumerate(lines + lines[::10])))
    assert {n for n, line_numbers in actual.items() if not line_numbers} == {0}
    assert sum(comparison_counts) < 2 * len(lines)


def test_lines_in_same_group_get_no_blocking_keys(frame):
    template_a = TextGenerator(20).words(20)
    template_b = TextGenerator(21).words(20)
    lines_df = make_lines_df(
        frame,
        [f"{template_a} a", f"{template_a} b", f"{template_b} a", f"{template_b} b"],
    )
    keys_df = rare_run_keys(
        lines_df.withColumn("group", F.greatest("line", F.lit(1))), 3
    )
    assert {row.line for row in keys_df.collect()} == {2, 3}


def test_line_contained_in_much_longer_line_is_isolated(frame):
    generator = TextGenerator(22)
    short_line = generator.words(10)
    long_line = generator.words(50)
    texts = [
        short_line,
        f"{short_line} {generator.words(30)}",
        long_line,
        f"{long_line} {generator.words(10)}",
    ]
    assert {
        row.line
        for row in drop_isolated_lines(
            make_lines_df(frame, texts), 3, passes=2
        ).collect()
    } == {2, 3}


def test_ngrams_exceeding_bucket_capacity_count_as_shared(frame, monkeypatch):
    monkeypatch.setattr("tillbook.llm.candidates._LINES_PER_PROBED_LINE", 1)
    monkeypatch.setattr("tillbook.llm.candidates._RUNS_PER_BUCKET", 4)
    generator = TextGenerator(23)
    template = generator.words(20)
    texts = [
        *(f"{template} {n}" for n in range(5)),
        *(generator.words(21) for _ in range(40)),
    ]
    candidates_df = drop_isolated_lines(make_lines_df(frame, texts), 3, passes=2)
    assert {row.line for row in candidates_df.collect()} == {*range(5)}


def test_block_contained_in_larger_block_needs_no_comparisons(frame):
    keyed_lines = [*product([7], (1, 2)), *product([8], (1, 2, 3))]
    blocks_df = deduplicate_blocking_keys(frame("key bigint, line bigint", keyed_lines))
    sizes_df = (
        blocks_df.groupBy("key")
        .agg(F.count("*"), F.count_distinct("venue"))
        .drop("key")
    )
    assert row_multiset(sizes_df) == row_multiset([(2, 1), (3, 3)])


def test_splitting_hot_key_preserves_matches(frame, monkeypatch):
    monkeypatch.setattr("tillbook.llm.lines._CROWD", 5)
    generator = TextGenerator(24)
    template = generator.words(10)
    vocabulary = generator.words(40).split()
    suffixes = (generator.random.choices(vocabulary, k=5 + n % 2) for n in range(120))
    docs = [(n, " ".join([template, *suffix])) for n, suffix in enumerate(suffixes)]
    assert removed(frame, docs) == removed_by_all_pairs(docs)


def test_edit_distance_bounds_preserve_matches(frame):
    rng = random.Random(25)
    sequences = [rng.choices(range(6), k=rng.randrange(9)) for _ in range(2000)]
    pairs = [(n, a, b, n % 5) for n, (a, b) in enumerate(batched(sequences, 2))]
    pairs_df = frame("n int, a array<int>, b array<int>, most int", pairs)
    max_edits = F.col("most")
    result_df = with_closeness(
        with_encoded_words(pairs_df, "a", "b", max_edits), "a", "b", max_edits
    )
    expected = {
        n
        for n, a, b, max_edits in pairs
        if brute_force.edit_distance(a, b) <= max_edits
    }
    assert {row.n for row in result_df.collect() if row.close} == expected


def test_substitution_only_duplicates_skip_edit_distance(frame, monkeypatch):
    generator = TextGenerator(26)
    comparison_counts = []

    def count_comparisons(pairs_df, left, *args):
        comparison_counts.append(pairs_df.where(F.length(left) > 0).count())
        return with_closeness(pairs_df, left, *args)

    monkeypatch.setattr("tillbook.llm.lines.with_closeness", count_comparisons)
    bodies = [generator.words(40) for _ in range(20)]
    docs = [(n, f"a{n} {body} b{n}\nc{n} {body} d{n}") for n, body in enumerate(bodies)]
    assert removed(frame, docs) == {n: [1] for n in range(20)}
    assert comparison_counts and not any(comparison_counts)


def test_sketches_account_for_word_frequency(frame):
    sequences = [(0, [1] * 60), (1, [1] * 58 + [2, 3]), (2, [2] * 60), (3, [1, 2] * 30)]
    sketches_df = word_sketches(frame("n int, words array<int>", sequences), "n")
    pairs_df = (
        sketches_df.toDF("a", "left")
        .crossJoin(sketches_df.toDF("b", "right"))
        .where("a < b")
    )
    candidates_df = pairs_df.where(
        may_be_within_distance(F.col("left"), F.col("right"), F.lit(2))
    )
    assert row_multiset(candidates_df.select("a", "b")) == row_multiset([(0, 1)])


def test_normalisation_keeps_only_letters_digits_and_combining_marks(frame):
    # Random strings mixing several Unicode scripts, with a variety of word separators.
    rng = random.Random(27)
    word_chars = "aÉÿ7ж語\u0301𐐀"
    alphabet = f"{word_chars}   \t\r\xa0×÷_.😀"
    lines = ["".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(3000)]
    lines += ["жук, b  " * 20_000, "ЖУК B " * 20_000]
    first_seen, expected = {}, []
    for line_number, line in enumerate(lines):
        words = tuple(re.findall(f"[{word_chars.lower()}]+", line.lower()))
        if words and first_seen.setdefault(words, line_number) != line_number:
            expected.append(line_number)
    assert removed(frame, [(1, "\n".join(lines))], similarity=1) == {1: expected}
