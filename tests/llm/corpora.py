"""Small corpora for the text operator tests. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"
SOURCED_DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    *(
        "row",
        "doc",
        "key",
        "size",
        "count",
        "identity",
        "found",
        "tag",
        "base",
        "version",
    ),
    *(
        "offset",
        "index",
        "first",
        "lot",
        "line",
        "group",
        "digest",
        "_slice",
        "_tick",
        "a.b",
    ),
)

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa zé".split()


class TextGenerator:
    """Synthetic text generator that is deterministic for a given seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def word(self) -> str:
        return "".join(self.random.choices(_SYLLABLES, k=self.random.randint(2, 4)))

    def words(self, count: int) -> str:
        return " ".join(self.word() for _ in range(count))

    def prose(self, count: int) -> str:
        """Generate about ``count`` words, split into sentences and lines."""
        sentences = (self.words(self.random.randint(6, 14)) for _ in range(count // 10))
        return "".join(
            f"{s.capitalize()}.{self.random.choice('   \n')}" for s in sentences
        ).strip()

    def edited(self, text: str, n_edits: int) -> str:
        """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
        tokens = text.split(" ")
        for _ in range(n_edits):
            pos = self.random.randrange(len(tokens))
            tokens[pos : pos + 1] = self.random.choice(
                [[self.word()], [tokens[pos], self.word()], []]
            )
        return " ".join(tokens)


def edge_case_docs() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, special characters, extreme ids and duplicate ids/rows."""
    generator = TextGenerator(0)
    text_a, text_b, text_c = (generator.prose(80) for _ in range(3))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "Ünï cödé 😀\x00 İ"),
        (9005, text_a),
        (9005, text_a),
        (9006, text_b),
        (9006, text_c),
        (None, text_b),
        (None, generator.prose(60)),
        (None, None),
        (-(2**63), text_c),
        (2**63 - 1, text_a),
    ]


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    """Add the :data:`INTERNAL_COLUMN_NAMES` columns and a map column, which Spark cannot compare."""
    extra_columns = (F.lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES)
    return docs_df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def assert_clashing_columns_intact(result_df: DataFrame) -> None:
    rows = result_df.collect()
    assert rows
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)
    assert all(row["tags"] == {"k": 1} for row in rows)


def row_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count rows for order-independent comparison, converting nested rows and lists to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def write_corpus(
    folder: Path,
    documents: Sequence[tuple] = (),
    pages: Sequence[tuple] = (),
    labels: Sequence[tuple] = (),
    benchmark: Sequence[tuple] = (),
) -> str:
    """Write the corpus tables to ``folder`` as Parquet files and return its path."""
    int64_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            documents,
            dict(
                doc_id=int64_type,
                text=string_type,
                lang=string_type,
                source=string_type,
            ),
        ),
        "pages": (pages, dict(page_id=int64_type, url=string_type, html=string_type)),
        "labels": (labels, dict(doc_id=int64_type, toxic=pa.int32())),
        "benchmark": (benchmark, dict(item_id=int64_type, text=string_type)),
    }
    for name, (rows, columns) in tables.items():
        records = [dict(zip(columns, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_corpus_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a corpus table as row tuples."""
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
