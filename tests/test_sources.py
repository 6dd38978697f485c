"""Tests for the store, keyed tables, CSV I/O and scratch space. All file contents are synthetic."""

import random
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tillbook.schema import CUSTOMERS, ORDERS, PAYMENTS, TABLES
from tillbook.sources.csv_files import read_csv, read_raw_csv, write_csv
from tillbook.sources.feeds import FeedFolder
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.scratch import (
    materialize,
    materialize_all,
    scratch_scope,
    shared_root,
)
from tillbook.sources.sectioned_csv import Section, read_records, write_sections
from tillbook.sources.store import Step, Store


@pytest.fixture
def store(spark, tmp_path):
    return Store.create(spark, str(tmp_path / "the store"))


def test_create_store_starts_with_empty_tables_and_fails_if_it_exists(spark, store):
    for table in TABLES:
        assert store.read(table).columns == table.columns
        assert store.highest_id(table) == 0
    with pytest.raises(FileExistsError):
        Store.create(spark, store.root)


def test_commit_is_atomic_across_tables(spark, store):
    store.commit(append={"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(5).filter(F.assert_true(F.col("id") < 4).isNull())
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.commit(append={"a": spark.range(3)}, replace={"b": failing_df})
    reopened = Store(spark, store.root)
    assert (
        collect_sorted_rows(reopened.read("a"))
        == collect_sorted_rows(reopened.read("b"))
        == [(0,)]
    )


def test_reads_have_snapshot_isolation(spark, store):
    store.commit(append={"a": spark.range(1)})
    snapshot_df = store.read("a")
    store.commit(replace={"a": snapshot_df.withColumn("id", F.col("id") + 5)})
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(store.read("a"))) == (
        [(0,)],
        [(5,)],
    )


def test_commit_is_idempotent_per_step(spark, store):
    for step_number in (0, 0, 1, 0):
        Store(spark, store.root).commit(
            append={"a": spark.range(1)}, step=Step("job", step_number)
        )
    assert Store(spark, store.root).read("a").count() == 2


def test_second_concurrent_writer_fails(spark, store):
    concurrent_writer = Store(spark, store.root)
    store.commit(append={"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(append={"a": spark.range(5)})
    assert Store(spark, store.root).read("a").count() == 1


def test_fork_does_not_modify_source_store(spark, make_shop):
    shop = make_shop(stored_customers=[{}, {}])
    files_before = sorted(Path(shop).rglob("*"))
    fork = Store(spark, shop).fork()
    fork.commit(replace={CUSTOMERS: fork.read(CUSTOMERS).filter("id = 1")})
    assert (fork.highest_id(CUSTOMERS), Store(spark, shop).highest_id(CUSTOMERS)) == (
        1,
        2,
    )
    assert sorted(Path(shop).rglob("*")) == files_before


def test_keyed_table_keeps_latest_rows_and_compacts_upserts(frame, store):
    table = KeyedTable(store, "latest", ["key"], max_folders=2)
    for step_number, key in enumerate([1, None, 1, 2, None]):
        table.upsert(
            frame("key int, value int", [(key, step_number)]), Step("job", step_number)
        )
    assert collect_sorted_rows(table.read()) == [(1, 2), (2, 3), (None, 4)]
    assert len(store.folders("latest")) <= 2


def test_scratch_scope_removes_only_its_own_files(spark):
    outer_scope_df = materialize(spark.range(3))
    paths_before = set(Path(shared_root(spark)).iterdir())
    with scratch_scope(spark):
        assert [
            df.count() for df in materialize_all(spark.range(1), spark.range(2))
        ] == [1, 2]
        assert len(set(Path(shared_root(spark)).iterdir()) - paths_before) == 1
    assert set(Path(shared_root(spark)).iterdir()) == paths_before
    assert outer_scope_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_round_trip_preserves_special_characters(spark, frame, tmp_path):
    rng = random.Random(6)
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "\x00",
        "\ufeff",
        "a",
        "😀",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(4000)]
    df = frame("a string, b string", [*zip(texts, texts[1:]), (None, "x" * 3_000_000)])
    write_csv(df, str(tmp_path / "out"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    "content",
    [
        'id,name\n007,"a, ""b"""\n2,NA\n',
        '\ufeffname,extra,id\r\n"a, ""b""",x,007\r\n\r\n,y,2',
        ',id,name,ID,name\n0,007,"a, ""b""",x,y\n1,2\n',
    ],
    ids=["plain", "reordered", "unnamed and repeated"],
)
def test_feed_columns_are_resolved_by_name(spark, tmp_path, content):
    (tmp_path / "customers_raw.csv").write_bytes(content.encode())
    feed_df = FeedFolder(spark, str(tmp_path)).read(CUSTOMERS)
    expected = [(1, "007", 'a, "b"', None), (2, "2", None, None)]
    assert collect_sorted_rows(feed_df, "line_no", "id", "name", "email") == expected


@pytest.mark.parametrize("content", ["", "id,name\n"])
def test_empty_feed_file_returns_no_rows(spark, tmp_path, content):
    (tmp_path / "customers_raw.csv").write_text(content)
    assert FeedFolder(spark, str(tmp_path)).read(CUSTOMERS).isEmpty()


@pytest.mark.parametrize("multiline", [True, False])
def test_line_numbers_are_consecutive_across_files_and_splits(
    spark, configure, tmp_path, multiline
):
    configure("spark.sql.files.maxPartitionBytes", "4k")
    for name, ids in {
        "b": range(11, 5001),
        "a": range(1, 11),
        "c": range(5001, 5100),
    }.items():
        (tmp_path / f"{name}.csv").write_text("id\n" + "".join(f"{n}\n" for n in ids))
    records_df = read_raw_csv(spark, str(tmp_path), ["id"], multiline=multiline)
    assert collect_sorted_rows(records_df, "line_no", "id") == [
        (n, str(n)) for n in range(1, 5100)
    ]


def test_read_fails_on_missing_line_no_value(spark, tmp_path):
    (tmp_path / "a.csv").write_text("line_no,id\n1,x\n,y\n")
    with pytest.raises(PySparkException, match="no readable line_no"):
        read_raw_csv(spark, str(tmp_path), ["id"]).collect()


def test_read_fails_on_mismatched_feed_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n")
    (tmp_path / "b.csv").write_text("name,id\ny,2\n")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header does not conform"
    ):
        read_raw_csv(spark, str(tmp_path), ["id", "name"]).collect()


def test_write_sections_overwrites_existing_file(spark, frame, tmp_path):
    path = tmp_path / "report.csv"
    path.write_text("an earlier report")
    schema = "place int, label string, amount decimal(10,2)"
    df = frame(schema, [(2, ' a,"b"\nc', None), (1, " x ", Decimal("1.5"))])
    assert (
        write_sections([Section("Full", df), Section("Empty", df.limit(0))], str(path))
        == 2
    )
    records = ["# Full", "label,amount", " x ,1.50", '" a,""b""\nc",', ""]
    records += ["# Empty", "label,amount", ""]
    assert path.read_text() == "".join(f"{record}\n" for record in records)
    assert collect_sorted_rows(read_records(spark, str(path))) == list(
        enumerate(records, 1)
    )
    assert [file.name for file in tmp_path.iterdir()] == ["report.csv"]
