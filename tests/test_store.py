from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, make_timestamp, rows, values, make_window_row
from tripflow.lake import Lake
from tripflow.operators import joins
from tripflow.plans.live_store import AVAILABILITY
from tripflow.plans.station_reference import STATION_REFERENCE
from tripflow.schemas import LONG, TEXT, struct
from tripflow.settings import Settings
from tripflow.sinks.database import Database
from tripflow.sinks.store import Store, Table

STOCK_SCHEMA = struct(item=TEXT, shelf=TEXT, count=LONG)
BY_SHELF_TABLE = Table(
    "by_shelf", STOCK_SCHEMA, keys=("item", "shelf"), partition="shelf"
)
BY_ITEM_TABLE = Table(
    "by_item", STOCK_SCHEMA, keys=("item",), partition="shelf", keys_move=True
)


@pytest.fixture
def stock(spark):
    return lambda *records: make_df(spark, STOCK_SCHEMA, records)


@pytest.fixture(params=["files", "database"])
def serving(request, spark, store, tmp_path):
    """Return a serving store backed by files or by a Derby database embedded in the Spark process."""
    return (
        store
        if request.param == "files"
        else Database(spark, f"jdbc:derby:memory:{tmp_path.name};create=true")
    )


def test_upsert_overwrites_by_key_and_is_idempotent(spark, serving):
    unchanged_row = (
        "1903998756008763591",
        "2041.10",
        "Café 😀 ",
        make_timestamp(0.000001),
    )
    updated_row = ("b", None, None, make_timestamp(60))
    inserted_row = ("c", "C", "x" * 400, make_timestamp(60))
    assert rows(serving.read(STATION_REFERENCE)) == []
    serving.upsert(
        STATION_REFERENCE,
        make_df(
            spark,
            STATION_REFERENCE.schema,
            [unchanged_row, ("b", "B", "Old", make_timestamp(0))],
        ),
    )
    for _ in range(2):
        serving.upsert(
            STATION_REFERENCE,
            make_df(spark, STATION_REFERENCE.schema, [updated_row, inserted_row]),
        )
        assert rows(serving.snapshot().read(STATION_REFERENCE)) == [
            unchanged_row,
            updated_row,
            inserted_row,
        ]


def test_failed_upsert_leaves_table_unchanged(serving, stock):
    serving.upsert(BY_SHELF_TABLE, stock(("bell", "top", 1)))
    failing_expr = F.when(
        F.col("item") == "lamp", F.raise_error("lost on purpose")
    ).otherwise(F.col("count"))
    updates_df = (
        stock(("bell", "top", 2), ("lamp", "top", 3))
        .repartition(2)
        .withColumn("count", failing_expr)
    )
    with pytest.raises(Exception, match="lost on purpose"):
        serving.upsert(BY_SHELF_TABLE, updates_df)
    assert rows(serving.read(BY_SHELF_TABLE)) == [("bell", "top", 1)]


def test_upsert_rewrites_only_affected_partitions(store, stock):
    store.upsert(
        BY_SHELF_TABLE,
        stock(("bell", "a/b=c %", 1), ("lamp", "a/b=c %", 1), ("bell", "low", 1)),
    )
    snapshot_before = store.snapshot()
    store.upsert(BY_SHELF_TABLE, stock(("bell", "a/b=c %", 2)))
    assert store.snapshot().changed_since(snapshot_before, BY_SHELF_TABLE) == {
        "a/b=c %"
    }
    assert rows(store.read(BY_SHELF_TABLE)) == [
        ("bell", "a/b=c %", 2),
        ("bell", "low", 1),
        ("lamp", "a/b=c %", 1),
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_upsert_moves_key_between_partitions_and_never_matches_null_keys(
    store, stock, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    store.upsert(BY_ITEM_TABLE, stock(("bell", "top", 1), (None, "low", 1)))
    store.upsert(BY_ITEM_TABLE, stock(("bell", "low", 2), (None, "low", 2)))
    assert rows(store.read(BY_ITEM_TABLE)) == [
        ("bell", "low", 2),
        (None, "low", 1),
        (None, "low", 2),
    ]
    assert store.snapshot().partitions(BY_ITEM_TABLE) == ["low"]


def test_merge_aggregates_into_both_recent_and_older_periods(spark, store):
    table = Table(
        "hourly",
        struct(hour=LONG, rides=LONG),
        keys=("hour",),
        partition="hour div 24",
        period="hour",
    )
    expected = Counter()
    for hours in ([1, 2, 3], [3, 4], [4, 5, 24], [3], [2, 25]):
        expected.update(hours)
        with store.transaction() as txn:
            rides_df = make_df(spark, table.schema, [(hour, 1) for hour in hours])
            txn.merge(
                table,
                rides_df,
                lambda df: df.groupBy("hour").agg(F.sum("rides").alias("rides")),
            )
        assert rows(store.read(table)) == sorted(expected.items())


def test_transaction_is_atomic(spark, store, stock):
    reader = Store(spark, store.root)
    with store.transaction() as txn:
        txn.upsert(BY_SHELF_TABLE, stock(("bell", "top", 1)))
        txn.upsert(BY_ITEM_TABLE, stock(("bell", "top", 1)))
        assert rows(txn.read(BY_SHELF_TABLE)) and not rows(reader.read(BY_SHELF_TABLE))
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.upsert(BY_SHELF_TABLE, stock(("bell", "top", 2)))
        raise InterruptedError
    assert (
        rows(reader.read(BY_SHELF_TABLE))
        == rows(reader.read(BY_ITEM_TABLE))
        == [("bell", "top", 1)]
    )


def test_reader_snapshot_is_isolated_from_later_writes(store, stock):
    store.replace(BY_SHELF_TABLE, stock(("bell", "top", 1)))
    snapshot_df = store.read(BY_SHELF_TABLE)
    store.replace(BY_SHELF_TABLE, stock(("lamp", "low", 2)))
    assert rows(snapshot_df) == [("bell", "top", 1)]
    assert rows(store.read(BY_SHELF_TABLE)) == [("lamp", "low", 2)]


def test_concurrent_write_conflict_rejects_later_commit(spark, store, stock):
    with pytest.raises(FileExistsError), store.transaction() as txn:
        txn.upsert(BY_SHELF_TABLE, stock(("bell", "top", 1)))
        Store(spark, store.root).upsert(BY_SHELF_TABLE, stock(("bell", "top", 2)))
    assert rows(store.read(BY_SHELF_TABLE)) == [("bell", "top", 2)]


def test_writer_deletes_own_stale_folders_and_only_lists_inherited_ones(
    spark, store, stock
):
    store.replace(BY_SHELF_TABLE, stock(("bell", "top", 0)))
    (inherited_folder,) = Path(store.data_folder).iterdir()
    next_run_store = Store(spark, store.root, keep_seconds=0)
    for count in range(1, 6):
        next_run_store.replace(BY_SHELF_TABLE, stock(("bell", "top", count)))
    assert len(list(Path(store.data_folder).iterdir())) == 3
    assert str(inherited_folder) in next_run_store.unused_paths()
    assert rows(Store(spark, store.root).read(BY_SHELF_TABLE)) == [("bell", "top", 5)]


def test_jobs_sharing_lake_clean_up_data_superseded_in_same_run(spark, tmp_path, stock):
    lake = Lake(spark, Settings(str(tmp_path), keep_seconds="0"))
    for count in range(5):
        lake.gold.replace(BY_SHELF_TABLE, stock(("bell", "top", count)))
    assert [len(store.unused_paths()) for store in lake.stores()] == [1]


def test_upsert_rejects_duplicate_keys(store, stock):
    with pytest.raises(ValueError, match="repeats the key"):
        store.upsert(BY_SHELF_TABLE, stock(("bell", "top", 1), ("bell", "top", 2)))
    assert rows(store.read(BY_SHELF_TABLE)) == []


def test_upsert_rewrites_only_affected_file_within_partition(store, stock):
    shelf = "a/b=c %+"
    expected = dict.fromkeys(map(str, range(40)), 1)
    items_df = stock(*((item, shelf, 1) for item in expected)).repartition(4)
    store.upsert(
        Table("by_item", STOCK_SCHEMA, ("item",), "shelf", arrives_grouped=True),
        items_df,
    )
    for item in ("7", "8", "7"):
        files_before, expected[item] = (
            set(store.read(BY_ITEM_TABLE).inputFiles()),
            expected[item] + 1,
        )
        store.upsert(BY_ITEM_TABLE, stock((item, shelf, expected[item])))
        assert len(files_before - set(store.read(BY_ITEM_TABLE).inputFiles())) == 1
        assert rows(store.read(BY_ITEM_TABLE), "item", "count") == sorted(
            expected.items()
        )
    assert any(path.endswith(".parquet") for path in store.unused_paths())


def test_small_appends_are_compacted_once_and_still_support_lookups(
    store, stock, monkeypatch
):
    monkeypatch.setattr("tripflow.sinks.store._APPENDS_PER_FOLDER", 2)
    for count in range(7):
        with store.transaction() as txn:
            appended = txn.append(
                BY_SHELF_TABLE, stock((None, "top", count), (str(count), "top", 0))
            )
            assert values(store.snapshot().lookup(appended), "count") == list(
                range(count)
            )
    assert len(store.snapshot().paths()) == 4


def test_externally_created_jdbc_table_is_read_in_parallel(spark):
    url = "jdbc:derby:memory:foreign;create=true"
    expected = [make_window_row("a", index, 1.0) for index in (-(10**6), *range(40))]
    external_df = make_df(spark, AVAILABILITY.schema, expected).toDF(
        *map(str.upper, AVAILABILITY.schema.names)
    )
    external_df.write.jdbc(url, AVAILABILITY.name)
    result_df = Database(spark, url, connections=4).read(AVAILABILITY)
    assert (
        result_df.columns == AVAILABILITY.schema.names and rows(result_df) == expected
    )
    assert max(values(result_df.groupBy(F.spark_partition_id()).count(), "count")) <= 11
