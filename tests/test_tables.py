"""Tests for TableSet writes, release visibility and snapshot isolation."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from submart.sinks.errors import InvalidTargetError
from submart.sinks.tables import MAX_UPSERTS, TOMBSTONE_COLUMN, TableSet
from tests.comparing import assert_rows
from tests.crashes import Crash
from tests.sources import create_dataframe, local_path

SCHEMA_DDL = "key string, value int"


def test_writes_are_not_visible_until_published(spark, target):
    tables = TableSet(spark, target)
    tables.write("prices", create_dataframe(spark, [("a", 1)], SCHEMA_DDL))
    assert "prices" not in TableSet(spark, target)
    tables.publish(day="Monday")
    reader = TableSet(spark, target)
    assert_rows(reader.read("prices"), [("a", 1)])
    assert reader.notes == {"day": "Monday"}


def test_superseded_release_is_listed_and_stays_readable(spark, target):
    tables = TableSet(spark, target)
    snapshot_df = tables.write(
        "prices", create_dataframe(spark, [("a", 1)], SCHEMA_DDL)
    )
    snapshot_folders = tables.locations("prices")
    tables.publish()
    tables.write("prices", create_dataframe(spark, [("a", 2)], SCHEMA_DDL))
    tables.append("prices", create_dataframe(spark, [("b", 3)], SCHEMA_DDL))
    tables.publish()
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(TableSet(spark, target).read("prices"), [("a", 2), ("b", 3)])
    assert tables.superseded() == [
        *snapshot_folders,
        f"{tables.target}/_releases/000000000001.json",
    ]


def test_next_release_does_not_publish_on_error(spark, target):
    tables = TableSet(spark, target)
    with pytest.raises(Crash), tables.next_release():
        tables.write("prices", create_dataframe(spark, [("a", 1)], SCHEMA_DDL))
        raise Crash
    assert list(TableSet(spark, target)) == []


def test_second_concurrent_writer_fails_to_publish(spark, target):
    first_writer = TableSet(spark, target)
    second_writer = TableSet(spark, target)
    first_writer.publish(writer="first")
    with pytest.raises(FileExistsError):
        second_writer.publish(writer="second")
    assert TableSet(spark, target).notes == {"writer": "first"}


def test_rejects_target_owned_by_another_job(spark, target):
    TableSet(spark, target, job="refresh").publish()
    with pytest.raises(InvalidTargetError, match="belongs to refresh"):
        TableSet(spark, target, job="merge")


@pytest.mark.parametrize(
    "table_rows", [3, 40_000], ids=["folded into the table", "folded into one upsert"]
)
@pytest.mark.parametrize("by_key", [False, True])
def test_compaction_preserves_upserts_and_deletes(spark, target, table_rows, by_key):
    rng = random.Random(3)
    tables = TableSet(spark, target)
    expected = {str(n): n for n in range(table_rows)}
    tables.write(
        "prices",
        create_dataframe(spark, expected.items(), SCHEMA_DDL),
        key=["key"],
        by_key=by_key,
    )
    initial_folders = tables.locations("prices")
    for batch_id in range(MAX_UPSERTS + 2):
        changes = [
            (key, batch_id, rng.random() < 0.3)
            for key in rng.sample([None, "", "0", "1", "2", "new"], 3)
        ]
        tables.upsert(
            "prices",
            create_dataframe(
                spark, changes, f"{SCHEMA_DDL}, {TOMBSTONE_COLUMN} boolean"
            ).coalesce(1),
        )
        for key, value, is_deleted in changes:
            expected[key] = value
            if is_deleted:
                del expected[key]
    tables.publish()
    assert_rows(TableSet(spark, target).read("prices"), expected.items())
    assert (tables.locations("prices") == initial_folders) == (table_rows > 3)


def test_key_lookup_prunes_other_partitions(spark, target):
    tables = TableSet(spark, target)
    lookup_df = create_dataframe(spark, [("7", 0)], SCHEMA_DDL)
    tables.write(
        "prices",
        create_dataframe(spark, [(str(n), n) for n in range(200)], SCHEMA_DDL),
        key=["key"],
        by_key=True,
    )
    tables.upsert(
        "prices",
        create_dataframe(spark, [(str(n), -n) for n in range(100)], SCHEMA_DDL),
    )
    files = list(local_path(target).rglob("*.parquet"))
    (key_partition,) = {
        file.parent.name
        for file in files
        if "7" in pq.ParquetFile(file).read()["key"].to_pylist()
    }
    other_files = [file for file in files if file.parent.name != key_partition]
    for file in other_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")
    assert len(other_files) > 0.8 * len(files)
    assert_rows(tables.read_matching("prices", lookup_df, ["key"]), [("7", -7)])


def test_partition_overwrite_preserves_other_partitions(spark, target):
    tables = TableSet(spark, target)
    january_end = date(2026, 1, 31)
    february_end = date(2026, 2, 28)
    for day, value in ((january_end, 1), (february_end, 2), (january_end, 3)):
        tables.write_partition(
            "daily",
            create_dataframe(spark, [(day, value)], "day date, value int"),
            "day",
            day.isoformat(),
        )
    assert_rows(tables.read("daily"), [(january_end, 3), (february_end, 2)])
