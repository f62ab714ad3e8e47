"""Tests for source readers, scratch storage and the table store."""

from datetime import datetime
from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from salesops.plans import lookups
from salesops.sources.readers import FolderSource, JdbcSource, SchemaError
from salesops.sources.scratch import (
    discard,
    discarded_afterwards,
    materialize,
    materialize_with_metrics,
    get_checkpoint_dir,
)
from salesops.sources.store import LastRun, Store
from salesops.sources.tables import LOOKUP, MEMBERS, ORDERS, REASSIGNMENTS, Table
from tests.support import (
    member,
    order,
    get_formatted_plan,
    stopped_before_publishing,
    values,
)

NOTES = Table("note")
MONDAY = datetime(2025, 4, 21, 6)
TUESDAY = datetime(2025, 4, 22, 6)
ID_AND_VERSION = ("catering_member_dw_id", "version")


def reopen_store(store):
    return Store(store.source, store.folder)


def with_version(store, member_id, version):
    member_df = store.read(MEMBERS).where(f"catering_member_dw_id = {member_id}")
    return member_df.drop("version").selectExpr("*", f"{version}L AS version")


def test_schema_error_reports_missing_column_and_type_mismatch(spark, tmp_path):
    columns = {"dw_id": ["1"], "dim_name": ["day"], "code": ["a"], "label": ["b"]}
    pq.write_table(pa.table(columns), tmp_path / "dim_lookup.parquet")
    with pytest.raises(
        SchemaError, match="dw_id is string, not bigint; column day_date is missing"
    ):
        FolderSource(spark, tmp_path).check(LOOKUP)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**9, True), (10, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    store_of, configure, monkeypatch, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("salesops.operators.sizes.BROADCAST_AT_MOST_BYTES", limit)
    store = store_of()
    joined_df = store.read(ORDERS).join(lookups.days(store.read(LOOKUP)), "day_dw_id")
    assert ("Broadcast" in get_formatted_plan(joined_df)) == is_broadcast


def test_jdbc_read_is_partitioned_by_key_range(spark):
    mock_spark = MagicMock()
    mock_options = mock_spark.read.format.return_value.options
    mock_options.return_value.load.return_value.first.return_value = (5, 900)
    JdbcSource(mock_spark, {"url": "jdbc:made-up"}, partitions=4).read(REASSIGNMENTS)
    expected_options = {
        "url": "jdbc:made-up",
        "dbtable": "change_record",
        "partitionColumn": "change_seq",
        "lowerBound": "5",
        "upperBound": "900",
        "numPartitions": "4",
    }
    assert expected_options.items() <= mock_options.call_args.kwargs.items()


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df, metrics = materialize_with_metrics(spark.range(5), total="sum(id)")
    assert metrics == {"total": 10}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert materialize(spark.range(0)).collect() == []


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_amend_writes_full_snapshot_and_leaves_source_unchanged(store_of):
    store = store_of(members=[member(1), member(2), member(3)])
    for version in (7, 5):
        with store.run("job") as run:
            write_result = run.amend(
                MEMBERS, with_version(store, 1, version), with_version(store, 2, 0)
            )
    stored_df = reopen_store(store).read(MEMBERS)
    assert values(stored_df, *ID_AND_VERSION) == [
        (1, 5),
        (3, 0),
    ] and "Join" not in get_formatted_plan(stored_df)
    assert (
        values(write_result.rows(), *ID_AND_VERSION) == [(1, 5)]
        and write_result.count() == 1
    )
    assert len(store.folders_in_use()) == 1 and store.written_tables() == {
        MEMBERS.name: MEMBERS
    }
    assert store.source.read(MEMBERS).count() == 3


@pytest.mark.parametrize(("most_parts", "rewritten"), [(100, [3, 2]), (1, [5, 5])])
def test_only_affected_day_partitions_are_rewritten(
    spark, store_of, monkeypatch, most_parts, rewritten
):
    monkeypatch.setattr("salesops.sources.store.MOST_PARTS", most_parts)
    store = store_of(
        orders=[order(n, day_dw_id=day) for n, day in enumerate([1, 1, 2, 3, None])]
    )
    row_counts = []
    for order_id, day in ((0, 2), (1, None)):
        order_df = store.read(ORDERS).where(f"cafe_ord_dw_id = {order_id}")
        with store.run("job") as run:
            write_result = run.amend(
                ORDERS, order_df.withColumn("day_dw_id", lit(day).cast("long"))
            )
        row_counts.append(
            spark.read.parquet(
                f"{store.folder}/{ORDERS.name}/run={write_result.folder}"
            ).count()
        )
    assert row_counts == rewritten
    order_days = values(reopen_store(store).read(ORDERS), "cafe_ord_dw_id", "day_dw_id")
    assert order_days == list(enumerate([2, None, 2, 3, None]))


def test_append_adds_rows_and_replace_overwrites_table(spark, store_of):
    store = store_of()
    with pytest.raises(LookupError):
        store.read(NOTES)
    for start_id in (0, 2):
        with store.run("job") as run:
            run.append(NOTES, spark.range(start_id, start_id + 2))
    assert values(store.read(NOTES), "id") == [0, 1, 2, 3]
    with store.run("job") as run:
        run.replace(NOTES, spark.range(1))
    assert values(store.read(NOTES), "id") == [0]


def test_run_records_current_and_previous_timestamps_and_row_counts(spark, store_of):
    store = store_of()
    store.set_last_run("job", MONDAY)
    for _ in range(2):
        with store.run("job", TUESDAY) as run:
            run.append(NOTES, spark.range(3))
    assert reopen_store(store).last_run("job") == LastRun(
        TUESDAY, MONDAY, -1, {"note": 3}
    )
    assert store.has_run("job", TUESDAY) and not store.has_run("other", MONDAY)


def test_store_needs_only_latest_commit_marker(store_of):
    store = store_of()
    for hour in range(12):
        store.set_last_run("job", MONDAY.replace(hour=hour))
    for old_marker in sorted(Path(store.folder).glob("_markers/*.json"))[:-1]:
        old_marker.unlink()
    assert reopen_store(store).last_run("job").time == MONDAY.replace(hour=11)


def test_run_commits_nothing_if_any_write_fails(spark, store_of):
    store = store_of(members=[member(1)])
    with pytest.raises(PySparkException), store.run("job", MONDAY) as run:
        run.amend(MEMBERS, with_version(store, 1, 9))
        run.append(NOTES, spark.range(1).selectExpr("id / id AS impossible"))
    with stopped_before_publishing(), store.run("job", MONDAY) as run:
        run.amend(MEMBERS, with_version(store, 1, 9))
    for store_instance in (store, reopen_store(store)):
        assert values(store_instance.read(MEMBERS), *ID_AND_VERSION) == [(1, 0)]
        assert store_instance.last_run("job") == LastRun()


def test_run_cannot_overwrite_concurrent_commit(store_of):
    store = store_of(members=[member(1)])
    other_store = reopen_store(store)
    with pytest.raises(FileExistsError), other_store.run("slow") as slow_run:
        slow_run.amend(MEMBERS, with_version(other_store, 1, 2))
        with store.run("fast") as fast_run:
            fast_run.amend(MEMBERS, with_version(store, 1, 1))
    assert values(reopen_store(store).read(MEMBERS), *ID_AND_VERSION) == [(1, 1)]


def test_cleanup_scope_deletes_only_its_own_intermediate_tables(spark):
    def exists(uri):
        return Path(urlparse(uri).path).exists()

    outer_df = materialize(spark.range(3))
    with discarded_afterwards():
        inner_files = materialize(outer_df).inputFiles()
    assert all(map(exists, outer_df.inputFiles())) and not any(map(exists, inner_files))
    with pytest.raises(KeyError):
        discard(spark.read.parquet(*outer_df.inputFiles()))
