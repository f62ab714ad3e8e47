"""Tests comparing the generic operators with plain Python, on uniform and skewed keys."""

import random
from unittest.mock import patch
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from salesops.operators import records, skew
from salesops.operators.components import connected_components
from salesops.operators.keyed import latest_by_key, aggregate_for_skew_join
from salesops.operators.sizes import prune_by_keys
from salesops.operators.skew import detect_hot_keys, join_one_to_many, salted_join
from tests.support import to_multiset, get_formatted_plan, values

NOW = datetime(2025, 5, 1, 6)
CRM_SCHEMA = "id STRING, object_type STRING, key STRING, a INT, b INT, last_modified_date TIMESTAMP_NTZ"


def follow_links(links, node):
    while node is not None:
        yield node
        node = links[node]


def generate_ascending_links(seed, size):
    """Generate long, branching chains in which every link points to a higher node ID."""
    rng = random.Random(seed)
    targets = (node + rng.choice([1, 1, 2, 3, 7]) for node in range(size))
    return {
        n: target if target < size and rng.random() > 0.005 else None
        for n, target in enumerate(targets)
    }


def test_latest_by_key_ranks_nulls_lowest_and_groups_null_keys(spark):
    rows = [
        (1, None, "a"),
        (1, 2, "b"),
        (2, None, "c"),
        (None, 1, "d"),
        (None, 3, None),
    ]
    latest_df = latest_by_key(
        spark.createDataFrame(rows, "key INT, rank INT, value STRING"), ["key"], "rank"
    )
    assert values(latest_df, "key", "value") == [(None, None), (1, "b"), (2, "c")]


@pytest.fixture
def small_tables_are_probed(monkeypatch):
    monkeypatch.setattr(skew, "PROBE_FROM_BYTES", 0)


def test_large_but_evenly_distributed_keys_are_not_hot(spark, configure):
    configure({"spark.sql.shuffle.partitions": 2000})
    assert (
        detect_hot_keys(spark.range(30_000_000).selectExpr("id % 3000 AS key"), ["key"])
        is None
    )


def test_table_is_probed_once_for_all_key_sets(spark, small_tables_are_probed):
    df = spark.range(300_000).selectExpr("id AS spread", "id % 2 AS crowded")
    with patch.object(skew, "_probe", wraps=skew._probe) as probe_spy:
        assert detect_hot_keys(df, ["spread"], and_later=[["crowded"]]) is None
        assert detect_hot_keys(df, ["crowded"]) is not None
    assert probe_spy.call_count == 1


def test_key_with_one_third_of_rows_is_detected_as_hot(spark, small_tables_are_probed):
    df = spark.range(300_000).selectExpr("IF(id % 3 = 0, NULL, id) AS key")
    assert values(df.where(detect_hot_keys(df, ["key"])).distinct(), "key") == [None]
    assert detect_hot_keys(spark.range(300_000), ["id"]) is None


@pytest.mark.parametrize("how", ["left", "full"])
def test_join_one_to_many_matches_plain_join(spark, small_keys_are_hot, how):
    unique_df = spark.range(1, 12).selectExpr("id AS key", "-id AS own")
    many_df = spark.range(60).selectExpr(
        "IF(id < 50, id % 3, id - 45) AS key", "id AS other"
    )
    joined_df = join_one_to_many(
        unique_df, many_df, ["key"], how, detect_hot_keys(many_df, ["key"])
    )
    assert to_multiset(joined_df.collect()) == to_multiset(
        unique_df.join(many_df, "key", how).collect()
    )


@pytest.mark.usefixtures("small_tables_are_probed")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_balances_partitions_without_aqe(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    fact_df = spark.range(300_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    dim_df = spark.range(200_000).selectExpr("id AS key", "id + 1 AS weight")
    joined_df = salted_join(fact_df, dim_df, ["key"], "id", how)
    agg_exprs = "count(*)", "sum(id * weight)"
    assert values(joined_df, *agg_exprs) == values(
        fact_df.join(dim_df, "key", how), *agg_exprs
    )
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_aqe_splits_hot_key_when_joining_to_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    fact_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = fact_df.join(
        aggregate_for_skew_join(spark.range(90_000), ["id AS key"], "count(*) AS n"),
        "key",
        "left",
    )
    totals_df = (
        skew.hide_partitioning(joined_df).groupBy("key").agg(expr("sum(id * n)"))
    )
    assert len(totals_df.collect()) == 60_001
    assert "skew=true" in get_formatted_plan(totals_df)


def test_prune_by_keys_applies_only_when_key_table_is_small(spark):
    large_df = spark.range(10_000_000)
    assert values(prune_by_keys(large_df, spark.range(5, 8), ["id"]), "id") == [5, 6, 7]
    assert prune_by_keys(large_df, spark.range(5_000_000), ["id"]) is large_df


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(4).sample(range(500), 500)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (2000, 2000),
    ]
    components = defaultdict(set)
    for row in connected_components(
        spark.createDataFrame(edges, "a LONG, b LONG")
    ).collect():
        components[row.leader].add(row.node)
    assert sorted(components.values(), key=min) == [
        set(path),
        set(range(1000, 1200)),
        {2000},
    ]


def test_upsert_overwrites_supplied_columns_and_is_idempotent(spark):
    existing_rows = [
        ("x", "T", "k", 1, 1, None),
        ("y", "T", "k", 2, 2, None),
        ("z", "U", "k", 3, 3, None),
    ]
    target_df = spark.createDataFrame(existing_rows, CRM_SCHEMA)
    changes_df = spark.createDataFrame(
        [("T", "k", None), ("T", "new", 5)], "object_type STRING, key STRING, a INT"
    )
    first_run_df = records.apply_upserts(
        target_df, records.upsert(target_df, changes_df, "key", NOW)
    )
    assert values(first_run_df, "old_id", "a", "b", "action") == [
        (None, 5, None, "inserted"),
        ("x", None, 1, "updated"),
        ("y", None, 2, "updated"),
        ("z", 3, 3, "kept"),
    ]
    first_run_df = first_run_df.select(*target_df.columns)
    second_run_df = records.apply_upserts(
        first_run_df, records.upsert(first_run_df, changes_df, "key", NOW)
    )
    assert to_multiset(
        second_run_df.select(*target_df.columns).collect()
    ) == to_multiset(first_run_df.collect())
