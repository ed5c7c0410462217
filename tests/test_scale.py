"""Tests for skew-handling operators and physical query plans."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tenderspark import storage
from tenderspark.operators import joins
from tenderspark.operators.graph import connected_components, find_roots
from tenderspark.operators.ids import with_new_ids
from tenderspark.operators.sequence import (
    partition_into_batches,
    with_row_numbers,
    with_running_totals,
)
from tenderspark.plans import exports, normalizing
from tests.building import make_df, lookups, table, values


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("slice_rows", [7, 100_000])
def test_running_totals_match_python_reference(spark, slice_rows):
    choice = random.Random(1).choice
    rows = [
        (
            choice(["hot", "hot", None, f"g{n % 40}"]),
            choice([None, "a", "é"]),
            n,
            choice(range(4)),
        )
        for n in range(-9, 600)
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] or "", row[2])):
        groups[row[0]].append(row)
    expected = [
        (row[2], total)
        for group_rows in groups.values()
        for row, total in zip(group_rows, accumulate(r[3] for r in group_rows))
    ]
    df = make_df("g string, major string, minor bigint, weight int", rows)
    totals_df = with_running_totals(
        df, ["g"], ["major", "minor"], {"total": F.col("weight")}, slice_rows
    )
    assert values(totals_df, "minor", "total") == sorted(expected)


@pytest.mark.parametrize("group", [["g"], []])
def test_row_numbering_spreads_skewed_group_across_partitions(spark, set_conf, group):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_numbers(
        spark.range(20_000).withColumn("g", F.lit("hot")),
        group,
        ["id"],
        "n",
        slice_rows=100,
    )
    rows = numbered_df.select("id", "n", F.spark_partition_id()).collect()
    assert all(n == row_id + 1 for row_id, n, _ in rows)
    assert (
        max(Counter(partition_id for _, _, partition_id in rows).values())
        < len(rows) / 4
    )


@pytest.mark.parametrize("count", [150, 160, 161, 171])
def test_slice_assignment_avoids_interpreted_higher_order_functions(
    spark, capsys, count
):
    batched_df = partition_into_batches(
        spark.range(count).withColumn("g", F.lit("hot")), ["g"], ["id"], 5, "batch", 10
    )
    assert values(batched_df, "id", "batch") == [(n, n // 5 + 1) for n in range(count)]
    assert "lambdafunction" not in get_query_plan(batched_df, capsys)


def test_batching_handles_thousands_of_slices_with_microsecond_timestamps(
    spark, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "200")
    df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "id", "timestamp_micros(id) AS at", "true AS g"
    )
    assert (
        partition_into_batches(df, ["g"], ["at"], 3, "batch", slice_rows=5)
        .filter("batch <> id DIV 3 + 1")
        .isEmpty()
    )


@pytest.mark.parametrize(("slice_rows", "least_tasks"), [(50, 5), (1000, 1)])
def test_skewed_group_spreads_across_partitions_without_splitting_batches(
    spark, set_conf, slice_rows, least_tasks
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr("id", "IF(id < 2990, 'hot', NULL) AS g")
    batched_df = partition_into_batches(df, ["g"], ["id"], 7, "batch", slice_rows)
    rows = batched_df.select("g", "batch", F.spark_partition_id(), "id").collect()
    batches = [
        (key, [row.id for row in batch_rows])
        for key, batch_rows in groupby(rows, key=lambda row: row[:3])
    ]
    expected = [
        ((n // 7 + 1), list(range(n, min(n + 7, 2990)))) for n in range(0, 2990, 7)
    ]
    assert (
        sorted((batch, ids) for (g, batch, _), ids in batches if g == "hot") == expected
    )
    assert sorted(len(ids) for (g, _, _), ids in batches if g is None) == [3, 7]
    assert (
        len({partition_id for (g, _, partition_id), _ in batches if g == "hot"})
        >= least_tasks
    )


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_join_to_own_aggregate_splits_skewed_partition(spark, set_conf, capsys, how):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 50 = 0, id, NULL) AS k"
    )
    joined_df = joins.skew_safe_join(
        skewed_df, skewed_df.groupBy("k").count(), ["k"], how
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_broadcast_joins_respect_size_thresholds(tables, set_conf, monkeypatch, capsys):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" in get_query_plan(
        normalizing.translate_fields(tables.spark, tables.folder), capsys
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_ROW_BYTES", 0)
    for query in (
        normalizing.translate_fields,
        normalizing.map_lookup_values,
        exports.export_json_feed,
    ):
        assert "Broadcast" not in get_query_plan(
            query(tables.spark, tables.folder), capsys
        )


def test_large_join_keys_are_not_broadcast_despite_low_row_count(
    spark, set_conf, monkeypatch, capsys
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_ROW_BYTES", 10_000)
    for length, expect_broadcast in ((10, True), (10_000, False)):
        keys_df = spark.range(3).selectExpr(f"repeat(string(id), {length}) AS title")
        assert (
            "Broadcast"
            in get_query_plan(joins.filter_by_keys(keys_df, keys_df), capsys)
        ) == expect_broadcast


def test_large_input_is_deduplicated_by_anti_join_to_avoid_full_shuffle(
    tables, monkeypatch, capsys
):
    expected = values(tables.listing(), "row_id", "title")
    assert len(expected) < tables.read("listing_rows").count()
    monkeypatch.setattr("tenderspark.operators.projection.SMALLEST_SPLIT_BYTES", 0)
    assert values(tables.listing(), "row_id", "title") == expected
    assert "LeftAnti" in get_query_plan(tables.listing(), capsys)


def test_find_roots_handles_chain_and_star_graphs(spark):
    edges = [(n, n - 1) for n in range(1, 40)] + [(n, 100) for n in range(101, 150)]
    roots_df = find_roots(make_df("node bigint, parent bigint", edges))
    expected = [(n, 0, n) for n in range(1, 40)] + [
        (n, 100, 1) for n in range(101, 150)
    ]
    assert values(roots_df, "node", "root", "depth") == expected


def test_connected_components_match_label_propagation(spark):
    rng = random.Random(3)
    path = rng.sample(range(1000, 1040), 40)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [
        *zip(path, path[1:]),
        (5, 5),
    ]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    components_df = connected_components(make_df("a bigint, b bigint", edges))
    assert values(components_df, "node", "root") == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_id_collisions_are_resolved_deterministically(spark):
    df = spark.range(60)
    existing_ids_df = spark.range(300).toDF("new_id")
    first_run, second_run = (
        values(
            with_new_ids(df, ["id"], "new_id", existing_ids_df, bits=11), "new_id", "id"
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert len({new_id for new_id, _ in first_run} - set(range(300))) == 60


def test_with_new_ids_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="unique"):
        with_new_ids(make_df("k int", [(1,), (1,)]), ["k"], "id")


def test_scans_use_predicate_pushdown_and_column_pruning(tables, capsys):
    plan = get_query_plan(exports.export_json_feed(tables.spark, tables.folder), capsys)
    assert (
        "EqualTo(is_published,true)" in plan
        and "GreaterThanOrEqual(update_date" in plan
    )
    assert "eligibility" not in plan and "org_website" not in plan
    assert "ReadSchema: struct<row_id:bigint,cpv_text:string>" in get_query_plan(
        normalizing.extract_cpv_codes(tables.spark, tables.folder), capsys
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert values(materialized_df, "id") == [0, 1, 2]
