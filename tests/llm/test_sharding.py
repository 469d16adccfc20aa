from collections import Counter

import pytest
from pyspark.sql import functions as F

from escheat.llm.sharding import Shard, Topology, assign_shards, shard_for_key
from tests.compare import assert_same_rows, group_rows
from tests.llm import plain

TOPOLOGY = Topology.uniform(3, 2, 2)
N_KEYS = 60_000


def count_key_moves(spark, old_topology, new_topology):
    """Count keys per (old shard, new shard) pair, including keys that stay on the same shard."""
    assignments_df = spark.range(N_KEYS).select(
        shard_for_key(F.col("id"), old_topology).alias("old"),
        shard_for_key(F.col("id"), new_topology).alias("new"),
    )
    return Counter(
        {
            (old, new): count
            for old, new, count in assignments_df.groupBy("old", "new")
            .count()
            .collect()
        }
    )


def test_shard_for_key_matches_reference(spark):
    weighted_topology = (
        TOPOLOGY.with_weight(0, 5).with_weight(3, 0).with_shard("region-1", "rack-0", 2)
    )
    keys_df = spark.range(-500, 500).selectExpr("nullif(id, 0) AS key")
    for key, actual in keys_df.select(
        "key", shard_for_key(F.col("key"), weighted_topology, seed=7)
    ).collect():
        assert actual == plain.shard(key, weighted_topology, seed=7)


def test_duplicates_are_spaced_apart_and_evenly_distributed_within_shard(spark):
    df = (
        spark.range(3000)
        .selectExpr("id % 2000 AS doc_id")
        .union(spark.range(9).selectExpr("-1"))
    )
    assignments = assign_shards(df, Topology.uniform(1, 1, 1)).collect()
    assert sorted(row.slot for row in assignments) == list(range(3009))
    duplicate_pairs = [
        doc_rows
        for doc_rows in group_rows(assignments, lambda row: row.doc_id).values()
        if len(doc_rows) == 2
    ]
    assert (
        min(abs(first.slot - second.slot) for first, second in duplicate_pairs)
        > 3009 / 5
    )
    decile_counts = Counter(
        row.slot * 10 // 3009 for pair in duplicate_pairs for row in pair
    )
    assert all(170 < decile_counts[decile] < 230 for decile in range(10))


def test_shard_sizes_are_proportional_to_weights(spark):
    weighted_topology = (
        TOPOLOGY.with_weight(0, 5).with_weight(3, 0).with_weight(11, 0.5)
    )
    counts = count_key_moves(spark, weighted_topology, weighted_topology)
    total_weight = sum(shard.weight for shard in weighted_topology.shards)
    for shard in weighted_topology.shards:
        assert counts[shard.number, shard.number] == pytest.approx(
            N_KEYS * shard.weight / total_weight, rel=0.07
        )


@pytest.mark.parametrize(
    "place", [("region-0", "rack-1"), ("region-1", "new"), ("new", "new")]
)
def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(spark, place):
    for topology in (TOPOLOGY, TOPOLOGY.with_shard(*place)):
        n_shards = len(topology.shards)
        move_counts = {
            pair: count
            for pair, count in count_key_moves(
                spark, topology, topology.with_shard(*place)
            ).items()
            if len({*pair}) > 1
        }
        assert {new for _, new in move_counts} == {n_shards}
        assert sum(move_counts.values()) == pytest.approx(
            N_KEYS / (n_shards + 1), rel=0.07
        )


def test_increasing_shard_weight_moves_keys_only_into_subtrees_containing_it(spark):
    for old, new in count_key_moves(spark, TOPOLOGY, TOPOLOGY.with_weight(0, 3)):
        if old // 4 != new // 4:
            assert new // 4 == 0
        elif old // 2 != new // 2:
            assert new // 2 == 0
        else:
            assert new in (old, 0)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, odd, many_tasks):
    df = odd.select("doc_id", "lang").union(
        spark.range(3000).selectExpr("if(id % 3 = 0, NULL, id)", "string(id)")
    )
    assignments = assign_shards(df, TOPOLOGY).collect()
    for shard_rows in group_rows(assignments, lambda row: row.shard).values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    assert all(
        len({row.shard for row in doc_rows}) == 1
        for doc_rows in group_rows(assignments, lambda row: row.doc_id).values()
    )
    assert_same_rows(assign_shards(df.repartition(5), TOPOLOGY).collect(), assignments)


def test_hot_key_is_distributed_across_partitions(spark, many_tasks):
    assignments_df = assign_shards(
        spark.range(7000).selectExpr("0 AS doc_id", "id"), TOPOLOGY
    )
    rows = assignments_df.select(F.spark_partition_id().alias("task"), "slot").collect()
    assert max(Counter(row.task for row in rows).values()) < 3500


@pytest.mark.parametrize(
    ("text", "shuffle_by"), [("'same'", None), ("string(id % 700)", "doc_id")]
)
def test_large_duplicate_group_is_distributed_across_partitions_and_slots(
    spark, many_tasks, text, shuffle_by
):
    duplicates_df = spark.range(6000).selectExpr(
        "bigint(NULL) AS doc_id", f"{text} AS content"
    )
    df = duplicates_df.union(
        spark.range(3000).selectExpr("id % 2000", "'other'")
    ).withColumn("batch", F.expr("map(1, 2)"))
    single_shard = Topology.uniform(1, 1, 1)
    assignments = (
        assign_shards(df, single_shard, shuffle_by=shuffle_by)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.slot for row in assignments) == list(range(9000))
    assert Counter(row[:2] for row in assignments) == Counter(
        row[:2] for row in df.collect()
    )

    duplicate_rows = [row for row in assignments if row.doc_id is None]
    assert max(Counter(row.task for row in duplicate_rows).values()) < 2000
    decile_counts = Counter(row.slot // 900 for row in duplicate_rows)
    assert all(500 < decile_counts[decile] < 700 for decile in range(10))

    rerun_assignments = assign_shards(
        df.repartition(5), single_shard, shuffle_by=shuffle_by, heap_rows=100
    ).collect()
    assert {row.slot: row[:3] for row in rerun_assignments} == {
        row.slot: row[:3] for row in assignments
    }


@pytest.mark.parametrize("weights", [(), (0,), (1, -1), (1, float("nan"))])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Topology(
            tuple(
                Shard(number, "region", "rack", weight)
                for number, weight in enumerate(weights)
            )
        )
