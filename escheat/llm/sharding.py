"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards. Built-in functions only.

At each level, every child of the current node is scored as ``-ln(u) / weight``, where ``u`` is a hash of the row key
and the child's name, and the lowest score is selected. Each child is therefore selected in proportion to its weight,
and its score is independent of its siblings. When a weight changes, rows move only into or out of the affected
subtrees.
"""

import json
import math
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escheat.llm.frames import (
    BUCKETS_PER_PARTITION,
    PassthroughColumns,
    compute_bucket_offsets,
    uniform_hash,
)
from escheat.operators.joins import skew_join
from escheat.operators.ranking import running_total
from escheat.scratch import materialize
from escheat.session import shuffle_partitions

DUPLICATE_BATCH_ROWS = 4_096
# Round-robin order for spreading duplicates across a shard's quarters, as offsets from the first copy's quarter.
_QUARTERS = [0, 2, 1, 3]


@dataclass(frozen=True)
class Shard:
    """A leaf node of the topology tree.

    Shards added in the same ``expansion`` are hashed as separate subtrees, even within an existing region or rack.
    Otherwise, some of the rows that their weight moves to that region would be assigned to its existing shards.
    """

    number: int
    region: str
    rack: str
    weight: float = 1.0
    expansion: int = 0

    @property
    def path(self) -> tuple:
        return (self.region, self.expansion), self.rack, self.number


@dataclass(frozen=True)
class Topology:
    """The shard layout of a store. A rack or region's weight is the sum over its shards; weight 0 drains a shard."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("two shards have the same number")
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )

    @staticmethod
    def uniform(
        regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "Topology":
        """Create a topology of equally weighted shards, numbered from 0."""
        locations = enumerate(
            product(range(regions), range(racks_per_region), range(shards_per_rack))
        )
        return Topology(
            tuple(
                Shard(n, f"region-{region}", f"rack-{rack}")
                for n, (region, rack, _) in locations
            )
        )

    def with_shard(self, region: str, rack: str, weight: float = 1.0) -> "Topology":
        """Return a copy with a new shard under the next number. Only the rows assigned to the new shard move."""
        number = max(shard.number for shard in self.shards) + 1
        expansion = max(shard.expansion for shard in self.shards) + 1
        return Topology((*self.shards, Shard(number, region, rack, weight, expansion)))

    def with_weight(self, number: int, weight: float) -> "Topology":
        """Return a copy with the weight of one shard updated."""
        return Topology(
            tuple(
                replace(shard, weight=weight) if shard.number == number else shard
                for shard in self.shards
            )
        )

    def levels(self) -> list[list[list[dict]]]:
        """Return the child nodes (``name``, ``weight``, ``node``) at each level, grouped by parent.

        ``node`` is the child's index into the next level, or the shard number at the leaf level.
        """
        active_shards = sorted(
            (shard for shard in self.shards if shard.weight),
            key=lambda shard: shard.path,
        )
        levels, parent_ids = [], {(): 0}
        for depth in (1, 2, 3):
            weights: dict[tuple, float] = {}
            for shard in active_shards:
                weights[shard.path[:depth]] = (
                    weights.get(shard.path[:depth], 0.0) + shard.weight
                )
            node_ids = {
                path: path[-1] if depth == 3 else index
                for index, path in enumerate(weights)
            }
            children = [[] for _ in parent_ids]
            for path, weight in weights.items():
                children[parent_ids[path[:-1]]].append(
                    {"name": json.dumps(path), "weight": weight, "node": node_ids[path]}
                )
            levels.append(children)
            parent_ids = node_ids
        return levels


def shard_for_key(key: Column, topology: Topology, seed: int = 0) -> Column:
    """Return a key's shard number by selecting the lowest-scoring child at each level. Null is a valid key."""

    def score_child(child: Column) -> Column:
        score = (
            -F.log(uniform_hash(seed, key.cast("string"), child["name"]))
            / child["weight"]
        )
        return F.struct(score.alias("straw"), child["node"].alias("node"))

    node = F.lit(0)
    for level in topology.levels():
        children = F.from_json(
            F.lit(json.dumps(level)),
            "array<array<struct<name:string, weight:double, node:int>>>",
        )
        node = F.array_min(F.transform(F.get(children, node), score_child))["node"]
    return node


def _salt_duplicate_rows(
    duplicates: DataFrame, row_hash: Column, heap_rows: int, seed: int
) -> DataFrame:
    """Recompute each row's ``draw`` from its ``row_hash``, salted with its row number among identical rows.

    Identical rows are numbered in batches of ``heap_rows``. Their relative order does not affect the result.
    """
    # Materialize the nondeterministic batch ids before using them, so task retries can't change them.
    batch_id = F.expr(f"monotonically_increasing_id() div {heap_rows}")
    batched = materialize(
        duplicates.withColumns({"content": row_hash, "batch": batch_id})
    )
    keys = ["shard", "content", "batch"]
    offsets = running_total(
        batched.groupBy(*keys).count(), ["batch"], ["shard", "content"]
    )
    salt = F.col("before") + F.row_number().over(
        Window.partitionBy(*keys).orderBy("batch")
    )
    return (
        batched.join(offsets, keys)
        .withColumn("draw", uniform_hash(seed, "content", salt))
        .select(*duplicates.columns)
    )


def assign_shards(
    df: DataFrame,
    topology: Topology,
    key: str = "doc_id",
    shuffle_by: str | None = None,
    seed: int = 0,
    heap_rows: int = DUPLICATE_BATCH_ROWS,
) -> DataFrame:
    """Add each row's ``shard``, determined only by ``key``, and its contiguous, zero-based ``slot`` in that shard.

    Slots are ordered by a seeded hash of the whole row and computed over many hash buckets per shard, so neither a
    shard nor a hot key is processed by a single task. Passing a nearly unique column as ``shuffle_by`` lets the
    counting pass prune the other columns. Rows with equal keys, including null, share a shard. Duplicates (identical
    rows, or rows with the same ``shuffle_by`` value) are distributed round-robin across the shard's quarters, with a
    full quarter between the first two, so a trainer doesn't read them consecutively. ``df`` is scanned twice and
    shuffled once.

    Groups of more than ``heap_rows`` duplicates are instead salted across all buckets of their shard to avoid task
    skew. This requires one more scan of ``df``, and only the rows in those groups are materialized and reshuffled.
    """
    passthrough = PassthroughColumns(df)
    weights = [shard.weight for shard in topology.shards]
    n_buckets = math.ceil(
        BUCKETS_PER_PARTITION
        * shuffle_partitions(df.sparkSession)
        * max(weights)
        / sum(weights)
    )
    sort_key = uniform_hash(
        seed,
        F.lit("slot"),
        passthrough[shuffle_by] if shuffle_by else passthrough.row_hash(),
    )
    sharded = passthrough.rows.withColumns(
        {"shard": shard_for_key(passthrough[key], topology, seed), "draw": sort_key}
    )
    group_keys = ["shard", "draw"]
    counts = materialize(sharded.groupBy(*group_keys).count())
    hot_keys = counts.filter(F.col("count") > heap_rows).select(*group_keys)
    if not hot_keys.isEmpty():
        hot_keys = materialize(hot_keys)
        salted = _salt_duplicate_rows(
            skew_join(sharded, hot_keys, group_keys, "semi"),
            passthrough.row_hash(),
            heap_rows,
            seed,
        )
        sharded = skew_join(sharded, hot_keys, group_keys, "anti").unionByName(salted)
        counts = counts.filter(F.col("count") <= heap_rows).union(
            salted.select(*group_keys, F.lit(1))
        )
        counts = counts.groupBy(*group_keys).agg(F.sum("count").alias("count"))

    # Duplicates share a ``home`` partition key so they can be numbered together. It maps to one bucket per quarter.
    sharded, bucketed_counts = (
        table.withColumn("home", F.floor(F.col("draw") * n_buckets))
        for table in (sharded, counts)
    )
    quarter_offset = F.get(F.lit(_QUARTERS), (F.col("copy") % 4).cast("int"))
    bucket = F.pmod(
        F.xxhash64("draw") % 4 + quarter_offset, F.lit(4)
    ) * n_buckets + F.col("home")

    bucketed_counts = bucketed_counts.withColumn(
        "copy", F.expr("explode(sequence(0, least(count, 4) - 1))")
    ).withColumn("bucket", bucket)
    # Safe to broadcast: one row per shard and bucket, regardless of input size.
    offsets = F.broadcast(
        compute_bucket_offsets(
            bucketed_counts, "shard", F.expr("(count - copy + 3) div 4")
        )
    )

    copy_index = (
        F.row_number().over(
            Window.partitionBy("shard", "home", "draw").orderBy(passthrough.row_hash())
        )
        - 1
    )
    numbered = (
        sharded.repartition("shard", "home")
        .withColumn("copy", copy_index)
        .withColumn("bucket", bucket)
    )
    bucket_window = Window.partitionBy("shard", "bucket", "home").orderBy(
        "draw", "copy"
    )
    slot = F.col("bucket_start") + F.row_number().over(bucket_window) - 1
    return passthrough.restore(
        numbered.join(offsets, ["shard", "bucket"], "left").withColumn("slot", slot),
        "shard",
        "slot",
    )
