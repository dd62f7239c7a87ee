"""Balanced sharding that keeps most assignments stable when the shard count changes.

This is consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam 2018). Every shard owns many
virtual nodes on a ring of 64-bit hashes. A row is assigned to the first node clockwise from its key's hash whose
shard still has capacity.
"""

import hashlib
import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from galley.llm.expressions import constant_array, count_below
from galley.operators.skew import join_lookup
from galley.session import materialize


class RoutingGroup(NamedTuple):
    """An arc's unique-key rows or its duplicate-key rows. They probe the same nodes, so they are counted together."""

    is_single: bool
    arc: int


class Placement(NamedTuple):
    """The assignment of a routing group's next `rows` rows to the shard `hops` nodes past their preferred node."""

    lot: RoutingGroup
    hops: int
    rows: int
    shard: int
    first_slot: int


class HashRing:
    """A consistent hash ring of `num_shards` shards. *Arc* `i` is the hash range ending at the `i`-th virtual node."""

    def __init__(self, num_shards: int, virtual_nodes: int = 128):
        if num_shards < 1 or virtual_nodes < 1:
            raise ValueError("A ring needs at least one shard and one virtual node")
        nodes = sorted(
            (_node_position(shard, n), shard)
            for shard in range(num_shards)
            for n in range(virtual_nodes)
        )
        self.shards = num_shards
        self.positions, self.owners = zip(*nodes)

    def arc(self, key_hash: Column) -> Column:
        return count_below(constant_array(self.positions, "bigint"), key_hash) % len(
            self.positions
        )

    def place(
        self, group_sizes: Mapping[RoutingGroup, int], slack: float = 0.0
    ) -> Iterator[Placement]:
        """Yield shard placements, given only the row count of each routing group.

        All rows probe their current node before any probes its next, which keeps as many as possible on their
        preferred shard. Duplicate-key rows are placed first, so unique-key rows overflow first when a shard fills up.
        """
        total_rows = sum(group_sizes.values())
        base_capacity, remainder = divmod(
            total_rows + math.ceil(slack * total_rows), self.shards
        )
        loads = [0] * self.shards
        pending = sorted(
            (group.is_single, 0, group, num_rows)
            for group, num_rows in group_sizes.items()
        )
        while pending:
            _, hops, group, num_rows = heapq.heappop(pending)
            shard = self.owners[(group.arc + hops) % len(self.owners)]
            if num_assigned := min(
                num_rows, base_capacity + (shard < remainder) - loads[shard]
            ):
                yield Placement(group, hops, num_assigned, shard, loads[shard])
                loads[shard] += num_assigned
            if num_assigned < num_rows:
                heapq.heappush(
                    pending, (group.is_single, hops + 1, group, num_rows - num_assigned)
                )


def assign_shards(
    df: DataFrame,
    ring: HashRing,
    key_col: str = "text",
    id_col: str = "doc_id",
    slack: float = 0.0,
) -> DataFrame:
    """Add or replace the columns `shard` and `slot`, a row's contiguous zero-based index within its shard.

    No shard gets more than 1 + `slack` times the mean row count, rounded up. With no slack, shard sizes differ by
    at most one row; with more slack, fewer rows move when a shard is added. Rows with equal keys, including null,
    are colocated in id order unless their shard fills up, so shards stay balanced even if a hot key holds a third
    of all rows. Duplicate rows each get their own slot. If there are fewer rows than shards, the last shards stay
    empty. The result does not depend on partitioning.

    Rows are sorted along the ring in one shuffle. Only segment row counts are collected to the driver: two per
    virtual node plus one per task. Shard and slot are then derived from each row's rank alone.
    """
    sorted_df = materialize(_with_ring_position(df, ring, key_col, id_col))
    counts = sorted_df.groupBy("task", *RoutingGroup._fields).agg(
        F.min("position").alias("first"), count("*").alias("rows")
    )
    segments = sorted(counts.collect(), key=lambda segment: segment.first)
    group_sizes = Counter()
    for segment in segments:
        group_sizes[RoutingGroup(segment.is_single, segment.arc)] += segment.rows
    plan = sorted(ring.place(group_sizes, slack))

    rank_offsets = {
        segment.first: [segment.first - rank]
        for rank, segment in _with_start_offsets(segments)
    }
    targets = {
        rank: [placement.shard, placement.first_slot - rank]
        for rank, placement in _with_start_offsets(plan)
    }
    ranked_df = sorted_df.select(
        "row",
        (col("position") - _step_function(rank_offsets, col("position"))[0]).alias(
            "rank"
        ),
    )
    assigned_df = ranked_df.withColumn("target", _step_function(targets, col("rank")))
    row = (
        col("row")
        .withField("shard", expr("int(target[0])"))
        .withField("slot", expr("rank + target[1]"))
    )
    return assigned_df.select(row.alias("row")).select("row.*")


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_ring_position(
    df: DataFrame, ring: HashRing, key_col: str, id_col: str
) -> DataFrame:
    """Return each `row` with its routing group and a `position` that increases along the ring, contiguous per `task`."""
    # The serial number spreads even identical rows across tasks. It is materialized to stay stable on task retries.
    id_columns = col(id_col).alias("id"), monotonically_increasing_id().alias("serial")
    hashed_df = materialize(
        df.select(
            struct("*").alias("row"), xxhash64(key_col).alias("point"), *id_columns
        )
    )
    duplicate_hashes = materialize(
        hashed_df.groupBy("point").count().filter("count > 1")
    )
    joined_df = join_lookup(
        hashed_df, duplicate_hashes, ["point"], "left", deal_by=["serial"]
    )
    routed_df = joined_df.withColumns(
        {"is_single": isnull("count"), "arc": ring.arc(col("point"))}
    ).drop("count")
    sort_cols = [*RoutingGroup._fields, "point", "id", "serial"]
    sorted_df = routed_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    position_columns = spark_partition_id().alias(
        "task"
    ), monotonically_increasing_id().alias("position")
    return sorted_df.select("row", *RoutingGroup._fields, *position_columns)


def _with_start_offsets(segments: Sequence) -> Iterator[tuple]:
    """Return (start offset, segment) pairs, where the offset is the total `rows` of all preceding segments."""
    return zip(accumulate((segment.rows for segment in segments), initial=0), segments)


def _step_function(steps: Mapping[int, Sequence[int]], lookup_key: Column) -> Column:
    """Look up the values of the largest key in `steps` that is at most `lookup_key`. Keys must be ascending."""
    index = count_below(constant_array(list(steps), "bigint"), lookup_key + 1) - 1
    return get(constant_array(list(steps.values()), "array<bigint>"), index)


def _node_position(shard: int, node: int) -> int:
    """Hash a virtual node onto the ring independently of the shard count, so adding a shard moves no existing nodes."""
    return int.from_bytes(
        hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), signed=True
    )
