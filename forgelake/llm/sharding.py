"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. Rows are inserted in key hash order, and each is assigned to the
shard of the next node clockwise, skipping full shards. All rows on the arc between two nodes share a probe
sequence, so planning needs only the row count per arc. Spark then assigns the rows according to that plan.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.llm.rows import assign_by_plan, hash_row, unnest_row, nest_row


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return `(position, shard)` pairs in clockwise order. A shard's positions are independent of `num_shards`."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(),
            signed=True,
        )

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )


def walk_ring(
    counts: Mapping[int, int], owners: list[int], slack: float
) -> Iterator[tuple[int, ...]]:
    """Yield runs `(arc, first, count, shard, slot)` that assign each arc's rows to shards.

    `counts[arc]` is the number of rows on the arc ending at a virtual node, and `owners[arc]` is that node's shard.
    With zero slack, the remainder of the even split goes to the first shards that need it, one row each. An arc is
    split only when a shard fills up, so the number of runs is at most the number of arcs plus the number of shards.
    """
    shard_loads = [0] * (max(owners) + 1)
    total_rows = sum(counts.values())
    capacity, remainder = (
        (math.ceil((1 + slack) * total_rows / len(shard_loads)), 0)
        if slack
        else divmod(total_rows, len(shard_loads))
    )
    for arc in sorted(counts):
        node, num_assigned = arc, 0
        while num_assigned < counts[arc]:
            shard = owners[node % len(owners)]
            run_length = min(
                counts[arc] - num_assigned,
                capacity + (remainder > 0) - shard_loads[shard],
            )
            if run_length > 0:
                yield arc, num_assigned, run_length, shard, shard_loads[shard]
                num_assigned += run_length
                shard_loads[shard] += run_length
                remainder -= shard_loads[shard] > capacity
            node += 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 512,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based `shard` id and a contiguous, zero-based `slot` index within each shard.

    With zero `slack`, shard sizes differ by at most one row. Otherwise, no shard exceeds the mean by more than that
    fraction, and fewer rows overflow their preferred shard. Adding a shard moves roughly its share of the rows to
    it and reassigns few others. The result is independent of row order and partitioning.

    Null keys hash to the same position. Rows with the same key are ordered by row hash and overflow like any
    others, so shards stay balanced even with a hot key. Text, whether null, empty or long, has no other effect.
    Empty input produces empty output.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be a shard and a virtual node, and slack must not be negative."
        )
    positions, owners = map(np.array, zip(*build_hash_ring(num_shards, virtual_nodes)))

    @F.arrow_udf("long")
    def find_next_node(key_hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(positions, key_hashes.to_numpy()) % len(positions)
        )

    nested_df = nest_row(df, kind=find_next_node(F.xxhash64(key)), lot=hash_row(df))
    assigned_df = assign_by_plan(
        nested_df,
        partial(walk_ring, owners=owners.tolist(), slack=slack),
        "shard int, slot long",
    )
    return unnest_row(
        assigned_df, shard=F.col("shard"), slot=F.col("slot") + F.col("place")
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet dataset with one `shard=N/part=M` partition per `rows_per_file` slots, sorted by slot."""
    parts_df = sharded_df.withColumn("part", F.expr(f"slot div {int(rows_per_file)}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
