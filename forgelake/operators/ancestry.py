"""Resolve the root of each node in a parent-child hierarchy of any depth."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.operators.joins import lookup
from forgelake.operators.rows import union_all
from forgelake.scratch import materialize

# Number of pointer jumps between lineage truncations.
_JUMPS_PER_PASS = 3


def _compress_local_paths(
    edges: DataFrame, node_col: str, parent_col: str
) -> DataFrame:
    """Add `_head`, each node's furthest ancestor reachable within its Arrow batch, and `_steps`, the distance to it."""

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx = np.arange(len(batch))
            parent_idx = (
                pc.index_in(batch[parent_col], batch[node_col]).fill_null(-1).to_numpy()
            )
            head = np.where(parent_idx < 0, row_idx, parent_idx)
            steps = (parent_idx >= 0).astype(np.int64)
            for _ in range(len(batch).bit_length()):
                head, steps = head[head], steps + steps[head]
            in_cycle = parent_idx[head] >= 0
            head[in_cycle], steps[in_cycle] = row_idx[in_cycle], 0
            yield batch.append_column(
                "_head", batch[node_col].take(head)
            ).append_column("_steps", pa.array(steps))

    return edges.mapInArrow(
        compress_batches,
        edges.withColumns(
            {"_head": F.col(node_col), "_steps": F.lit(0).cast("long")}
        ).schema,
    )


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the known path that starts at its endpoint."""
    is_resolved = F.col("is_complete").isNotNull()
    # Resolved paths join on their own head rather than their root to avoid join key skew.
    join_key = F.when(is_resolved, F.col("_head")).otherwise(F.col("root"))
    next_paths = known_paths.toDF(
        "_at", "onward_root", "onward_depth", "onward_is_complete"
    )
    return lookup(paths.withColumn("_at", join_key), next_paths, "_at").select(
        "_head",
        F.when(is_resolved, F.col("root"))
        .otherwise(F.col("onward_root"))
        .alias("root"),
        (
            F.col("depth") + F.when(is_resolved, 0).otherwise(F.col("onward_depth"))
        ).alias("depth"),
        F.coalesce("is_complete", "onward_is_complete").alias("is_complete"),
    )


def _resolve_paths(paths: DataFrame) -> DataFrame:
    """Resolve paths by pointer jumping. Each pass quadruples unresolved path lengths without rewriting resolved paths.

    A path leads from `_head` to `root` in `depth` steps, and is unresolved while `is_complete` is null.
    """
    resolved, previous_count = [], None
    while True:
        paths = materialize(paths)
        resolved.append(paths.filter(F.col("is_complete").isNotNull()))
        paths = paths.filter(F.col("is_complete").isNull())
        unresolved_count = paths.count()
        # Every pass resolves at least the shortest unresolved path, unless only cycles remain.
        if unresolved_count in (0, previous_count):
            return union_all(resolved)
        known_paths = union_all([*resolved, paths])
        previous_count = unresolved_count
        for _ in range(_JUMPS_PER_PASS):
            paths = _extend_paths(paths, known_paths)


def trace_roots(
    edges: DataFrame, node_col: str, parent_col: str, near: Sequence[str] = ()
) -> DataFrame:
    """Trace each node to its furthest ancestor in `edges`, adding `root`, `depth` and `is_complete`.

    `edges` must have one row per node. `is_complete` is true if the root has no parent, and false if its parent
    is missing from the input. Nodes that lead into a cycle get nulls.

    Sorting by the `near` columns should place most nodes close to their parents. Paths are then compressed within
    each batch, and only the segment heads go through the iterative joins. `near` affects performance only.
    """
    sorted_edges = (
        materialize(edges)
        .repartitionByRange(*near, node_col)
        .sortWithinPartitions(*near, node_col)
    )
    nodes = materialize(_compress_local_paths(sorted_edges, node_col, parent_col))
    parents = nodes.select(node_col, "_head", "_steps").toDF(
        parent_col, "_next_head", "_next_steps"
    )
    paths = lookup(nodes.filter(F.col("_steps") == 0), parents, parent_col).select(
        "_head",
        F.coalesce("_next_head", "_head").alias("root"),
        F.zeroifnull(F.col("_next_steps") + 1).alias("depth"),
        F.when(F.col("_next_head").isNull(), F.col(parent_col).isNull()).alias(
            "is_complete"
        ),
    )
    resolved = lookup(nodes, _resolve_paths(paths), "_head")
    return resolved.select(
        *edges.columns,
        "root",
        (F.col("_steps") + F.col("depth")).alias("depth"),
        "is_complete"
    )
