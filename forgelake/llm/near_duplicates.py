"""Near-duplicate document detection using fast similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets are first collapsed into one node. Nodes whose sketches match in a band share
an LSH bucket. Buckets with the same most central node (the hub) are merged into that hub's neighbourhood. Tasks
verify each neighbourhood in blocks, starting with the hub, which resolves a cluster of copies of any size in linear
time. Nodes not connected to their hub are then compared with the other blocks, so no link within a bucket is missed
and candidate pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forgelake.llm.kernels.arrays import mix64, segment_sums, iter_text_blocks
from forgelake.llm.kernels.linking import is_similar, cluster_similar_texts
from forgelake.llm.kernels.sketches import band_keys, similarity_sketches
from forgelake.llm.kernels.words import shingle_lists, shingle_sets
from forgelake.llm.rows import (
    join_results,
    document_key,
    hash_row,
    text_bytes,
    unnest_row,
    nest_row,
)
from forgelake.operators.graphs import connected_components
from forgelake.operators.joins import lookup, salted_lookup
from forgelake.operators.rows import top_per_key
from forgelake.scratch import materialize, materialize_result
from forgelake.session import shuffle_partitions

# Approximate limits on the nodes and shingles per block. A task holds two blocks in memory at a time.
_BLOCK_NODES = 512
_BLOCK_SHINGLES = 1 << 19

_LONG = pa.int64()
_KEY = pa.struct(dict(id=_LONG, digest=_LONG))
_VERIFIED = pa.schema(
    dict(hub=_LONG, node=_LONG, key=_KEY, n_shingles=_LONG, root=_LONG)
)

# Joins the `text` column onto materialized rows by `key`.
_TextJoiner = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their `shingle_words`-word shingle sets have at least `percent`% Jaccard similarity.

    The false negative rate at similarity `s` is about `(1 - s ** band_rows) ** bands`. With the defaults, that is
    3e-6 at the threshold and 1e-14 at 0.9. There are no false positives.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    band_rows: int = 6


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the connected component's minimum id) and `kept` per document.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text shorter than the
    shingle size has one shingle. A null text, or one without words, has no shingles and is never linked.
    Each duplicate row gets its own output row, and is `kept` if its id equals `component_id`. A null id represents
    a component only if it has no other ids. Other columns are ignored, and empty input gives empty output.
    """
    groups = materialize_result(
        documents.sparkSession, lambda: _assign_groups(documents, similarity)
    )
    return groups.select(
        F.col("key.id").alias("doc_id"),
        "n_shingles",
        "component_id",
        _is_representative().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the minimum id is kept, with ties broken by row hash. Rows without words are always kept.
    """

    def find_drop_candidates() -> DataFrame:
        linked = materialize(
            _assign_groups(documents, similarity).where(F.col("group").isNotNull())
        )
        tied_groups = (
            linked.where(_is_representative())
            .groupBy("group")
            .count()
            .where(F.col("count") > 1)
        )
        tied = lookup(
            linked.where(_is_representative()), tied_groups, "group", how="left_semi"
        ).select("key", "group")
        return tied.unionByName(
            linked.where(~_is_representative()).select("key"), allowMissingColumns=True
        ).distinct()

    drop_candidates = materialize_result(documents.sparkSession, find_drop_candidates)
    rows = nest_row(documents, key=document_key(), lot=hash_row(documents))
    retained = unnest_row(
        join_results(rows, drop_candidates.select("key"), "key", "left_anti")
    )
    ties = drop_candidates.where(F.col("group").isNotNull())
    if ties.isEmpty():
        return retained
    return retained.union(
        unnest_row(
            top_per_key(
                join_results(rows, ties, "key", "inner"), ["group"], [F.col("lot")], 1
            )
        )
    )


def _is_representative() -> Column:
    return F.col("key.id").eqNullSafe(F.col("component_id"))


def _assign_groups(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `key`, `n_shingles`, `component_id` and a `group` label, which is null for unlinked documents."""
    texts = documents.select(document_key().alias("key"), text_bytes().alias("text"))
    sketches = materialize(
        texts.select("key", _make_sketcher(similarity)("text").alias("sketch")).select(
            "key", "sketch.*"
        )
    )
    nodes = materialize(
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min("key").alias("key"),
            F.min("key.id").alias("least_id"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _find_components(
        nodes, partial(_join_texts, texts, sketches.groupBy("key").count()), similarity
    )

    grouped = materialize(
        join_results(
            nodes.select("node", "fingerprint", "least_id", "copies"),
            components,
            "node",
        )
        .where(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select(
            "fingerprint", "least_id", F.coalesce("component", "node").alias("group")
        )
    )
    component_ids = grouped.groupBy("group").agg(
        F.min("least_id").alias("component_id")
    )
    labels = materialize(lookup(grouped.drop("least_id"), component_ids, "group"))
    labelled = join_results(sketches.drop("bands"), labels, "fingerprint")
    return labelled.select(
        "key",
        "n_shingles",
        F.coalesce("component_id", "key.id").alias("component_id"),
        "group",
    )


def _find_components(
    nodes: DataFrame, join_texts: _TextJoiner, similarity: SimilarityConfig
) -> DataFrame:
    """Return `(node, component)` for each node with at least one link."""
    neighbours = materialize(_build_neighbourhoods(nodes))
    multi_block_hubs = materialize(
        _block_counts(neighbours, "blocks").where(F.col("blocks") > 1)
    )
    members = join_results(join_texts(neighbours), multi_block_hubs, "hub").fillna(
        {"blocks": 1}
    )
    is_hub = F.col("node") == F.col("hub")
    block_id = F.explode(
        F.when(is_hub, _all_block_ids("blocks")).otherwise(F.array(_block_id("blocks")))
    )
    verified = materialize(
        _verify(
            members.withColumn("cell", block_id).withColumn("leads", is_hub), similarity
        )
    )

    links = verified.select("node", "root")
    if not multi_block_hubs.isEmpty():
        non_hub_members = join_results(
            verified, multi_block_hubs, "hub", "inner"
        ).where(~is_hub)
        links = links.union(
            _find_cross_block_links(non_hub_members, join_texts, similarity)
        )
    endpoints = links.where(F.col("node") != F.col("root")).withColumn(
        "node", F.explode(F.array("node", "root"))
    )
    return materialize(connected_components(endpoints, "node", "root"))


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Pair each `hub` with the nodes in its buckets, including itself. Centrality sums a node's bucket sizes."""
    node_bands = nodes.select("node", F.explode("bands").alias("band"))
    buckets = materialize(node_bands.groupBy("band").count().where(F.col("count") > 1))
    members = salted_lookup(
        node_bands, buckets, "band", F.col("node"), "inner", loads=buckets
    )
    members = materialize(
        members.withColumn(
            "centrality", F.sum("count").over(Window.partitionBy("node"))
        )
    )
    hubs = members.groupBy("band").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("hub")
    )
    members_with_hub = salted_lookup(
        members, hubs, "band", F.col("node"), "inner", loads=buckets
    )
    # The collected set is bounded: a node has at most one hub per band.
    hubs_by_node = (
        members_with_hub.groupBy("node")
        .agg(F.collect_set("hub").alias("hubs"))
        .join(nodes, "node")
    )
    return hubs_by_node.select(
        F.explode("hubs").alias("hub"), "node", "key", "n_shingles"
    )


def _join_texts(texts: DataFrame, copies: DataFrame, members: DataFrame) -> DataFrame:
    return join_results(texts, members, "key", "inner", loads=copies).distinct()


def _block_counts(members: DataFrame, name: str) -> DataFrame:
    blocks_needed = F.greatest(
        F.count("*") / _BLOCK_NODES, F.sum("n_shingles") / _BLOCK_SHINGLES
    )
    return members.groupBy("hub").agg(F.ceil(blocks_needed).alias(name))


def _block_id(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks))


def _all_block_ids(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def _find_cross_block_links(
    members: DataFrame, join_texts: _TextJoiner, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `(node, root)` links that per-block verification misses in large neighbourhoods.

    Members already connected to their hub need not be compared with each other. The unmatched members (`is_stray`)
    are split into separate query blocks, and each of those is compared with every block of the neighbourhood.
    """
    members = members.withColumn("is_stray", F.col("root") != F.col("hub"))
    query_block_counts = materialize(
        _block_counts(members.where("is_stray"), "stray_blocks")
    )
    members = join_texts(members)
    if not query_block_counts.where(F.col("stray_blocks") > 1).isEmpty():
        members = _prune_dissimilar_members(materialize(members), similarity)
        query_block_counts = materialize(
            _block_counts(members.where("is_stray"), "stray_blocks")
        )

    def assign_cell(query_block: Column, block: Column, is_query: bool) -> Column:
        return F.struct(
            (query_block * F.col("blocks") + block).alias("cell"),
            F.lit(is_query).alias("leads"),
        )

    target_cells = F.transform(
        _all_block_ids("stray_blocks"),
        lambda block: assign_cell(block, _block_id("blocks"), False),
    )
    query_cells = F.transform(
        _all_block_ids("blocks"),
        lambda block: assign_cell(_block_id("stray_blocks"), block, True),
    )
    assignments = F.inline(
        F.when(F.col("is_stray"), F.concat(target_cells, query_cells)).otherwise(
            target_cells
        )
    )
    cells = join_results(members, query_block_counts, "hub", "inner").select(
        "*", assignments
    )
    return materialize(
        _verify(cells, similarity, only_leaders_ask=True).select("node", "root")
    )


def _prune_dissimilar_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop unmatched members with too many shingles that occur in no other group of their neighbourhood.

    Pages generated from one template share buckets without being near duplicates. Counting their exclusive shingles
    rules them out in linear time.
    """

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return shingle_lists(texts, similarity.shingle_words)

    shingles = members.select(
        "hub",
        "node",
        "root",
        "n_shingles",
        F.explode_outer(hash_shingles("text")).alias("shingle"),
    )
    shingle_flags = shingles.groupBy("hub", "shingle").agg(
        (F.min("root") == F.max("root")).alias("is_own")
    )
    unmatched_shingles = shingles.where(F.col("root") != F.col("hub"))
    exclusive_shingles = lookup(
        unmatched_shingles, shingle_flags.where("is_own"), "hub", "shingle", how="inner"
    )
    min_sizes = members.groupBy("hub").agg(F.min("n_shingles").alias("smallest"))
    max_overlap = F.col("n_shingles") - F.col("count")
    could_link = is_similar(
        max_overlap,
        F.col("n_shingles"),
        F.greatest(max_overlap, "smallest"),
        similarity.percent,
    )
    exclusive_counts = lookup(
        exclusive_shingles.groupBy("hub", "node", "n_shingles").count(),
        min_sizes,
        "hub",
    )
    dissimilar_members = materialize(exclusive_counts.where(~could_link))
    return members.join(dissimilar_members, ["hub", "node"], "left_anti")


def _verify(
    members: DataFrame, similarity: SimilarityConfig, only_leaders_ask: bool = False
) -> DataFrame:
    """Cluster each `(hub, cell)` by exact similarity, `leads` rows first, and add each member's cluster `root`."""
    return (
        members.select("hub", "node", "key", "n_shingles", "cell", "leads", "text")
        .repartition(shuffle_partitions(members.sparkSession), "hub", "cell")
        .sortWithinPartitions("hub", "cell", F.desc("leads"))
        .mapInArrow(
            partial(_link_cells, similarity, only_leaders_ask),
            from_arrow_schema(_VERIFIED),
        )
    )


def _link_cells(
    similarity: SimilarityConfig,
    only_leaders_ask: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    results = []
    for _, cell_rows in groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("hub", "cell"),
    ):
        members = list(cell_rows)
        num_queries = (
            sum(member["leads"] for member in members) if only_leaders_ask else None
        )
        texts = [member.pop("text") for member in members]
        roots = cluster_similar_texts(
            texts, similarity.shingle_words, similarity.percent, num_queries
        )
        results += (
            member | {"root": members[root]["node"]}
            for member, root in zip(members, roots)
        )
        if len(results) >= _BLOCK_NODES:
            yield pa.RecordBatch.from_pylist(results, _VERIFIED)
            results = []
    yield pa.RecordBatch.from_pylist(results, _VERIFIED)


def _make_sketcher(similarity: SimilarityConfig):
    """Build a UDF that returns a text's `n_shingles`, a 128-bit `fingerprint` of its shingle set and LSH `bands`."""

    @F.arrow_udf("n_shingles long, fingerprint binary, bands array<long>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        parts = []
        for block in iter_text_blocks(texts):
            shingles, offsets = shingle_sets(block, similarity.shingle_words)
            sums = np.stack(
                [
                    segment_sums(mix64(shingles), offsets),
                    segment_sums(mix64(~shingles), offsets),
                ],
                axis=1,
            )
            sketches = similarity_sketches(
                shingles, offsets, similarity.bands * similarity.band_rows
            )
            keys = band_keys(sketches, similarity.bands)
            bands = pa.ListArray.from_arrays(
                np.arange(len(offsets)) * similarity.bands, keys.ravel()
            )
            columns = [
                np.diff(offsets),
                pa.array([row.tobytes() for row in sums]),
                bands,
            ]
            parts.append(
                pa.StructArray.from_arrays(
                    columns, ["n_shingles", "fingerprint", "bands"]
                )
            )
        return pa.concat_arrays(parts)

    return sketch_texts
