"""Connected components of a graph represented as a DataFrame of edges."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from galley.operators.skew import join_lookup
from galley.operators.union_find import stars, union_sets, align_batches_to_keys
from galley.session import materialize

# Number of Arrow batches of edges that a task buffers at a time: a million edges with Spark's default batch size.
_BATCHES_IN_MEMORY = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized (node, root) DataFrame mapping each non-root node to the lowest node in its component.

    `edges` has two columns of node ids. This is the alternating algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): it never adds edges and needs few iterations even for long chains.
    The small-star step merges all of a task's buffered edges rather than one node's, which saves most iterations.
    """
    # Merging locally first caps a node's out-degree at the number of merges, so partitioning by node overloads no task.
    star_edges = _merge_within_partitions(_canonicalize_edges(edges))
    while True:
        star_edges = materialize(
            _merge_within_partitions(star_edges, gathered_by="node")
        )
        unconverged = materialize(
            _find_unconverged_nodes(star_edges).toDF("root", "lowest")
        )
        if unconverged.isEmpty():
            return star_edges
        # Large-star step: redirect each node's incoming edges to that node's lowest neighbour.
        star_edges = join_lookup(star_edges, unconverged, ["root"], "left").selectExpr(
            "node", "coalesce(lowest, root) AS root"
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its higher id (`node`) to its lower id (`root`), dropping self-loops and duplicates."""
    id_cols = edges.columns
    return (
        edges.select(greatest(*id_cols).alias("node"), least(*id_cols).alias("root"))
        .filter("node != root")
        .distinct()
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have multiple roots, each with its lowest root. A root counts as one of its own roots."""
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (id, own_root)")
    nodes = endpoints.groupBy("id").agg(
        F.min("own_root").alias("lowest"),
        expr("count(own_root) + max(int(own_root IS NULL)) AS roots"),
    )
    return nodes.filter("roots > 1").drop("roots")


def _merge_within_partitions(
    edges: DataFrame, gathered_by: str | None = None
) -> DataFrame:
    """Replace each bounded chunk of edges with one star graph per local component, preserving connectivity."""

    def merge_chunk(chunk: pa.Table) -> pa.RecordBatch:
        ids = (
            pa.chunked_array([*chunk["node"].chunks, *chunk["root"].chunks])
            .unique()
            .sort()
        )
        node_indices, root_indices = (
            pc.index_in(chunk[column], ids).to_numpy() for column in ("node", "root")
        )
        endpoints = stars(union_sets(np.arange(len(ids)), node_indices, root_indices))
        return pa.record_batch(
            [ids.take(indices) for indices in endpoints], names=["node", "root"]
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (
            align_batches_to_keys(batches, gathered_by) if gathered_by else batches
        )
        while buffered_batches := list(islice(batches, _BATCHES_IN_MEMORY)):
            yield merge_chunk(pa.Table.from_batches(buffered_batches))

    if gathered_by:
        edges = edges.repartition(gathered_by).sortWithinPartitions(gathered_by)
    return edges.mapInArrow(merge_partition, edges.schema)
