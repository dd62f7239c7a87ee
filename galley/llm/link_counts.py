"""Exact neighbour counts for each vector within its connected component, without materializing the pairs."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, explode, expr, lit, sqrt, zip_with

from galley.operators.skew import join_lookup
from galley.session import materialize

BLOCK_VECTORS = 1024
# Prevents rounding errors from assigning a vector on the boundary to the core.
_ANGLE_MARGIN = 1e-6


def count_links(
    members: DataFrame, threshold: float, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Return (node, links) for a materialized DataFrame of (node, root, vector, copies).

    `links` sums `copies` over the other nodes with the same root and a cosine similarity of at least `threshold`.

    A component's core is the set of vectors within half the threshold angle of its centroid. By the triangle
    inequality they are all linked, so dense near-duplicate clusters are counted without pairwise comparison. Only
    non-core vectors are compared, with the core and with each other, in tiles of two blocks of about
    `block_vectors` vectors each.
    """
    vector = col("vector").cast("array<double>")
    centroids = members.groupBy("root").agg(
        vector_to_array(Summarizer.mean(array_to_vector(vector))).alias("centre")
    )
    core_threshold = math.cos(max(math.acos(threshold) / 2 - _ANGLE_MARGIN, 0))
    in_core = _exceeds_cosine(vector, col("centre"), core_threshold).alias("in_core")
    with_centroids = join_lookup(
        members, materialize(centroids), ["root"], deal_by=["node"]
    )
    flagged_df = materialize(
        with_centroids.select("root", "node", "vector", "copies", in_core)
    )
    component_stats = flagged_df.groupBy("root").agg(
        expr("sum(IF(in_core, copies, 0)) AS core_copies"),
        expr(f"int(ceil(count_if(NOT in_core) / {block_vectors})) AS outer_blocks"),
        expr(f"int(ceil(count_if(in_core) / {block_vectors})) AS core_blocks"),
    )
    with_stats = join_lookup(
        flagged_df, materialize(component_stats), ["root"], deal_by=["node"]
    )

    def count_tile(tile: pa.Table) -> pa.Table:
        return _count_tile_links(tile, threshold)

    tile_counts = (
        _assign_tiles(with_stats)
        .groupBy("root", "low", "high")
        .applyInArrow(count_tile, "node bigint, links bigint")
    )
    core_counts = with_stats.selectExpr(
        "node", "IF(in_core, core_copies - copies, 0) AS links"
    )
    return (
        core_counts.union(tile_counts)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize finite, non-zero vectors into the rows of a float64 matrix, zero-padded to the longest vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Rescale first to avoid overflow and underflow when squaring extreme values.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _exceeds_cosine(left: Column, right: Column, threshold: float) -> Column:
    """Return whether cosine similarity exceeds `threshold`, or false if the norms are too extreme to tell reliably."""

    def dot(a: Column, b: Column) -> Column:
        return aggregate(
            zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
        )

    squared_norms = dot(left, left), dot(right, right)
    in_range = squared_norms[0].between(1e-100, 1e100) & squared_norms[1].between(
        1e-100, 1e100
    )
    return in_range & (
        dot(left, right) > threshold * sqrt(squared_norms[0] * squared_norms[1])
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every block pair (`low`, `high`) it is compared in. Core blocks are numbered last."""
    block_id = expr(
        "IF(in_core, outer_blocks + pmod(hash(node), core_blocks), pmod(hash(node), outer_blocks))"
    )
    partner_blocks = expr("sequence(0, outer_blocks + IF(in_core, 0, core_blocks) - 1)")
    exploded_df = (
        members.filter("outer_blocks > 0")
        .withColumn("block", block_id)
        .withColumn("partner", explode(partner_blocks))
    )
    return exploded_df.selectExpr(
        "root",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "node",
        "vector",
        "copies",
    )


def _count_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = normalize_vectors(tile["vector"].combine_chunks())
    copies = tile["copies"].to_numpy()
    low_idx, high_idx = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    adjacency = (unit_vectors[low_idx] @ unit_vectors[high_idx].T >= threshold) & (
        low_idx[:, None] != high_idx
    )
    link_counts = np.zeros(len(unit_vectors), np.int64)
    link_counts[low_idx], link_counts[high_idx] = (
        adjacency @ copies[high_idx],
        copies[low_idx] @ adjacency,
    )
    return pa.table({"node": tile["node"], "links": link_counts}).filter(
        link_counts > 0
    )
