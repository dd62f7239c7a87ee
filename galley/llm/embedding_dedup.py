"""Near-duplicate vector detection by sorted random projections (Charikar 2002; Ravichandran, Pantel and Hovy 2005).

Each pass sorts the vectors by an independent random-projection signature, which tends to place similar vectors close
together, and compares them within a sliding window. Verified pairs from all passes form connected components.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from galley.llm.arrays import to_list_array, factorize_values
from galley.llm.link_counts import count_links, normalize_vectors
from galley.operators.components import connected_components
from galley.operators.ordering import with_preceding_aggregates
from galley.operators.skew import join_lookup
from galley.operators.union_find import stars, union_sets
from galley.session import eager_shuffle_cleanup, materialize

_SIGNATURE_BITS = 63
# Each sorted pass is split into blocks of this many windows. A block is compared in memory by a single task.
_WINDOWS_PER_BLOCK = 16
# Every pass shuffles the vectors once. Limiting the passes per job bounds shuffle disk usage.
_PASSES_PER_JOB = 4


def find_embedding_groups(
    df: DataFrame,
    threshold: float = 0.93,
    window: int = 256,
    recall: float = 0.999,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    with_counts: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` (the minimum id in its connected component) and `kept`.

    Two rows are linked if their labels match and their double-precision cosine similarity is at least `threshold`.
    Each vector is compared with the next `window` vectors, over enough passes to find an isolated pair at the
    threshold with a probability of about `recall`.

    Windowed comparison misses links in groups larger than the window, so `count_links` computes exact counts per
    component. This takes quadratic time for a large, loosely clustered component. If `with_counts` is false, the
    step is skipped and `n_links` is null.

    A row has no links if its label is null or its vector is null, empty, zero, or has a null or non-finite element.
    Vectors of different dimensions are never linked. Identical vectors, including duplicate rows, are deduplicated
    for the search and count as linked. `kept` is true when a row's id equals its `component_id`. Empty input gives
    empty output; other columns are ignored.
    """
    keyed_df = _with_content_key(df, id_col, vector_col, label_col)
    nodes = materialize(
        keyed_df.filter("space IS NOT NULL")
        .groupBy("content", "space", "vector")
        .agg(F.min("id").alias("lowest"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )

    max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    edges = _find_window_edges(
        nodes,
        threshold,
        window,
        estimate_num_passes(max_space_size, threshold, window, recall),
        seed,
    )
    roots = connected_components(edges)
    members = materialize(
        nodes.join(roots.union(roots.select("root", "root").distinct()), "node")
    )
    component_ids = materialize(
        members.groupBy("root").agg(F.min("lowest").alias("leader"))
    )
    linked_nodes = join_lookup(members.select("node", "root"), component_ids, ["root"])
    linked_nodes = (
        linked_nodes.join(count_links(members, threshold), "node")
        if with_counts
        else linked_nodes.withColumn("links", lit(0))
    )
    duplicate_groups = (
        nodes.join(linked_nodes, "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .selectExpr(
            "content",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(leader, lowest) AS component_id",
        )
    )

    joined_df = join_lookup(
        keyed_df.select("id", "content"),
        materialize(duplicate_groups),
        ["content"],
        "left",
    )
    component_id = coalesce("component_id", "id")
    return joined_df.select(
        col("id").alias(id_col),
        when(lit(with_counts), coalesce("links", lit(0))).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def estimate_num_passes(
    num_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Estimate the passes needed for a pair at the threshold to share a window with probability `recall`.

    A pair shares a window when fewer than `window` other vectors have its common signature prefix. The estimate
    requires one more prefix bit than uniformly distributed vectors would need.
    """
    prefix_bits = math.log2(num_vectors / window) + 1 if num_vectors > window else 0
    collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits
    return (
        math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
        if collision_prob < 1
        else 1
    )


def _with_content_key(
    df: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Return (id, vector, space, content), where `content` is a hash key for exact deduplication.

    Only vectors with the same `space` (dimension and label) can be linked. It is null for rows that cannot be linked.
    """
    vector = col(vector_col)
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    label = col(label_col).cast("string") if label_col else lit("")
    space = when(is_valid, concat(size(vector).cast("string"), lit(":"), label))
    # Use 128 bits to make hash collisions negligible even across billions of vectors.
    content_key = struct(
        xxhash64("space", "vector").alias("high"),
        xxhash64("vector", "space").alias("low"),
    )
    vectors_df = df.select(
        col(id_col).alias("id"), vector.alias("vector"), space.alias("space")
    )
    return vectors_df.withColumn("content", when(isnotnull("space"), content_key))


def _find_window_edges(
    nodes: DataFrame, threshold: float, window: int, num_passes: int, seed: int
) -> DataFrame:
    """Return edges that form the same connected components as all verified neighbour pairs.

    Only signatures are sorted. Exact ranks then split each pass into equal-sized blocks, which avoids skew from hot
    labels or large near-duplicate clusters and makes the result independent of partitioning.
    """
    signatures = posexplode(_compute_signatures(col("vector"), num_passes, seed)).alias(
        "pass", "signature"
    )
    signatures_df = materialize(
        nodes.select("node", "space", col("content.high").alias("tie"), signatures)
    )
    ranked_df = with_preceding_aggregates(
        signatures_df, ["pass"], ["space", "signature", "tie"], sums={"rank": lit(1)}
    )
    ranks = materialize(ranked_df.select("node", "pass", "rank"))
    block_size = window * _WINDOWS_PER_BLOCK
    # Blocks overlap: each also includes the first window of the next block.
    block_ids = expr(
        f"array_distinct(array(rank div {block_size}, greatest(rank - {window}, 0) div {block_size}))"
    )

    def link_block(block: pa.Table) -> pa.Table:
        return _link_neighbours(block.sort_by("rank"), threshold, window)

    def run_pass_batch(first_pass: int) -> DataFrame:
        batch_ranks = ranks.filter(
            col("pass").between(first_pass, first_pass + _PASSES_PER_JOB - 1)
        )
        blocks_df = batch_ranks.join(
            nodes.select("node", "space", "vector"), "node"
        ).withColumn("block", explode(block_ids))
        return materialize(
            blocks_df.groupBy("pass", "block").applyInArrow(
                link_block, "node bigint, root bigint"
            )
        )

    with eager_shuffle_cleanup(nodes.sparkSession):
        return reduce(
            DataFrame.union, map(run_pass_batch, range(0, num_passes, _PASSES_PER_JOB))
        )


def _compute_signatures(vector: Column, num_passes: int, seed: int) -> Column:
    """Compute one signature per pass by packing projection signs into an integer, most significant bit first."""

    @arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalize_vectors(vectors)
        signatures = np.empty((len(unit_vectors), num_passes), np.int64)
        for pass_idx in range(num_passes):
            # Directions are sampled one coordinate at a time, so zero-padding does not change a signature.
            directions = np.random.default_rng([seed, pass_idx]).standard_normal(
                (unit_vectors.shape[1], _SIGNATURE_BITS)
            )
            signatures[:, pass_idx] = (unit_vectors @ directions > 0) @ (
                1 << np.arange(_SIGNATURE_BITS)[::-1]
            )
        return to_list_array(
            signatures.ravel(), num_passes * np.arange(len(unit_vectors) + 1)
        )

    return hash_vectors(vector)


def _link_neighbours(block: pa.Table, threshold: float, window: int) -> pa.Table:
    unit_vectors = normalize_vectors(block["vector"].combine_chunks())
    _, space_ids = factorize_values(block["space"].combine_chunks())
    roots = np.arange(len(unit_vectors))
    for start in range(0, len(unit_vectors), window):
        similarities = (
            unit_vectors[start : start + window]
            @ unit_vectors[start : start + 2 * window].T
        )
        left, right = np.add(np.nonzero(similarities >= threshold), start)
        is_linked = (
            (left < right)
            & (right <= left + window)
            & (space_ids[left] == space_ids[right])
        )
        roots = union_sets(roots, left[is_linked], right[is_linked])
    return pa.table(
        [block["node"].take(indices) for indices in stars(roots)],
        names=["node", "root"],
    )
