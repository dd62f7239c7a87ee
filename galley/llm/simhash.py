"""Near-duplicate text detection with SimHash fingerprints (Charikar 2002).

Candidate pairs are found with covering locality-sensitive hashing (Pagh, "Locality-sensitive Hashing without
False Negatives", 2016). For any two fingerprints within the Hamming radius, at least one bit mask in a structured
family excludes all the bits in which they differ, so there are no false negatives.
"""

import random
from collections.abc import Iterator
from functools import partial
from itertools import count, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    posexplode,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from galley.llm.arrays import (
    to_flat_bytes,
    map_text_batches,
    sizes_to_offsets,
    ranges,
    split_words,
    segment_sum,
)
from galley.llm.expressions import constant_array
from galley.llm.selection import row_key, semi_join_keys, anti_join_keys
from galley.operators.components import connected_components
from galley.operators.skew import join_lookup
from galley.operators.union_find import stars, union_sets, align_batches_to_keys
from galley.session import materialize

FINGERPRINT_BITS = 64
# Matches the seed of Spark's built-in `xxhash64`.
_SEED = 42
# Buckets with more distinct fingerprints than this are split.
HOT_BUCKET_THRESHOLD = 1024


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the full text's SimHash as a bigint. A bit is set if over half of the shingles' XXH64 hashes set it.

    Text is split on ASCII whitespace, with A to Z lowercased. A shingle is `shingle_words` consecutive words joined
    by spaces, weighted by its frequency. A shorter text forms one shingle; null text or text with no words gives zero.
    """
    return map_text_batches(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the lowest id in its connected component.

    Documents are connected when their fingerprints differ in at most `radius` bits. Texts with no words have
    fingerprint zero and are matched like any other. Null ids are ignored when choosing the lowest id. Duplicate
    rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    fingerprints = docs.select(
        col(id_col).alias("id"),
        fingerprint(text_col, shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(materialize(fingerprints), radius).toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one full row per group from `find_simhash_groups`: the one with the lowest id, nulls first."""
    key = row_key(id_col, text_col)
    keyed_docs = docs.select(key.alias("key"), col(text_col).alias("text"))
    groups = find_simhash_groups(keyed_docs, shingle_words, radius, "key", "text")
    key_counts = groups.groupBy(
        "key", (col("key") == col("component_id")).alias("leads")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"))
    unique_docs = anti_join_keys(docs, key, duplicate_keys.select("key"))
    repeated_canonical_keys = duplicate_keys.filter("leads").select("key")
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_keys(docs, key, repeated_canonical_keys).dropDuplicates(
            [id_col, text_col]
        )
    )


def group_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return (id, fingerprint, component_id) for a materialized DataFrame of (id, fingerprint).

    Fingerprints are deduplicated before the search, and each task emits only the edges needed to connect its
    components. Shuffle volume therefore stays linear in the input, even if a third of the rows are copies of one text.
    """
    buckets = _assign_buckets(
        materialize(fingerprints.select("fingerprint").distinct()),
        radius,
        hot_bucket_threshold,
    )
    sorted_buckets = buckets.repartition("bucket").sortWithinPartitions("bucket")
    edges = sorted_buckets.mapInArrow(
        partial(_link_buckets, radius=radius), "node bigint, root bigint"
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = join_lookup(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = with_roots.groupBy("root").agg(
        F.min("id").alias("leader"), F.count("*").alias("members")
    )
    canonical_ids = materialize(components.filter("members > 1").drop("members"))
    with_canonical_ids = join_lookup(with_roots, canonical_ids, ["root"], "left")
    return with_canonical_ids.select(
        "id", "fingerprint", coalesce("leader", "id").alias("component_id")
    )


def covering_masks(radius: int, allowed_bits: int = -1) -> list[int]:
    """Build 2^(radius + 1) - 1 signed masks over `allowed_bits` such that any `radius` bits are all unset in some mask.

    Each bit is assigned a non-zero code of `radius` + 1 bits, and mask `v` keeps the bits whose code has an odd dot
    product with `v`. For any `radius` codes, some `v` is orthogonal to all. Each mask keeps just over half of the bits.
    """
    vectors = range(1, 2 ** (radius + 1))
    bits = [
        bit
        for bit in (np.int64(1) << np.arange(FINGERPRINT_BITS)).tolist()
        if bit & allowed_bits
    ]
    codes = dict(zip(bits, cycle(random.Random(0).sample(vectors, len(vectors)))))
    return [
        sum(bit for bit in bits if (codes[bit] & vector).bit_count() % 2)
        for vector in vectors
    ]


def _assign_buckets(
    unique_fingerprints: DataFrame, radius: int, hot_bucket_threshold: int
) -> DataFrame:
    """Return (bucket, fingerprint) rows such that any two fingerprints within the radius share a bucket.

    Fingerprints in a hot bucket differ only in the bits that its mask excludes, so a second covering family over
    those bits splits the bucket without losing any matching pair. Only about a quarter of the bits then remain
    unconstrained, which limits a bucket to roughly 2^16 fingerprints for any input.
    """

    def hash_to_bucket(mask: Column) -> Column:
        return xxhash64(mask, col("fingerprint").bitwiseAND(mask)).alias("bucket")

    masks = covering_masks(radius)
    split_masks = constant_array(
        [[mask | extra for extra in covering_masks(radius, ~mask)] for mask in masks],
        "array<bigint>",
    )
    lsh_tables = unique_fingerprints.select(
        "fingerprint",
        posexplode(constant_array(masks, "bigint")).alias("table", "mask"),
    )
    entries = lsh_tables.select("*", hash_to_bucket(col("mask")))
    hot_buckets = materialize(
        entries.groupBy("bucket").count().filter(col("count") > hot_bucket_threshold)
    )
    final_masks = when(isnull("count"), array("mask")).otherwise(
        split_masks[col("table")]
    )
    split_entries = join_lookup(entries, hot_buckets, ["bucket"], "left").select(
        "fingerprint", explode(final_masks).alias("mask")
    )
    return split_entries.select(hash_to_bucket(col("mask")), "fingerprint")


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for the components formed by matches within buckets. Input must be sorted by bucket."""
    for batch in align_batches_to_keys(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        bucket_ends = np.searchsorted(buckets, buckets, "right")
        unique_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
        roots, left, bits = (
            np.arange(len(unique_fingerprints)),
            np.arange(len(fingerprints)),
            fingerprints.view(np.uint64),
        )
        for offset in count(1):
            left = left[left + offset < bucket_ends[left]]
            if not len(left):
                break
            matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
            roots = union_sets(roots, nodes[matches], nodes[matches + offset])
        yield pa.record_batch(
            [unique_fingerprints[indices] for indices in stars(roots)],
            names=["node", "root"],
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, text_offsets = split_words(pc.ascii_lower(texts))
    word_bytes, word_offsets = to_flat_bytes(
        pc.binary_join_element_wise(words, "", " ")
    )
    word_counts = np.diff(text_offsets)
    widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - widths + 1
    start_indices = ranges(text_offsets[:-1], shingle_counts)
    starts = word_offsets[start_indices]
    ends = word_offsets[start_indices + np.repeat(widths, shingle_counts)] - 1
    data = word_bytes.tobytes()
    shingles = (
        data[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        (xxh64_intdigest(shingle, _SEED) for shingle in shingles),
        np.uint64,
        len(start_indices),
    )
    shingle_offsets = sizes_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(FINGERPRINT_BITS):
        votes = segment_sum(hashes.view(np.int64) >> bit & 1, shingle_offsets)
        fingerprints |= (2 * votes > shingle_counts).astype(np.int64) << bit
    return pa.array(fingerprints)
