import math
from collections import Counter

import numpy as np
import pytest

from galley.llm.embedding_dedup import find_embedding_groups, estimate_num_passes
from galley.llm.link_counts import count_links
from galley.session import create_literal_df
from tests.llm.corpora import reference_components, rows, table, with_clashing_columns


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(
    vectors: np.ndarray, cosine, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - np.square(cosine)) * orthogonal


def reference_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


@pytest.mark.usefixtures("many_tasks")
def test_groups_match_brute_force_for_pairs_chains_duplicates_and_dense_cluster(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.standard_normal((1200, 32)))
    chain = [base_vectors[:1]]
    for _ in range(12):
        chain.append(random_vectors_at_cosine(chain[-1], 0.94, rng))
    cluster = random_vectors_at_cosine(
        base_vectors[[1] * 900], rng.uniform(0.95, 1, (900, 1)), rng
    )
    pairs = random_vectors_at_cosine(
        base_vectors[100:200], 0.9301, rng
    ), random_vectors_at_cosine(base_vectors[200:300], 0.9299, rng)
    vectors = np.vstack(
        [base_vectors, *chain, cluster, cluster[:50], *pairs, 3 * base_vectors[300:310]]
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = reference_adjacency_matrix(vectors, labels)
    components = reference_components(len(vectors), np.argwhere(adjacency).tolist())
    expected = [
        (n, count, min_id, n == min_id)
        for n, (count, min_id) in enumerate(zip(adjacency.sum(axis=1), components))
    ]
    embeddings_df = table(
        spark, "embeddings", zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    assert (
        rows(find_embedding_groups(embeddings_df, window=32, recall=0.9999)) == expected
    )


def test_link_counts_are_exact_across_multiple_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = random_vectors_at_cosine(
        l2_normalize(np.ones((200, 8))), rng.uniform(0.9, 1, (200, 1)), rng
    )
    copies = rng.integers(1, 4, 200)
    members = [
        (node, node % 2, vectors[node].tolist(), int(copies[node]))
        for node in range(200)
    ]
    schema = "node bigint, root bigint, vector array<double>, copies bigint"
    counts = reference_adjacency_matrix(vectors, np.arange(200) % 2) @ copies
    expected = list(enumerate(counts))
    assert (
        rows(
            count_links(
                create_literal_df(spark, members, schema), 0.93, block_vectors=8
            )
        )
        == expected
    )


def test_invalid_vectors_have_no_links_even_to_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    unlinked_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unlinked_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [1.0, 0.0], 2),
    ]
    linked_rows = [
        (30, [3e38, 0.0], 1),
        (31, [1e-40, 0.0], 1),
        (31, [1e-40, 0.0], 1),
        (None, [1.0, 0.1], 1),
    ]
    result = find_embedding_groups(
        with_clashing_columns(table(spark, "embeddings", unlinked_rows + linked_rows))
    )
    assert rows(result.filter("vec_id < 30")) == [
        (row[0], 0, row[0], True) for row in unlinked_rows
    ]
    expected = {(30, 3, 30, True): 1, (31, 3, 30, False): 2, (None, 3, 30, False): 1}
    assert Counter(rows(result.filter("n_links > 0"))) == expected


def test_counts_and_labels_are_optional_and_signed_zeros_are_equal(spark):
    input_rows = [
        (1, [1.0, 0.0], 1),
        (2, [1.0, -0.0], 2),
        (3, [1.0, 0.1], None),
        (4, [0.0, 1.0], 1),
    ]
    groups_df = find_embedding_groups(
        table(spark, "embeddings", input_rows), label_col=None, with_counts=False
    )
    assert rows(groups_df) == [
        (1, None, 1, True),
        (2, None, 1, False),
        (3, None, 1, False),
        (4, None, 4, True),
    ]


def test_num_passes_grows_with_vector_count():
    passes = [
        estimate_num_passes(num_vectors, 0.93, 256, 0.999)
        for num_vectors in (0, 256, 10**4, 10**9)
    ]
    assert passes[:2] == [1, 1] and 1 < passes[2] < passes[3] < 150
