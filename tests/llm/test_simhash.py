import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from galley.llm import simhash
from galley.llm.jobs import read_table, run_simhash_near_dedup
from galley.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
)
from galley.session import default_settings, create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    make_document,
    reference_components,
    generate_text,
    rows,
    table,
)


def plain_fingerprint(text: str | None, width: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_hamming_components(fingerprints: list[int], radius: int) -> list[int]:
    bits = np.array(fingerprints, np.uint64)
    return reference_components(
        len(bits),
        np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= radius).tolist(),
    )


def make_fingerprint_df(spark, fingerprints: list[int]):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return create_literal_df(spark, enumerate(signed), "id bigint, fingerprint bigint")


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference_implementation(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "a b c d",
        "A\x0bB\x0cÉ\x1cc\u2003d e",
        generate_text(1),
    ]
    actual = evaluate_on_texts(spark, texts, lambda text: fingerprint(text, width))
    assert [value % 2**64 for value in actual] == [
        plain_fingerprint(text, width) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_difference_within_hamming_radius(radius):
    masks = covering_masks(radius)
    for bits in combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)
    assert min((mask % 2**64).bit_count() for mask in masks) >= 32


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(("radius", "crowded"), [(3, 1024), (3, 4), (2, 4)])
def test_components_match_brute_force_even_when_buckets_are_split(
    spark, radius, crowded
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < 900:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        groups = rows(
            group_fingerprints(
                make_fingerprint_df(spark, fingerprints), radius, crowded
            )
        )
    assert [component for *_, component in groups] == reference_hamming_components(
        fingerprints, radius
    )


def test_hot_bucket_is_split_into_small_buckets(spark):
    rng = random.Random(0)
    ignored_bits = ~covering_masks(3)[0] % 2**64
    hot_bucket_df = (
        make_fingerprint_df(
            spark, [rng.getrandbits(64) & ignored_bits for _ in range(20_000)]
        )
        .select("fingerprint")
        .distinct()
    )
    bucket_sizes_df = (
        simhash._assign_buckets(hot_bucket_df, 3, simhash.HOT_BUCKET_THRESHOLD)
        .groupBy("bucket")
        .count()
    )
    assert bucket_sizes_df.selectExpr("max(count)").first()[0] < 50


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    long_text = generate_text(1, 3000)
    docs = [
        *[
            make_document(5, long_text),
            make_document(3, long_text.upper() + " more"),
            make_document(9, long_text),
        ],
        *[make_document(7, generate_text(2))] * 3,
        *[
            make_document(None, generate_text(3)),
            make_document(None, generate_text(3)),
            make_document(1, generate_text(3)),
            make_document(None, generate_text(4)),
        ],
        *[
            make_document(9, generate_text(5)),
            make_document(20, None),
            make_document(21, ""),
        ],
    ]
    actual = (
        drop_near_duplicates(table(spark, "documents", docs))
        .select("doc_id", "text")
        .collect()
    )
    expected = [docs[1], docs[3], docs[6], docs[9], docs[10], docs[11]]
    assert sorted(map(tuple, actual), key=repr) == sorted(
        (doc[:2] for doc in expected), key=repr
    )


def test_job_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *rows(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    )
    fingerprints = list(map(plain_fingerprint, texts))
    canonical_ids = [
        ids[index] for index in reference_hamming_components(fingerprints, 3)
    ]
    assert rows(run_simhash_near_dedup(spark, data_dir)) == list(
        zip(ids, (f"{bits:016x}" for bits in fingerprints), canonical_ids)
    )
