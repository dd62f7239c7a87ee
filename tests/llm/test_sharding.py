import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from galley.llm.jobs import run_sharding
from galley.llm.sharding import HashRing, assign_shards, write_shards
from tests.comparing import largest_task_share, physical_plan
from tests.llm.corpora import (
    write_data_folder,
    make_document,
    documents,
    rows,
    table,
    with_clashing_columns,
)

TEXTS = [f"text {number}" for number in range(5003)]


def get_assigned_shards(spark, texts, ring: HashRing, slack: float = 0) -> list[int]:
    assigned_df = assign_shards(documents(spark, texts), ring, slack=slack)
    return [shard for _, shard in rows(assigned_df.select("doc_id", "shard"))]


def shards_in_ring_order(ring: HashRing, text: str) -> tuple[int, ...]:
    """Return the shard of each virtual node in ring order, starting at the text's hash position."""
    start = bisect_left(
        ring.positions,
        int.from_bytes(xxh64_intdigest(text, 42).to_bytes(8), signed=True),
    )
    return ring.owners[start:] + ring.owners[:start]


def test_matches_plain_consistent_hashing_when_no_shard_is_full(spark):
    before, after = (
        get_assigned_shards(spark, TEXTS, HashRing(num_shards), slack=99)
        for num_shards in (7, 8)
    )
    ring = HashRing(7)
    assert before == [shards_in_ring_order(ring, text)[0] for text in TEXTS]
    assert {new for old, new in zip(before, after) if old != new} == {7}


def test_assignment_skips_only_full_shards(spark):
    ring = HashRing(10, virtual_nodes=3)
    shards = get_assigned_shards(spark, TEXTS[:5000], ring, slack=0.1)
    loads = Counter(shards)
    assert max(loads.values()) == 550
    probe_orders = (shards_in_ring_order(ring, text) for text in TEXTS)
    assert {
        loads[skipped]
        for order, shard in zip(probe_orders, shards)
        for skipped in order[: order.index(shard)]
    } == {550}


def test_adding_shard_reassigns_few_rows(spark):
    before, after = (
        get_assigned_shards(spark, TEXTS, HashRing(num_shards))
        for num_shards in (16, 17)
    )
    assert sum(old != new for old, new in zip(before, after)) < 0.15 * len(TEXTS)


@pytest.mark.usefixtures("many_tasks")
def test_skewed_input_yields_balanced_shards_and_contiguous_slots(spark):
    docs = [
        make_document(n, f"text {n // 3 if n < 300 else n}") for n in range(2000)
    ] + [make_document(None, None)] * 1001
    assigned_df = assign_shards(table(spark, "documents", docs), HashRing(16))
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(assigned_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(16))
    assert all(
        slots in (list(range(187)), list(range(188)))
        for slots in slots_by_shard.values()
    )
    assert largest_task_share(assigned_df) < 0.2


def test_duplicate_texts_are_colocated_regardless_of_partitioning(spark):
    docs_df = documents(spark, TEXTS[:900] + TEXTS[:50] * 2)
    assigned_df = assign_shards(docs_df, HashRing(8))
    assert assigned_df.select("text", "shard").distinct().count() == 900
    assert rows(assign_shards(docs_df.repartition(5), HashRing(8))) == rows(assigned_df)


def test_preserves_extra_columns_and_overwrites_existing_assignments(spark):
    docs_df = with_clashing_columns(documents(spark, TEXTS[:4])).selectExpr(
        "*", "'old' AS shard", "'old' AS slot"
    )
    assigned_df = assign_shards(docs_df, HashRing(2))
    assert assigned_df.columns == docs_df.columns
    assert rows(assigned_df.selectExpr("shard", "slot", "arc['arc']")) == [
        (0, 0, 1),
        (0, 1, 1),
        (1, 0, 1),
        (1, 1, 1),
    ]


@pytest.mark.usefixtures("many_tasks")
def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, TEXTS[:300]), HashRing(3)),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))


def test_job_computes_checksums_without_python_udfs(spark, tmp_path):
    input_dir = write_data_folder(
        tmp_path,
        documents=[
            make_document(1, "é😀"),
            make_document(2, None),
            make_document(3, ""),
        ],
    )
    result = run_sharding(spark, input_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    expected = [(1, 7, zlib.crc32("é😀".encode()), 0), (2, 1, 0, 0), (3, 1, 0, 0)]
    assert rows(result.select("doc_id", "size", "text_crc32", "slot")) == expected
