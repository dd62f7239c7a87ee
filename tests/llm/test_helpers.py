"""Tests for array expressions, ragged arrays and sampling."""

from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from galley.llm.arrays import sizes_to_offsets, slices_by_size, split_words, segment_sum
from galley.llm.expressions import count_below, cumulative_sum, sorted_contains
from galley.llm.selection import bounded_sample
from galley.session import create_literal_df
from tests.llm.corpora import rows


def test_array_search_and_cumulative_sum_match_python_for_small_arrays(spark):
    cases = [
        (list(range(0, 2 * size, 2)), value)
        for size in range(19)
        for value in range(-1, 2 * size + 1)
    ]
    values, value = col("values"), col("value")
    result = create_literal_df(spark, cases, "values array<int>, value int").select(
        "*",
        count_below(values, value),
        sorted_contains(values, value),
        cumulative_sum(values),
    )
    for array, target, num_below, contains_target, totals in result.collect():
        assert (num_below, contains_target, totals) == (
            bisect_left(array, target),
            target in array,
            list(accumulate(array)),
        )


@given(st.lists(st.lists(st.integers(-9, 9))))
def test_segment_sum_handles_empty_segments(segments):
    flat = np.array([value for segment in segments for value in segment], np.int64)
    assert segment_sum(
        flat, sizes_to_offsets([len(segment) for segment in segments])
    ).tolist() == list(map(sum, segments))


@given(st.lists(st.integers(0, 9)))
def test_slices_cover_all_items_and_respect_size_limit(sizes):
    batches = [sizes[batch_slice] for batch_slice in slices_by_size(np.array(sizes), 6)]
    assert [size for batch in batches for size in batch] == sizes
    assert all(sum(batch) <= 6 or len(batch) == 1 for batch in batches)


@given(st.lists(st.text("aé \t\n\x0b\x0c\r\x1c\x85\u00a0"), min_size=1))
def test_words_are_split_only_on_ascii_whitespace(texts):
    words, offsets = split_words(pa.array(["skipped", *texts])[1:])
    actual = [
        [word.encode() for word in words[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [text.encode().split() for text in texts]


def test_sample_is_bounded_per_stratum_regardless_of_duplicates_or_partitioning(spark):
    population_df = spark.range(9000).selectExpr(
        "least(id, 6000) AS id", "IF(id < 7, 'rare', 'common') AS kind"
    )
    sample = rows(bounded_sample(population_df, "id", 50, per="kind"))
    assert [kind for _, kind in sample] == ["rare"] * 7 + ["common"] * 50
    assert (
        rows(bounded_sample(population_df.repartition(3), "id", 50, per="kind"))
        == sample
    )
