"""NumPy and Arrow helpers for vectorized text processing within a task.

Ragged data is stored as one flat array and its *offsets*: item `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Maximum bytes of text processed at a time, regardless of Spark's batch size. A longer text is processed on its own.
RUN_BYTES = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_text_batches(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to a text column in batches. Nulls are passed as empty strings and invalid UTF-8 as U+FFFD.

    Spark's default Arrow batches use hundreds of megabytes of off-heap memory per task for text, so this sets a
    smaller batch size on the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 4 * RUN_BYTES)

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (func(batch) for texts in batches for batch in iter_text_batches(texts))

    return process_batches(coalesce(make_valid_utf8(text), lit("")))


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield `texts` in batches of at most `RUN_BYTES` bytes. A longer text gets its own batch."""
    return (
        texts[batch_slice]
        for batch_slice in slices_by_size(pc.binary_length(texts).to_numpy(), RUN_BYTES)
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most `limit`. A larger item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield `values` in non-empty chunks of at most `size` elements."""
    return (values[start : start + size] for start in range(0, len(values), size))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment, returning zero for empty segments."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_flat_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a byte buffer and offsets. This is the inverse of `to_flat_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of words with each text's offset into it."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(non_empty),
        sizes_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )


def factorize_values(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the unique values and each input value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows of a contiguous matrix and each input row's index into them."""
    _, first_indices, inverse = np.unique(
        rows.view(f"V{rows.strides[0]}").ravel(), return_index=True, return_inverse=True
    )
    return rows[first_indices], inverse


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a well-mixed unsigned 64-bit hash of each integer."""
    # The shifts and multipliers come from the SplitMix64 generator.
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31
