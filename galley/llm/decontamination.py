"""Benchmark contamination detection that tolerates word substitutions, insertions and deletions.

Benchmark items and item-sized document windows are hashed with `WalkHash`, and every collision is verified by exact
edit distance. The benchmark index is shipped to the tasks, so searching does not shuffle the documents.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    inline,
    make_valid_utf8,
    octet_length,
)

from galley.llm.arrays import (
    to_list_array,
    factorize_rows,
    factorize_values,
    to_flat_bytes,
    from_flat_bytes,
    iter_chunks,
    map_text_batches,
    sizes_to_offsets,
    ranges,
    slices_by_size,
    hash_integers,
    split_words,
)
from galley.llm.edit_distance import PADDING, WalkHash, best_alignments
from galley.llm.selection import row_key, anti_join_keys
from galley.operators.ordering import with_preceding_aggregates
from galley.session import materialize

# ID for out-of-vocabulary words, which occur in no benchmark item. Vocabulary IDs start after it.
_OOV_ID = PADDING + 1
# Each character of a script written without spaces is its own token. Non-ASCII symbols act as delimiters.
_UNSPACED_SCRIPT_OR_SYMBOL = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pM\pN]"
)
_ASCII_SYMBOLS_TO_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Passages are bucketed by length, with bounds growing by this factor. Each bucket has one window width.
_WIDTH_GROWTH_FACTOR = 1.2
# A hash key samples `_FEWEST_SAMPLES` positions, plus one per factor of `_PASSAGES_PER_SAMPLE` in the passage count.
_FEWEST_SAMPLES, _PASSAGES_PER_SAMPLE = 3, 100
# The q-gram filter stores q-grams of these sizes in a bitmap sparse enough to keep false positives rare.
_PHRASE_SIZES, _SIEVE_BITS_PER_WORD = (2, 3), 64
# Number of windows hashed, or candidates verified, per batch.
_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MatchConfig:
    """Match criteria and search settings for contamination detection.

    Texts are compared as lowercase alphanumeric words. An item matches a document span if their word-level edit
    distance is at most `max_edit_ratio` times the item's length. Items shorter than `min_words` can occur by chance
    in running text, so they must match a whole line. Items longer than `passage_words` are split into evenly sized
    passages, and a match on any passage counts for the item.

    Exact matches are always found; matches at the maximum edit distance are found with a probability of about
    `recall`. Each index holds `index_bytes` of item text plus at most one item. Larger benchmarks are split into
    blocks, each requiring one scan of the corpus.
    """

    max_edit_ratio: float = 0.2
    min_words: int = 8
    passage_words: int = 64
    recall: float = 0.99
    index_bytes: int = 2**22
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.max_edit_ratio <= 0.5 and 0 < self.recall < 1):
            raise ValueError(
                "max_edit_ratio must be from 0 to 0.5, and recall between 0 and 1"
            )


class _Phrases(NamedTuple):
    """Start positions and hashes of the q-grams of `size` in-vocabulary words in a padded text."""

    size: int
    starts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, word_ids: np.ndarray, size: int) -> "_Phrases":
        in_vocabulary = word_ids > _OOV_ID
        starts = np.flatnonzero(
            np.all([np.roll(in_vocabulary, -offset) for offset in range(size)], axis=0)
        )
        packed = sum(
            word_ids[starts + offset].astype(np.int64) << (63 // size * offset)
            for offset in range(size)
        )
        return cls(size, starts, hash_integers(packed).view(np.int64))


class _QGramFilter:
    """Prunes candidate windows before hashing, using the q-gram lemma (Ukkonen 1992).

    One edit affects at most `q` q-grams. A window with more than `q * edits` q-grams that occur in no passage cannot
    start a match, so pruning it causes no false negatives.
    """

    def __init__(self, passages: np.ndarray, width: int, edits: int):
        self.width, self.edits = width, edits
        self.mask = 2 ** (_SIEVE_BITS_PER_WORD * passages.size).bit_length() - 1
        word_ids = np.pad(passages, ((0, 0), (0, 1)), constant_values=PADDING).ravel()
        bitmap = np.zeros(self.mask + 1, bool)
        for size in _PHRASE_SIZES:
            bitmap[_Phrases.of(word_ids, size).hashes & self.mask] = True
        self.bits = np.packbits(bitmap, bitorder="little")

    def viable_starts(
        self, word_ids: np.ndarray, qgrams: Sequence[_Phrases]
    ) -> np.ndarray:
        is_viable = word_ids != PADDING
        for size, starts, hashes in qgrams:
            min_hits = self.width - size + 1 - size * self.edits
            if min_hits > 0:
                slots = hashes & self.mask
                hit_starts = starts[(self.bits[slots >> 3] >> (slots & 7)) & 1 == 1]
                is_viable &= self._windows_holding(
                    min_hits, hit_starts, size, len(word_ids)
                )
        return np.flatnonzero(is_viable)

    def _windows_holding(
        self, min_hits: int, hit_starts: np.ndarray, size: int, length: int
    ) -> np.ndarray:
        """Return a mask of start positions whose windows contain at least `min_hits` of the q-grams at `hit_starts`."""
        earliest = hit_starts[min_hits - 1 :] + size - self.width
        latest = hit_starts[: len(earliest)]
        earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
        has_min_hits = np.zeros(length, bool)
        has_min_hits[ranges(earliest, np.maximum(latest - earliest + 1, 0))] = True
        return has_min_hits


class _WindowIndex:
    """LSH index over passages of similar length. Each passage is a padded row of word IDs."""

    def __init__(self, passages: np.ndarray, items: np.ndarray, config: MatchConfig):
        lengths = (passages != PADDING).sum(axis=1)
        self.passages = passages[:, : lengths.max()]
        self.items = items
        self.budgets = np.floor(lengths * config.max_edit_ratio + 1e-9).astype(np.int64)
        self.width, self.edits = int(lengths.min()), int(self.budgets.max())
        self.sieve = _QGramFilter(self.passages, self.width, self.edits)
        num_samples = _FEWEST_SAMPLES + int(
            math.log(len(passages), _PASSAGES_PER_SAMPLE)
        )
        self.hash = WalkHash.for_recall(
            self.width, self.edits, num_samples, config.recall, config.seed
        )
        keys = self.hash.keys(passages[:, : self.width]).ravel()
        sort_order = np.argsort(keys)
        self.keys, self.owners = keys[sort_order], (
            sort_order // self.hash.repetitions
        ).astype(np.int32)

    def search(
        self, word_ids: np.ndarray, qgrams: Sequence[_Phrases]
    ) -> Iterator[np.ndarray]:
        """Yield batches of verified matches as (item, edits, start, end) rows."""
        # Adjacent windows collide with the same passage, so bucket them by start position and verify each bucket once.
        bucket_size = self.edits + 1
        for starts, passages in self._collisions(
            word_ids, self.sieve.viable_starts(word_ids, qgrams)
        ):
            for candidates in iter_chunks(
                np.unique(starts // bucket_size * len(self.passages) + passages),
                _BATCH_SIZE,
            ):
                buckets, passage_ids = np.divmod(candidates, len(self.passages))
                region_starts = buckets * bucket_size - self.edits
                regions = word_ids[
                    region_starts[:, None]
                    + np.arange(self.passages.shape[1] + 4 * self.edits)
                ]
                edits, match_starts, match_ends = best_alignments(
                    self.passages[passage_ids], regions
                )
                matches = np.column_stack(
                    [
                        self.items[passage_ids],
                        edits,
                        region_starts + match_starts,
                        region_starts + match_ends,
                    ]
                )
                yield matches[edits <= self.budgets[passage_ids]]

    def _collisions(
        self, word_ids: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window starts and the passages that share a hash key with them, in batches of bounded size."""
        for batch_starts in iter_chunks(starts, _BATCH_SIZE):
            # Deduplicate windows so that repetitive text is hashed only once.
            windows, inverse = factorize_rows(
                word_ids[batch_starts[:, None] + np.arange(self.width)]
            )
            keys = self.hash.keys(windows)
            entry_starts = np.searchsorted(self.keys, keys)[inverse]
            counts = np.searchsorted(self.keys, keys, "right")[inverse] - entry_starts
            hits_per_window = counts.sum(axis=1)
            for chunk in slices_by_size(
                hits_per_window, _BATCH_SIZE * self.hash.repetitions
            ):
                entries = ranges(entry_starts[chunk].ravel(), counts[chunk].ravel())
                yield np.repeat(
                    batch_starts[chunk], hits_per_window[chunk]
                ), self.owners[entries]


class _ExactLineIndex:
    """Index of items too short for window matching. They are matched exactly against whole lines."""

    def __init__(self, words: pa.Array, offsets: np.ndarray, min_words: int):
        self.min_words = min_words
        items, normalized_texts = self._short_ones(words, offsets)
        self.spellings, codes = factorize_values(normalized_texts)
        self.items = items[np.argsort(codes)]
        self.offsets = sizes_to_offsets(np.bincount(codes))

    def search(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield (item, edits, start, end) rows, with word positions relative to the concatenated texts."""
        if not len(self.items):
            return
        words, offsets = _tokenize(pc.split_pattern(texts, "\n").flatten())
        lines, normalized_texts = self._short_ones(words, offsets)
        codes = pc.index_in(normalized_texts, self.spellings).fill_null(-1).to_numpy()
        lines = lines[codes >= 0]
        codes = codes[codes >= 0]
        counts = self.offsets[codes + 1] - self.offsets[codes]
        items = self.items[ranges(self.offsets[codes], counts)]
        lines = np.repeat(lines, counts)
        yield np.column_stack(
            [items, np.zeros_like(items), offsets[lines], offsets[lines + 1]]
        )

    def _short_ones(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the indices and space-joined text of non-empty sequences shorter than `min_words`."""
        lengths = np.diff(offsets)
        short_indices = np.flatnonzero((lengths > 0) & (lengths < self.min_words))
        return short_indices, pc.binary_join(
            to_list_array(words, offsets).take(short_indices), " "
        )


class BenchmarkIndex:
    """In-memory search index over one block of benchmark items, for use within a task."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, config: MatchConfig = MatchConfig()
    ):
        words, offsets = _tokenize(texts)
        self._item_ids = item_ids
        self._vocabulary = words.unique()
        passages, items = _split_passages(self._numbers(words), offsets, config)
        width_buckets = np.floor(
            np.log((passages != PADDING).sum(axis=1)) / math.log(_WIDTH_GROWTH_FACTOR)
        )
        bucket_masks = (width_buckets == bucket for bucket in np.unique(width_buckets))
        self._tables = [
            _WindowIndex(passages[mask], items[mask], config) for mask in bucket_masks
        ]
        self._lines = _ExactLineIndex(words, offsets, config.min_words)
        self._margin = max(
            (table.passages.shape[1] + 3 * table.edits for table in self._tables),
            default=1,
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each text's closest match per item, as a list of (item_id, edits, start_word, end_word)."""
        words, offsets = _tokenize(texts)
        # Pad both sides of every text so that no window or region overlaps an adjacent text.
        word_ids = np.insert(
            self._numbers(words), np.repeat(offsets, self._margin), PADDING
        )
        text_starts = offsets[:-1] + self._margin * np.arange(1, len(offsets))
        qgrams = [_Phrases.of(word_ids, size) for size in _PHRASE_SIZES]
        match_batches = [
            rows for table in self._tables for rows in table.search(word_ids, qgrams)
        ]
        for rows in self._lines.search(texts):
            rows[:, 2:] += self._margin * np.searchsorted(
                offsets, rows[:, [2]], "right"
            )
            match_batches.append(rows)
        items, edits, starts, ends = np.concatenate(
            [np.empty((0, 4), np.int64), *match_batches]
        ).T
        text_indices = np.searchsorted(text_starts, ends) - 1
        sort_order = np.lexsort([ends, starts, edits, items, text_indices])
        best = sort_order[
            np.unique(
                (text_indices * len(self._item_ids) + items)[sort_order],
                return_index=True,
            )[1]
        ]
        text_indices = text_indices[best]
        spans = np.clip(
            np.stack([starts[best], ends[best]]) - text_starts[text_indices],
            0,
            np.diff(offsets)[text_indices],
        )
        fields = [self._item_ids.take(items[best]), edits[best], *spans]
        matches = pa.StructArray.from_arrays(
            fields, ["item_id", "edits", "start_word", "end_word"]
        )
        return to_list_array(
            matches, sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        )

    def _numbers(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + (
            _OOV_ID + 1
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return a materialized DataFrame with one row per document and matching benchmark item.

    `benchmark` must have `item_id` and `text` columns. The output has `id_col`, `item_id`, `edits`, `start_word` and
    `end_word`. Texts are searched in full, and the closest match is reported as a zero-based, end-exclusive word span.

    On either side, null texts, texts without words and empty tables produce no matches. Duplicate documents produce
    duplicate rows, while benchmark items are deduplicated.
    """
    items = (
        benchmark.select("item_id", make_valid_utf8("text").alias("text"))
        .filter("text IS NOT NULL")
        .distinct()
    )
    items_with_offsets = with_preceding_aggregates(
        items, [], ["item_id", "text"], sums={"before": octet_length("text") + 1}
    )
    blocks = materialize(
        items_with_offsets.withColumn("block", expr(f"before div {config.index_bytes}"))
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    match_type = f"array<struct<item_id: {id_type}, edits: bigint, start_word: bigint, end_word: bigint>>"

    def search_block(block: int) -> DataFrame:
        block_items = blocks.filter(col("block") == block).toArrow()
        index = BenchmarkIndex(
            block_items["item_id"].combine_chunks(),
            block_items["text"].combine_chunks(),
            config,
        )
        return materialize(
            docs.select(
                id_col, inline(map_text_batches(text_col, index.search, match_type))
            )
        )

    return reduce(
        DataFrame.union,
        map(search_block, blocks.agg(collect_set("block")).first()[0] or [0]),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows matched by `find_contamination`, preserving all columns. IDs may be null or duplicated."""
    key = row_key(id_col, text_col)
    matches = find_contamination(
        docs.select(key.alias("key"), col(text_col).alias("text")),
        benchmark,
        config,
        "key",
    )
    return anti_join_keys(docs, key, materialize(matches.select("key").distinct()))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = to_flat_bytes(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNSPACED_SCRIPT_OR_SYMBOL, r" \1 "
        )
    )
    return split_words(
        from_flat_bytes(data.tobytes().translate(_ASCII_SYMBOLS_TO_SPACES), offsets)
    )


def _split_passages(
    word_ids: np.ndarray, offsets: np.ndarray, config: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Split items of at least `min_words` into padded rows of word IDs. Return the rows and their item indices."""
    item_passages = [
        (item, passage)
        for item, item_words in enumerate(np.split(word_ids, offsets[1:-1]))
        if len(item_words) >= max(config.min_words, 1)
        for passage in np.array_split(
            item_words, math.ceil(len(item_words) / config.passage_words)
        )
    ]
    passages = np.full((len(item_passages), config.passage_words), PADDING, np.int32)
    for row, (_, passage) in zip(passages, item_passages):
        row[: len(passage)] = passage
    return passages, np.array([item for item, _ in item_passages], np.int64)
