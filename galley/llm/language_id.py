"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Each language has a byte-level context tree, scored using prediction by partial matching (PPM) with escape method C
and exclusions (Cleary and Witten 1984, Moffat 1990). Counts are fixed after training, so texts are scored
independently.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    make_valid_utf8,
    posexplode,
    row_number,
)

from galley.llm.arrays import (
    RUN_BYTES,
    factorize_values,
    to_flat_bytes,
    map_text_batches,
    segment_sum,
)
from galley.llm.selection import bounded_sample
from galley.session import materialize

UNDETERMINED = "und"

# An n-gram is a context plus the next byte, packed into an integer with the last byte least significant.
_MAX_ORDER = 6
# Pads the context before a text's first byte. This value never occurs in UTF-8.
_START_BYTE = 0xFF


class _ContextLevel(NamedTuple):
    """Statistics for all contexts of one length. `grams` and `contexts` are sorted."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    # Per context: its total count, the number of distinct next bytes,
    # and the total count of those same bytes after the context that is one byte shorter.
    summaries: np.ndarray


class ContextTree:
    """Next-byte counts per context for one language. The counts must include every suffix of each n-gram."""

    def __init__(
        self,
        order: int,
        context_lengths: np.ndarray,
        grams: np.ndarray,
        counts: np.ndarray,
    ):
        self._levels: list[_ContextLevel] = []
        sorted_indices = np.argsort(grams)
        for length in range(order + 1):
            level_indices = sorted_indices[context_lengths[sorted_indices] == length]
            self._levels.append(
                self._next_level(grams[level_indices], counts[level_indices])
            )

    def __len__(self) -> int:
        return sum(len(level.grams) for level in self._levels)

    def _next_level(self, grams: np.ndarray, counts: np.ndarray) -> _ContextLevel:
        backoff_counts = np.zeros_like(counts)
        if self._levels:
            prev_level = self._levels[-1]
            backoff_counts = _lookup_sorted(
                prev_level.grams,
                prev_level.counts,
                _last_bytes(grams, len(self._levels)),
            )
        contexts, starts = np.unique(grams >> 8, return_index=True)
        gram_stats = np.column_stack([counts, np.ones_like(counts), backoff_counts])
        return _ContextLevel(
            grams,
            counts,
            contexts,
            segment_sum(gram_stats, np.append(starts, len(grams))),
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes to shorter contexts."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        # After an escape, bytes seen in the longer context are excluded.
        excluded_total = excluded_distinct = np.zeros(len(grams), np.int64)
        for length, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_bytes(grams[pending], length + 1)
            count = _lookup_sorted(level.grams, level.counts, suffixes)
            total, num_distinct, backoff_total = _lookup_sorted(
                level.contexts, level.summaries, suffixes >> 8
            ).T
            escape_count = num_distinct - excluded_distinct
            # A context with no bytes left after exclusion costs zero bits.
            weight = np.maximum(np.where(count > 0, count, escape_count), 1)
            bits[pending] += np.log2(
                np.maximum(total - excluded_total + escape_count, 1) / weight
            )
            unseen = count == 0
            pending = pending[unseen]
            excluded_total = backoff_total[unseen]
            excluded_distinct = num_distinct[unseen]
        bits[pending] += np.log2(256 - excluded_distinct)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one context tree per language."""

    order: int
    trees: Mapping[str, ContextTree]

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's predicted `language`, its posterior `score` and its `bits_per_byte`.

        Ties resolve to the language name that sorts first. Text that is null or has no letters returns `und` with
        score 0 and null `bits_per_byte`, as does all text if the model has no languages.
        """
        return map_text_batches(
            text,
            self._identify,
            "struct<language: string, score: double, bits_per_byte: double>",
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, offsets in _iter_ngram_blocks(texts, self.order):
            unique_grams, indices = factorize_values(pa.array(grams))
            unique_grams, ranks = np.unique(
                unique_grams.to_numpy(), return_inverse=True
            )
            indices = ranks[indices]
            is_text = _last_bytes(unique_grams, 1) != _START_BYTE
            for language_idx, tree in enumerate(self.trees.values()):
                bits[:, language_idx] += segment_sum(
                    (tree.code_lengths(unique_grams) * is_text)[indices], offsets
                )
        return bits

    def _identify(self, texts: pa.Array) -> pa.Array:
        fields = {
            "language": pa.string(),
            "score": pa.float64(),
            "bits_per_byte": pa.float64(),
        }
        undetermined = pa.scalar((UNDETERMINED, 0.0, None), pa.struct(fields))
        if not self.trees:
            return pa.repeat(undetermined, len(texts))
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        language = pa.array(list(self.trees)).take(bits.argmin(axis=1))
        score = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte = min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1)
        predictions = pa.StructArray.from_arrays(
            [language, score, bits_per_byte], list(fields)
        )
        return pc.if_else(
            pc.match_substring_regex(texts, r"\pL"), predictions, undetermined
        )


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    docs_per_language: int = 2000,
    max_grams: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageModel:
    """Train on contexts of up to `order` bytes from at most `docs_per_language` full documents per language.

    The model stores at most `max_grams` counts, split evenly across languages. Each language keeps its most frequent
    n-grams, so its tree is deep only where the data supports it. Rows with a null language or no text are ignored,
    rows are deduplicated by id and language, and empty input produces a model with no languages.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}")
    labelled_df = docs.select(
        id_col, col(language_col).cast("string"), make_valid_utf8(text_col)
    )
    sample = bounded_sample(
        labelled_df.toDF("id", "language", "text"),
        "id",
        docs_per_language,
        per="language",
    )
    counts = materialize(_count_ngrams(sample.filter("text IS NOT NULL"), order))
    grams_per_language = max_grams // max(
        counts.select("language").distinct().count(), 1
    )
    # An n-gram is never more frequent than its suffixes, so this ordering retains the suffixes of every retained n-gram.
    rank_window = Window.partitionBy("language").orderBy(
        desc("count"), "context_length", "gram"
    )
    top_grams = (
        counts.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= grams_per_language)
        .toArrow()
    )
    trees = {}
    for language in sorted(top_grams["language"].unique().to_pylist()):
        language_grams = top_grams.filter(pc.field("language") == language)
        trees[language] = ContextTree(
            order,
            *(
                language_grams[name].to_numpy()
                for name in ("context_length", "gram", "count")
            ),
        )
    return LanguageModel(order, trees)


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8,
    text_col: str = "text",
) -> DataFrame:
    """Keep documents written in one of the model's languages, preserving all columns.

    A document is dropped if it has no letters, no language reaches `min_score`, or the best language exceeds
    `max_bits_per_byte`, which indicates an unknown script or noise. If the model has no languages, only the letter
    check applies.
    """
    if not model.trees:
        return docs.filter(col(text_col).rlike(r"\p{L}"))
    prediction = model.identify(text_col)
    return docs.filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    """Return (language, context_length, gram, count), deriving shorter n-grams from per-task counts of the longest."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                for grams, _ in _iter_ngram_blocks(
                    batch["text"].filter(pc.equal(batch["language"], language)), order
                ):
                    unique_grams, counts = np.unique(
                        grams[_last_bytes(grams, 1) != _START_BYTE], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(counts)),
                            "gram": unique_grams,
                            "n": counts,
                        }
                    )

    partial_counts = sample.select("language", "text").mapInArrow(
        count_partition, "language string, gram bigint, n bigint"
    )
    suffixes = array(
        *(col("gram") % 256 ** (length + 1) for length in range(order + 1))
    )
    suffix_counts = partial_counts.select(
        "language", posexplode(suffixes).alias("context_length", "gram"), "n"
    )
    return suffix_counts.groupBy("language", "context_length", "gram").agg(
        F.sum("n").alias("count")
    )


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of the longest n-gram at each byte, with text offsets. Those ending in `_START_BYTE` are padding."""
    data, offsets = to_flat_bytes(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], order), _START_BYTE)
    offsets = offsets + order * np.arange(len(offsets))
    for start in range(0, len(padded) - order, RUN_BYTES):
        grams = np.zeros(min(RUN_BYTES, len(padded) - order - start), np.int64)
        for pos in range(start, start + order + 1):
            grams <<= 8
            grams |= padded[pos : pos + len(grams)]
        yield grams, np.clip(offsets - start, 0, len(grams))


def _last_bytes(grams: np.ndarray, num_bytes: int) -> np.ndarray:
    return grams & 256**num_bytes - 1


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up `query_keys` in the sorted `keys` and return their values, or zeros for missing keys."""
    result = np.zeros((len(query_keys), *values.shape[1:]), values.dtype)
    if len(keys):
        indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
        is_present = keys[indices] == query_keys
        result[is_present] = values[indices[is_present]]
    return result
