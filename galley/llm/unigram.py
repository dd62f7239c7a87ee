"""SentencePiece encoding and decoding with a unigram language model (Kudo 2018).

Text is segmented into the sequence of pieces with the highest total log score. The text is not normalised, and
out-of-vocabulary characters fall back to byte pieces, so encoding is lossless.
"""

import os
from collections.abc import Iterator, Sequence
from enum import Enum
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    is_valid_utf8,
    isnotnull,
    lit,
    when,
)
from sentencepiece import SentencePieceProcessor

from galley.llm.arrays import (
    RUN_BYTES,
    to_list_array,
    factorize_values,
    to_flat_bytes,
    from_flat_bytes,
    iter_chunks,
    map_text_batches,
    sizes_to_offsets,
    ranges,
    slices_by_size,
)
from galley.llm.double_array import DoubleArrayTrie

# Represents a space within a piece.
SPACE_MARKER = "▁"
DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# As in SentencePiece: an unknown character's penalty relative to the lowest piece score, and an unknown id's text.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "

_SPACE = ord(" ")
# Sentinel id for a character that uses byte fallback. As an index, it selects the score appended after the pieces'.
_BYTE_FALLBACK = -1
# The lattice is many times larger than its text, so it is built for at most this many characters at a time.
_LATTICE_CHARACTERS = 2**16
# Byte length of a UTF-8 character, indexed by its lead byte.
_UTF8_LENGTH_BY_LEAD_BYTE = 1 + np.searchsorted(
    [0xC0, 0xE0, 0xF0], np.arange(256), "right"
)


class PieceType(Enum):
    TEXT = "text"
    BYTE = "byte"
    CONTROL = "control"
    UNKNOWN = "unknown"


class Piece(NamedTuple):
    """A vocabulary entry. Byte pieces have the form `<0x0A>`."""

    text: str
    score: float = 0.0
    kind: PieceType = PieceType.TEXT

    def surface(self) -> bytes:
        """Return the bytes that this piece decodes to."""
        if self.kind is PieceType.BYTE:
            return bytes([int(self.text[1:-1], 16)])
        if self.kind is PieceType.TEXT:
            return self.text.replace(SPACE_MARKER, " ").encode()
        return _UNKNOWN_SURFACE.encode() if self.kind is PieceType.UNKNOWN else b""


def read_pieces(path: str | None = None) -> list[Piece]:
    """Load the vocabulary from a SentencePiece model file, by default `DEFAULT_MODEL_FILE` in `TOKENIZER_DIR`.

    BPE models store ranks instead of log probabilities, so their pieces are assigned Zipfian log probabilities
    based on their order in the vocabulary.
    """
    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )

    def get_piece_type(piece_id: int) -> PieceType:
        if model.is_control(piece_id) or model.is_unused(piece_id):
            return PieceType.CONTROL
        return (
            PieceType.BYTE
            if model.is_byte(piece_id)
            else PieceType.UNKNOWN if model.is_unknown(piece_id) else PieceType.TEXT
        )

    piece_ids = list(range(len(model)))
    piece_types = [get_piece_type(piece_id) for piece_id in piece_ids]
    scores = np.array(model.get_score(piece_ids))
    if (scores == scores.round()).all():
        is_text = np.array([piece_type is PieceType.TEXT for piece_type in piece_types])
        weights = 1 / np.arange(1, is_text.sum() + 1)
        scores[is_text] = np.log(weights / weights.sum())
    return list(map(Piece, model.id_to_piece(piece_ids), scores.tolist(), piece_types))


class UnigramTokenizer:
    """Encodes text columns to piece ids and decodes them, without a shuffle. A piece's id is its index in `pieces`."""

    def __init__(self, pieces: Sequence[Piece]):
        text_ids = {
            piece.surface(): piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.kind is PieceType.TEXT
        }
        byte_ids = {
            piece.surface(): piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.kind is PieceType.BYTE
        }
        if len(byte_ids) != 256:
            raise ValueError(
                "The vocabulary needs a fallback piece for each of the 256 bytes"
            )
        min_score = min(
            (pieces[piece_id].score for piece_id in text_ids.values()), default=0.0
        )
        self._trie = DoubleArrayTrie(text_ids)
        self._scores = np.array(
            [*(piece.score for piece in pieces), min_score - _UNKNOWN_PENALTY]
        )
        self._byte_ids = np.array(
            [piece_id for _, piece_id in sorted(byte_ids.items())], np.int32
        )
        self._surfaces = pa.array(
            [*(piece.surface() for piece in pieces), _UNKNOWN_SURFACE.encode()]
        )
        self._pieces_span_words = any(
            b" " in surface.lstrip(b" ") for surface in text_ids
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text, prefixed with one space, as piece ids. Empty text gives no ids, and null stays null.

        Ties between segmentations are broken by the longest last piece. Control pieces are never emitted, and a
        literal `SPACE_MARKER` is encoded as byte pieces so that it does not decode to a space.
        """
        return when(
            isnotnull(text), map_text_batches(text, self.encode_texts, "array<int>")
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode `ids` to text and remove the prefix space. Null stays null.

        Control pieces are dropped, null and unknown ids decode to ` ⁇ `, and invalid UTF-8 decodes to U+FFFD.
        """

        @arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                self.decode_lists(batch[chunk])
                for batch in batches
                for chunk in slices_by_size(_list_lengths(batch), RUN_BYTES)
            )

        return decode_batches(ids)

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of texts. Unless pieces span words, each distinct word is segmented only once."""
        data, offsets = to_flat_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
        offsets = offsets + sizes_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._pieces_span_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words, word_indices = factorize_values(from_flat_bytes(data, boundaries))
        ids_by_word = self._segment(words).take(word_indices)
        return to_list_array(
            ids_by_word.values,
            ids_by_word.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow array of piece id lists. See `decode`."""
        unknown_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, piece_offsets = to_flat_bytes(
            self._surfaces.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        offsets = piece_offsets[sizes_to_offsets(_list_lengths(id_lists))]
        texts = [
            str(data[start:end], "utf-8", "replace").removeprefix(" ")
            for start, end in pairwise(offsets)
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _segment(self, words: pa.Array) -> pa.Array:
        """Return the piece ids of each word's highest-scoring segmentation."""
        data, offsets = to_flat_bytes(words)
        viterbi = _Viterbi(len(data))
        for char_starts in iter_chunks(
            np.flatnonzero(data & 0xC0 != 0x80), _LATTICE_CHARACTERS
        ):
            viterbi.extend(self._lattice(data, offsets, char_starts), self._scores)
        starts, ends, piece_ids = viterbi.best_path()
        ids_by_position = np.full(len(data), -1, np.int32)
        ids_by_position[starts] = piece_ids
        fallback_positions = ranges(
            starts[piece_ids == _BYTE_FALLBACK],
            (ends - starts)[piece_ids == _BYTE_FALLBACK],
        )
        ids_by_position[fallback_positions] = self._byte_ids[data[fallback_positions]]
        return to_list_array(
            ids_by_position[ids_by_position >= 0],
            sizes_to_offsets(ids_by_position >= 0)[offsets],
        )

    def _lattice(
        self, data: np.ndarray, word_offsets: np.ndarray, char_starts: np.ndarray
    ) -> np.ndarray:
        """Build (start, end, id) edges for pieces at `char_starts`, with byte fallback for unknown characters."""
        edges = self._trie.matches(
            data,
            char_starts,
            word_offsets[np.searchsorted(word_offsets, char_starts, "right")],
        )
        starts, ends, _ = edges
        unknown = char_starts[
            ~np.isin(
                char_starts,
                starts[ends - starts == _UTF8_LENGTH_BY_LEAD_BYTE[data[starts]]],
            )
        ]
        fallback_edges = [
            unknown,
            unknown + _UTF8_LENGTH_BY_LEAD_BYTE[data[unknown]],
            np.full(len(unknown), _BYTE_FALLBACK),
        ]
        return np.concatenate([edges, fallback_edges], axis=1)


class _Viterbi:
    """Viterbi search for the highest-scoring path of pieces from position 0 to `size`.

    Every path visits the *cut points*, the positions that no piece crosses. The segments between them are
    independent, so the search is vectorised across segments and advances one position per step.
    """

    def __init__(self, size: int):
        self.is_cut = np.ones(size + 1, bool)
        # Per position: the best score since the previous cut point, and a backpointer (the last piece's start and id).
        self.best = np.full(size + 1, -np.inf)
        self.last_start, self.last_piece = np.zeros((2, size + 1), np.int32)

    def extend(self, edges: np.ndarray, scores: np.ndarray) -> None:
        """Run the forward pass over all (start, end, id) edges that begin in the next range of positions."""
        depths = self._depths(edges[0], edges[1])
        edges = edges[
            :,
            np.argsort(depths.astype(np.min_scalar_type(depths.max())), kind="stable"),
        ]
        for low, high in pairwise(sizes_to_offsets(np.bincount(depths))):
            starts, ends, piece_ids = edges[:, low:high]
            path_scores = scores[piece_ids] + np.where(
                self.is_cut[starts], 0, self.best[starts]
            )
            is_better = path_scores > self.best[ends]
            ends = ends[is_better]
            self.best[ends] = path_scores[is_better]
            self.last_start[ends], self.last_piece[ends] = (
                starts[is_better],
                piece_ids[is_better],
            )

    def best_path(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backtrack and return the start, end and id of each piece on the best path."""
        on_path = self.is_cut.copy()
        frontier = np.flatnonzero(self.is_cut)[1:]
        while len(frontier):
            frontier = self.last_start[frontier]
            frontier = frontier[~on_path[frontier]]
            on_path[frontier] = True
        ends = np.flatnonzero(on_path)[1:]
        return self.last_start[ends], ends, self.last_piece[ends]

    def _depths(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Clear the cut points that these pieces cross, and return each start's distance from the previous cut point."""
        min_start = starts.min()
        span = ends.max() - starts.min() + 1
        is_cut = self.is_cut[min_start : min_start + span]
        is_cut &= (
            np.cumsum(
                np.bincount(starts + 1 - min_start, minlength=span)
                - np.bincount(ends - min_start)
            )
            == 0
        )
        positions = np.arange(span)
        return (positions - np.maximum.accumulate(positions * is_cut))[
            starts - min_start
        ]


def tokenize(
    docs: DataFrame, tokenizer: UnigramTokenizer, text_col: str = "text"
) -> DataFrame:
    """Add the columns `token_ids`, `n_tokens` and `round_trip` (whether decoding the ids reproduces the text).

    Existing columns with those names are replaced. Null text has null ids and zero tokens, and passes the round-trip
    check. Only invalid UTF-8 fails the check, because it is encoded as U+FFFD.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode_texts(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(tokenizer.decode_lists(ids), texts)], ["ids", "comes_back"]
        )

    # Encode and decode in one UDF call to avoid sending the ids back to Python and using a second worker per task.
    result = map_text_batches(
        text_col, encode_and_verify, "struct<ids: array<int>, comes_back: boolean>"
    )
    return docs.withColumn("token_ids", result).withColumns(
        {
            "token_ids": when(isnotnull(text_col), col("token_ids.ids")),
            "n_tokens": array_size("token_ids.ids").cast("bigint"),
            "round_trip": col("token_ids.comes_back")
            & coalesce(is_valid_utf8(text_col), lit(True)),
        }
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
