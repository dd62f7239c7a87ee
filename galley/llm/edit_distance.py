"""Locality-sensitive hashing and exact edit distance for sequences of word IDs."""

from dataclasses import dataclass

import numpy as np

from galley.llm.arrays import hash_integers

# ID used to pad sequences. All word IDs are greater than this.
PADDING = 0

_MAX_REPETITIONS = 4096
_REPETITIONS_PER_DRAW = 16
_CALIBRATION_PAIRS = 500
# Number of random walks per batch, chosen so that their state fits in the CPU cache.
_WALK_BATCH_SIZE = 2**15
# Each cell of the alignment table is packed as `edits * _EDIT_COST + alignment_start`.
_EDIT_COST = 2**16


@dataclass(frozen=True)
class WalkHash:
    """Locality-sensitive hashing (LSH) for edit distance, with independent random repetitions.

    The CGK embedding (Chakraborty et al. 2016) performs a random walk over a sequence. Each step emits the current
    word, then stays or advances based on a random bit determined by the step and the word. Two walks misaligned by
    an edit use different random bits until they resynchronize, so a small edit distance maps to a small Hamming
    distance. Each hash key samples a few of the output positions.

    Both arrays have one row per step and one column per repetition. Steps that are not sampled have zero weight.
    """

    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def drawn(
        cls, width: int, num_samples: int, repetitions: int, rng: np.random.Generator
    ) -> "WalkHash":
        """Create a random hash for sequences of `width` words, which a walk traverses in about `2 * width` steps."""
        coins, weights = (
            rng.integers(0, 2**32, (2, 2 * width, repetitions), np.uint32) | 1
        )
        is_sampled = rng.random(coins.shape).argsort(axis=0) < num_samples
        return cls(coins, weights * is_sampled)

    @classmethod
    def for_recall(
        cls, width: int, edits: int, num_samples: int, recall: float, seed: int
    ) -> "WalkHash":
        """Add repetitions until a fraction `recall` of calibration pairs, `edits` random edits apart, share a key."""
        rng = np.random.default_rng([seed, width])
        originals = rng.integers(PADDING + 1, 2**31, (_CALIBRATION_PAIRS, width))
        edited = _apply_random_edits(originals, edits, rng)
        hashers = []
        unmatched = np.arange(_CALIBRATION_PAIRS)
        while not hashers or len(unmatched) > (1 - recall) * _CALIBRATION_PAIRS:
            if len(hashers) * _REPETITIONS_PER_DRAW >= _MAX_REPETITIONS:
                raise ValueError(
                    f"A recall of {recall} is out of reach for {edits} edits in {width} words"
                )
            hashers.append(cls.drawn(width, num_samples, _REPETITIONS_PER_DRAW, rng))
            unmatched = unmatched[
                (
                    hashers[-1].keys(originals[unmatched])
                    != hashers[-1].keys(edited[unmatched])
                ).all(axis=1)
            ]
        return cls(
            np.hstack([hasher.coins for hasher in hashers]),
            np.hstack([hasher.weights for hasher in hashers]),
        )

    @property
    def repetitions(self) -> int:
        return self.coins.shape[1]

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return a hash key per sequence (row) and repetition (column). Keys never collide across repetitions."""
        batches = np.array_split(
            sequences, len(sequences) * self.repetitions // _WALK_BATCH_SIZE + 1
        )
        return (
            np.concatenate([self._sample_walks(batch) for batch in batches])
            | np.arange(self.repetitions) << 32
        )

    def _sample_walks(self, sequences: np.ndarray) -> np.ndarray:
        num_steps = len(self.coins)
        padded = np.pad(
            sequences,
            ((0, 0), (0, num_steps - sequences.shape[1])),
            constant_values=PADDING,
        )
        word_hashes = hash_integers(padded).astype(np.uint32).ravel()
        positions = np.repeat(
            np.arange(0, len(word_hashes), num_steps)[:, None], self.repetitions, axis=1
        )
        keys = np.zeros(positions.shape, np.uint32)
        for coins, weights in zip(self.coins, self.weights):
            emitted = word_hashes[positions]
            keys += emitted * weights
            positions += emitted * coins >> 31
        return keys


def best_alignments(
    patterns: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align each padded pattern to the closest span of its region, and return the edit distances, starts and ends.

    An edit inserts, deletes or substitutes one word. Ties are resolved in favour of the earliest span.
    """
    positions = np.arange(regions.shape[1] + 1, dtype=np.int32)
    insertion_costs = positions * _EDIT_COST
    row = np.tile(positions, (len(regions), 1))
    for word_ids in patterns.T[:, :, None]:
        next_row = row + _EDIT_COST
        np.minimum(
            next_row[:, 1:],
            np.where(regions == word_ids, row[:, :-1], next_row[:, :-1]),
            out=next_row[:, 1:],
        )
        row = np.where(
            word_ids == PADDING,
            row,
            np.minimum.accumulate(next_row - insertion_costs, axis=1) + insertion_costs,
        )
    return *np.divmod(row.min(axis=1), _EDIT_COST), row.argmin(axis=1)


def _apply_random_edits(
    sequences: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random edits to each sequence, truncating it or appending random words to preserve its width."""
    count, width = sequences.shape
    columns = np.arange(width)
    for _ in range(edits):
        position = rng.integers(0, width, (count, 1))
        shift = rng.integers(-1, 2, (count, 1))
        # A shift of 1 is a deletion, -1 an insertion and 0 a substitution. Each uses the new word at index `width`.
        source_indices = np.where(
            (columns == position) & (shift < 1),
            width,
            columns + shift * (columns >= position),
        )
        extended = np.hstack([sequences, rng.integers(PADDING + 1, 2**31, (count, 1))])
        sequences = np.take_along_axis(extended, source_indices, axis=1)
    return sequences
