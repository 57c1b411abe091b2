"""Shingling, min-max hash signatures, and exact Jaccard comparison of a bounded batch of sets.

Min-max hashing (Ji et al., 2013) keeps both the minimum and the maximum of each permuted set. Each
matches between two sets with a probability equal to their Jaccard similarity, so a signature of a
given length needs half as many permutations as MinHash. The minimum and maximum are negatively
correlated, which also lowers the variance.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from stockflow.llm.shingles import combine, hash_shingles

# Bands use as many rows as possible while a pair at the threshold still collides with this probability.
_BAND_COLLISION_PROBABILITY = 0.25
_MAX_BAND_ROWS = 16

_CHUNK_SHINGLES = 1024


@dataclass(frozen=True)
class LshConfig:
    """LSH settings. Texts match if the Jaccard similarity of their word shingles is at least ``percent`` percent.

    Bands are sized so that the false negative rate for a pair exactly at the threshold is below
    ``miss_rate``. The rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent < 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"out of range: {self}")

    @cached_property
    def band_rows(self) -> int:
        return min(
            max(int(math.log(_BAND_COLLISION_PROBABILITY, self.percent / 100)), 1),
            _MAX_BAND_ROWS,
        )

    @cached_property
    def band_count(self) -> int:
        """The number of bands. Always even, since the same permutations yield a band of minima and one of maxima."""
        return 2 * math.ceil(
            math.log(self.miss_rate, 1 - (self.percent / 100) ** self.band_rows) / 2
        )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The odd multipliers and the offsets that define affine permutations of the 32-bit integers."""
        count = self.band_rows * self.band_count // 2
        hashes = np.array(
            [[xxhash.xxh64_intdigest(b"%d" % n, self.seed)] for n in range(count)],
            np.uint64,
        )
        return hashes.astype(np.uint32) | np.uint32(1), (
            hashes >> np.uint64(32)
        ).astype(np.uint32)

    def shingles(self, text: bytes | None) -> np.ndarray:
        return hash_shingles(text, self.shingle_words)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minima of a non-empty set under each permutation, followed by the maxima."""
        multipliers, offsets = self._permutations
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        minima = maxima = (multipliers * values[0] + offsets).ravel()
        for start in range(0, len(values), _CHUNK_SHINGLES):
            permuted = multipliers * values[start : start + _CHUNK_SHINGLES]
            permuted += offsets
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature band, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        bands = (
            self.signature(shingles)
            .astype(np.uint64)
            .reshape(self.band_count, self.band_rows)
        )
        return combine(
            [np.arange(1, self.band_count + 1, dtype=np.uint64), *bands.T]
        ).view(np.int64)

    def components(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Label each set with the lowest index in its connected component, using exact Jaccard similarity.

        Each set is encoded as its symmetric difference from the majority shingles, which preserves
        pairwise distances. Near-duplicates differ in few shingles, so they are cheap to compare.
        """
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        majority = values[2 * counts > len(sets)]
        deltas = [
            np.setxor1d(shingles, majority, assume_unique=True) for shingles in sets
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        delta_sizes = np.array([len(delta) for delta in deltas])
        all_deltas = np.concatenate(deltas)
        order = np.argsort(all_deltas)
        all_deltas = all_deltas[order]
        set_ids = np.repeat(np.arange(len(sets)), delta_sizes)[order]

        labels = np.arange(len(sets))
        for index, delta in enumerate(deltas[:-1]):
            overlapping_ids = set_ids[
                _ranges(
                    all_deltas.searchsorted(delta),
                    all_deltas.searchsorted(delta, "right"),
                )
            ]
            distances = (
                len(delta)
                + delta_sizes
                - 2 * np.bincount(overlapping_ids, minlength=len(sets))
            )
            overlaps = (sizes[index] + sizes - distances) // 2
            matched_labels = labels[
                (overlaps > 0)
                & (100 * overlaps >= self.percent * (overlaps + distances))
            ]
            if (matched_labels != labels[index]).any():
                labels[np.isin(labels, matched_labels)] = matched_labels.min()
                if not labels.any():
                    break
        return labels


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)`` into one array."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(ends - lengths.cumsum(), lengths)
