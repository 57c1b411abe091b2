"""Hashed bitmap signatures and pairwise comparison of the shingle sets within a tile.

Each shingle toggles one bit of its set's bitmap (Sandes et al., 2020). Shingles common to two sets
cancel out under XOR, so every differing bit implies a shingle that is in only one of them. The
Hamming distance therefore gives an upper bound on the overlap, far more cheaply than intersecting.
"""

from collections.abc import Iterator, Sequence

import numpy as np

_BITS_PER_SHINGLE = 4
_WORD_BITS = 64


def bitmap(shingles: np.ndarray) -> bytes:
    """Return a set's signature. Its width is a power of two, so it can be XOR-folded to that of any smaller set."""
    width = max(1 << (_BITS_PER_SHINGLE * len(shingles) - 1).bit_length(), _WORD_BITS)
    bucket_counts = np.bincount(shingles.view(np.int64) & (width - 1), minlength=width)
    return np.packbits(bucket_counts & 1).tobytes()


def intersection_sizes(
    probe: np.ndarray, candidates: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the exact intersection size of the sorted ``probe`` with each candidate. All arrays must be non-empty."""
    values = np.concatenate(candidates)
    is_match = probe.take(probe.searchsorted(values), mode="clip") == values
    return np.add.reduceat(
        is_match, np.cumsum([0, *map(len, candidates[:-1])]), dtype=np.int64
    )


class ComparisonTile:
    """A batch of similarly sized sets. Each of the first ``num_probes`` is compared with all the sets after it.

    Sets with equal ``labels`` are already in the same connected component and are not compared.
    """

    def __init__(
        self,
        num_probes: int,
        labels: Sequence[int],
        sizes: Sequence[int],
        bitmaps: Sequence[bytes],
        percent: int,
    ):
        self._askers = num_probes
        self._labels = np.array(labels)
        self._sizes = np.array(sizes)
        self._percent = percent
        num_words = 8 * min(map(len, bitmaps)) // _WORD_BITS
        folded = [
            np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, num_words))
            for bits in bitmaps
        ]
        self._bitmaps = np.array(folded)

    def overlap_bounds(self, probe: int, others: np.ndarray) -> np.ndarray:
        distances = np.bitwise_count(self._bitmaps[others] ^ self._bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        probe_size = self._sizes[probe]
        other_sizes = self._sizes[others]
        return np.minimum(
            (probe_size + other_sizes - distances) // 2,
            np.minimum(probe_size, other_sizes),
        )

    def contenders(self) -> np.ndarray:
        """Return the indices of the sets in at least one pair that passes the bitmap filter."""
        is_candidate = np.zeros(len(self._sizes), bool)
        for probe, candidates in self._candidates():
            is_candidate[probe] = is_candidate[candidates] = True
        return np.flatnonzero(is_candidate)

    def links(self, sets: Sequence[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """Yield both indices and the overlap of each verified match that connects two separate components."""
        labels = self._labels
        for probe, candidates in self._candidates():
            overlaps = intersection_sizes(
                sets[probe], [sets[other] for other in candidates]
            )
            matches = np.flatnonzero(self._suffices(overlaps, probe, candidates))
            merged_labels, first_indices = np.unique(
                labels[candidates[matches]], return_index=True
            )
            yield from (
                (probe, candidates[i], overlaps[i]) for i in matches[first_indices]
            )
            labels[np.isin(labels, merged_labels)] = labels[probe]

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        for probe in range(self._askers):
            others = probe + np.flatnonzero(self._labels[probe:] != self._labels[probe])
            if len(others) and len(
                candidates := others[
                    self._suffices(self.overlap_bounds(probe, others), probe, others)
                ]
            ):
                yield probe, candidates

    def _suffices(
        self, overlaps: np.ndarray, probe: int, others: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= self._percent * (
            self._sizes[probe] + self._sizes[others] - overlaps
        )
