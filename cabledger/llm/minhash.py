"""Word shingling and one-permutation MinHash with optimal densification (Shrivastava, 2017)."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

from cabledger.llm.hashing import ngram_hashes, splitmix64


def words_of(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return text.lower().split()


def shingles(words: list[bytes], length: int) -> set[tuple[bytes, ...]]:
    """Return the distinct n-grams of ``length`` words. Shorter input yields one shingle; empty input yields none."""
    return set(zip(*(words[offset:] for offset in range(min(length, len(words))))))


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of the `shingles` in ascending order."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    sorted_hashes = np.sort(
        splitmix64(ngram_hashes(word_hashes, min(length, len(words))))
    )
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


def parity_sketch(hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Bin the ``hashes`` and pack the parity of each bin's count into ``n_words`` 64-bit words.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    counts = np.bincount(
        (hashes % np.uint64(64 * n_words)).astype(np.int64), minlength=64 * n_words
    )
    return np.packbits(counts % 2).view(np.int64)


class MinHasher:
    """Compute MinHash signatures of ``bands * band_rows`` values and an LSH bucket key for each band."""

    def __init__(self, bands: int, band_rows: int):
        n_bins = bands * band_rows
        self._bands = bands
        self._floors = np.array(
            [(bin_index << 64) // n_bins for bin_index in range(n_bins)], np.uint64
        )
        self._salts = splitmix64(np.arange(n_bins, dtype=np.uint64))
        # Bin i probes the others in ascending order of the random values in row i. The order is the same for all texts.
        self._probe_times = (
            splitmix64(np.arange(n_bins * n_bins, dtype=np.uint64))
            .reshape(n_bins, n_bins)
            .astype(np.uint32)
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum of the sorted ``hashes`` per bin. An empty bin copies the first non-empty bin it probes."""
        min_indices = np.searchsorted(hashes, self._floors)
        is_empty = min_indices == np.append(min_indices[1:], len(hashes))
        if is_empty.any():
            filled = np.flatnonzero(~is_empty)
            min_indices[is_empty] = min_indices[
                filled[self._probe_times[is_empty].take(filled, axis=1).argmin(axis=1)]
            ]
        return hashes[min_indices]

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return one bucket key per band, or none for an empty set. Keys are salted so they differ across bands."""
        if not len(hashes):
            return np.empty(0, np.int64)
        return (
            splitmix64(self.signature(hashes) ^ self._salts)
            .reshape(self._bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )
