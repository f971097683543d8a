"""Two-stage suffix sorting (Itoh and Tanaka, 1999) for a block of bytes within a single task."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def suffix_array(text: np.ndarray, mask: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions selected by ``mask``, sorted by the first ``depth`` bytes of their suffixes.

    Only S-type suffixes (those smaller than their successors) are sorted by comparison. The order of the remaining
    L-type suffixes is induced from their successors in a single scan over the first-byte buckets.
    """
    is_s_type = _is_smaller_than_successor(text)
    is_required = _with_successors(mask, is_s_type)
    # Reverse the positions so the stable sort puts a suffix before any that extend it with zero bytes.
    s_positions = np.flatnonzero(is_required & is_s_type)[::-1]
    prefixes = sliding_window_view(np.pad(text, (0, depth)), depth)[s_positions]
    s_positions = s_positions[
        np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    ]

    # Within a bucket, induced L-type suffixes fill [head, tail) and sorted S-type suffixes fill [tail, end).
    bucket_sizes = np.bincount(text[is_required], minlength=256)
    ends = np.cumsum(bucket_sizes)
    heads = ends - bucket_sizes
    tails = ends - np.bincount(text[s_positions], minlength=256)
    order = np.empty(ends[-1], np.int64)

    def insert_into_buckets(positions: np.ndarray, cursors: np.ndarray) -> None:
        positions = positions[np.argsort(text[positions], kind="stable")]
        first_bytes = text[positions]
        counts = np.bincount(first_bytes, minlength=256)
        cursors += counts
        order[
            (cursors - np.cumsum(counts))[first_bytes] + np.arange(len(positions))
        ] = positions

    insert_into_buckets(s_positions, tails.copy())
    has_l_predecessor = np.concatenate([[False], is_required & ~is_s_type])
    l_cursors = heads.copy()
    if has_l_predecessor[len(text)]:
        insert_into_buckets(np.array([len(text) - 1]), l_cursors)
    for byte in np.flatnonzero(bucket_sizes):
        scan_start = heads[byte]
        while scan_start < ends[byte]:
            scan_end = ends[byte] if l_cursors[byte] == tails[byte] else l_cursors[byte]
            successors = order[scan_start:scan_end]
            insert_into_buckets(
                successors[has_l_predecessor[successors]] - 1, l_cursors
            )
            scan_start = scan_end
    return order[mask[order]]


def common_prefix_lengths(
    text: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes in ``order``, capped at ``depth`` bytes."""
    padded = np.pad(text, (0, depth))
    left, right = order[:-1], order[1:]
    lengths = np.full(len(left), depth)
    tied_pairs, offset = np.arange(len(left)), 0
    while offset < depth and len(tied_pairs):
        width = min(16 + 2 * offset, depth - offset)
        windows = sliding_window_view(padded[offset:], width)
        mismatches = windows[left[tied_pairs]] != windows[right[tied_pairs]]
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(tied_pairs)), first_mismatch]
        lengths[tied_pairs[has_mismatch]] = offset + first_mismatch[has_mismatch]
        tied_pairs = tied_pairs[~has_mismatch]
        offset = offset + width
    return np.minimum(lengths, len(text) - np.maximum(left, right))


def _is_smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes.

    A run of equal bytes is classified by the next differing byte. The end of the text sorts before any byte.
    """
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type_run = np.append((text[:-1] < text[1:])[run_ends], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _with_successors(mask: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend ``mask`` with the successors needed for induced sorting, up to and including the next S-type suffix."""
    is_required = np.append(mask, True)
    frontier = np.flatnonzero(mask & ~is_s_type & ~is_required[1:]) + 1
    while len(frontier):
        is_required[frontier] = True
        frontier = frontier[~is_s_type[frontier]] + 1
        frontier = frontier[~is_required[frontier]]
    return is_required[:-1]
