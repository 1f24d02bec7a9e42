"""Content-defined anchors: hashes shared by identical byte windows, regardless of offset.

A window's anchor is the smallest hash among its short substrings (its minimiser). Adjacent
windows usually share an anchor, so a text splits into a small number of single-anchor spans.
"""

import numpy as np

from tillcast.llm.arrays import run_boundaries

ANCHOR_BYTES = 32
_POSITION_BITS = 20
MAX_WINDOW_BYTES = 1 << _POSITION_BITS - 1
_WINDOWS_PER_BATCH = 1 << 15
# Odd constants with well-mixed bits, for multiplicative hashing.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)


def find_anchor_spans(text: bytes, length: int) -> np.ndarray:
    """Group consecutive windows of ``length`` bytes into spans that share an anchor.

    Returns four rows: each span's start offset, window count, anchor hash and number of distinct
    anchor positions. Identical windows select the same anchor hash at different positions.
    """
    spans = [np.zeros((4, 0), np.int64)]
    for offset in range(0, len(text) - length + 1, _WINDOWS_PER_BATCH):
        block = text[offset : offset + _WINDOWS_PER_BATCH + length - 1]
        hashes = _substring_hashes(block, min(ANCHOR_BYTES, length))
        min_positions = _sliding_argmin(hashes, max(length - ANCHOR_BYTES, 0) + 1)
        position_bounds = run_boundaries(min_positions)
        anchors = hashes[min_positions[position_bounds[:-1]]].view(np.int64)
        anchor_bounds = run_boundaries(anchors)
        bounds = position_bounds[anchor_bounds]
        spans.append(
            [
                offset + bounds[:-1],
                np.diff(bounds),
                anchors[anchor_bounds[:-1]],
                np.diff(anchor_bounds),
            ]
        )
    return np.hstack(spans)


def _substring_hashes(block: bytes, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes, doubling from words of up to eight bytes."""
    covered = min(width, 8)
    words = np.ndarray(len(block) - covered + 1, "<u8", block + bytes(8), strides=(1,))
    hashes = (words & (1 << 8 * covered) - 1) * _HASH_MULTIPLIERS[0]
    while step := min(covered, width - covered):
        prefix = hashes[:-step]
        hashes = ((prefix ^ prefix >> 29) + hashes[step:]) * _HASH_MULTIPLIERS[1]
        covered += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the first on ties."""
    keys = hashes.view(np.int64) & -1 << _POSITION_BITS | np.arange(len(hashes))
    covered = 1
    while step := min(covered, width - covered):
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys & (1 << _POSITION_BITS) - 1
