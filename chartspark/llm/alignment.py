"""Bit-parallel banded longest common subsequence (LCS) and edit distance for integer arrays."""

from bisect import bisect_left

import numpy as np

_STRIP = 1024
_NARROW_BAND = 256


def common_subsequence_length(a: np.ndarray, b: np.ndarray, at_least: int = 0) -> int:
    """Return the LCS length if it reaches ``at_least``, otherwise some value below ``at_least``.

    A subsequence that long can skip only a limited number of elements, so only a diagonal band is
    computed. Each row of the dynamic programming (DP) matrix is a bit vector with a zero wherever
    the score increases (Hyyrö, 2004). ``b`` is processed in chunks, and bits that fall outside the
    band are shifted out.
    """
    max_skips_a = len(a) - at_least
    max_skips_b = len(b) - at_least
    if min(max_skips_a, max_skips_b) < 0:
        return 0
    row = prefix_score = low = high = 0
    for start in range(0, len(b), _STRIP):
        chunk = b[start : start + _STRIP]
        shift = max(0, start - max_skips_b) - low
        prefix_score += shift - (row & ((1 << shift) - 1)).bit_count()
        low, overlap = low + shift, high - low - shift
        high = min(len(a), start + len(chunk) + max_skips_a)
        band_mask = (1 << (high - low)) - 1
        row = (row >> shift) | (band_mask >> overlap << overlap)
        match_masks = _position_bitmasks(a[low:high], chunk)
        for value in chunk.tolist():
            if matches := row & match_masks.get(value, 0):
                row = ((row + matches) | (row - matches)) & band_mask
    return prefix_score + high - low - row.bit_count()


def edit_distance(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Return the Levenshtein distance if it is at most ``band``, otherwise an upper bound on it.

    Each DP column is stored as two bit vectors, ``vp`` and ``vn``, marking its positive and
    negative vertical deltas (Myers, 1999). ``d0`` marks zero diagonal deltas and ``hp`` positive
    horizontal deltas. ``b`` is processed in chunks, and the band advances between chunks.
    """
    if abs(len(a) - len(b)) > band:
        return max(len(a), len(b))
    vp = vn = top_score = low = high = 0
    for start in range(0, len(b), _STRIP):
        chunk = b[start : start + _STRIP]
        shift = max(0, start - band) - low
        shift_mask = (1 << shift) - 1
        top_score += (
            (vp & shift_mask).bit_count() - (vn & shift_mask).bit_count() + len(chunk)
        )
        low, overlap = low + shift, high - low - shift
        high = min(len(a), start + len(chunk) + band)
        band_mask = (1 << (high - low)) - 1
        vp = (vp >> shift) | (band_mask >> overlap << overlap)
        vn = vn >> shift
        match_masks = _position_bitmasks(a[low:high], chunk)
        for value in chunk.tolist():
            x = match_masks.get(value, 0) | vn
            d0 = (((x & vp) + vp) ^ vp | x) & band_mask
            hp = (vn | (d0 | vp) ^ band_mask) << 1 | 1
            vp = ((d0 & vp) << 1 | (d0 | hp) ^ band_mask) & band_mask
            vn = d0 & hp
    return top_score + vp.bit_count() - vn.bit_count() + len(a) - high


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between two arrays is at most ``max_edits``."""
    if max(len(a), len(b)) - np.isin(a, b).sum() > max_edits:
        return False
    # Near duplicates align close to the diagonal, so a narrow band nearly always suffices.
    if max_edits > _NARROW_BAND and edit_distance(a, b, _NARROW_BAND) <= max_edits:
        return True
    return edit_distance(a, b, max_edits) <= max_edits


def find_best_window_match(
    pattern: np.ndarray, text: np.ndarray, width: int
) -> tuple[int, int, int]:
    """Return (length, start, end) of the best LCS of ``pattern`` in any ``width``-long window."""

    def lcs_length(start: int, end: int) -> int:
        return common_subsequence_length(pattern, text[start:end])

    hits = np.flatnonzero(np.isin(text, pattern))
    upper_bounds = np.minimum(
        hits.searchsorted(hits + width) - np.arange(len(hits)), len(pattern)
    )
    best_len, start = 0, 0
    for upper_bound, hit in sorted(
        zip(upper_bounds.tolist(), hits.tolist()), reverse=True
    ):
        if (upper_bound, hit) < (best_len, start):
            break
        best_len, start = max((best_len, start), (lcs_length(hit, hit + width), hit))
    ends = range(start, start + width + 1)
    return (
        best_len,
        start,
        ends[bisect_left(ends, best_len, key=lambda end: lcs_length(start, end))],
    )


def _position_bitmasks(window: np.ndarray, targets: np.ndarray) -> dict[int, int]:
    """Map each target value found in ``window`` to a bitmask of its positions."""
    is_wide = len(window) > 2 * _STRIP
    positions = (
        np.flatnonzero(np.isin(window, targets)) if is_wide else np.arange(len(window))
    )
    masks: dict[int, int] = {}
    for position, value in zip(positions.tolist(), window[positions].tolist()):
        masks[value] = masks.get(value, 0) | 1 << position
    return masks
