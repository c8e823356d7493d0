"""Content-chosen anchors: positions that any two equal windows of text have in common."""

from __future__ import annotations

import numpy as np

from llm.textarrays import _BYTE as BYTE_VALUES
from llm.textarrays import powers, INVERSE, mix, prefix_hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every `width` consecutive values."""
    n = len(values)
    rows = np.full(-(-n // width) * width, values.max(initial=0), dtype=values.dtype)
    rows[:n] = values
    rows = rows.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n - width + 1], before[width - 1:n])


def text_sums(data: np.ndarray) -> np.ndarray:
    return prefix_hashes(BYTE_VALUES[data])


def window_anchors(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray, window: int,
                   gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, anchor position, first start, last start) of runs of windows with one anchor.

    The anchor of a window is the `gram`-byte string in it with the smallest hash, the leftmost if
    there are several, so equal windows have equal anchors at equal distances. A run holds the starts
    of consecutive windows of one text that share an anchor. Texts shorter than a window have none.
    """
    empty = np.zeros(0, dtype=np.int64)
    long = np.flatnonzero(np.diff(offsets) >= window)
    if not len(long):
        return empty.view(np.uint64), empty, empty, empty
    hashes = mix((sums[gram:] - sums[:-gram]) * powers(INVERSE, len(sums))[:len(sums) - gram])
    bits = np.uint64(len(hashes).bit_length())
    ranked = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    least = sliding_minimum(ranked, window - gram + 1)
    valid = np.zeros(len(data) + 1, dtype=np.int8)
    valid[offsets[long]] = 1
    valid[offsets[long + 1] - window + 1] = -1
    starts = np.flatnonzero(np.cumsum(valid[:len(least)]))
    place = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    fresh = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (np.diff(starts) > 1))))
    last = np.concatenate((fresh[1:] - 1, [len(starts) - 1]))
    place = place[fresh]
    return hashes[place], place, starts[fresh], starts[last]
