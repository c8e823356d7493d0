"""One-permutation min-hash sketches of shingle sets, with optimal densification."""

from __future__ import annotations

import numpy as np

from llm.textarrays import mix

_U = np.uint64


def one_permutation_sketches(hashes: np.ndarray, ends: np.ndarray, bins: int) -> np.ndarray:
    """Sketch (row of `bins` values) of each set of a concatenation of sorted, distinct hashes.

    One hash of an element names its bin (the high bits) and its value there; a bin keeps its
    smallest value. An empty bin probes bins in an order that depends on the bin and the attempt
    alone, and copies the first filled one, so two sets agree in any bin with a probability equal to
    their Jaccard similarity, however small they are. `bins` is a power of two; no set is empty.
    """
    shift = _U(64 - bins.bit_length() + 1)
    n = len(ends)
    owner = np.repeat(np.arange(n), np.diff(ends, prepend=0))
    cell = owner * bins + (hashes >> shift).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    sketch = np.zeros(n * bins, dtype=np.uint64)
    filled = np.zeros(n * bins, dtype=bool)
    sketch[cell[first]] = hashes[first]
    filled[cell[first]] = True
    source = filled.copy()
    empty = np.flatnonzero(~filled)
    attempt = 1
    while len(empty):
        seed = (empty % bins).astype(np.uint64) * _U(0x9E3779B97F4A7C15) + _U(attempt)
        probe = (empty // bins) * bins + (mix(seed) >> shift).astype(np.int64)
        hit = source[probe]
        sketch[empty[hit]] = sketch[probe[hit]]
        empty = empty[~hit]
        attempt += 1
    return sketch.reshape(n, bins)


def band_hashes(sketches: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of consecutive bins; equal hashes of a band name a bucket."""
    rows = sketches.shape[1] // bands
    parts = sketches[:, :rows * bands].reshape(len(sketches), bands, rows)
    total = np.zeros(parts.shape[:2], dtype=np.uint64)
    for k in range(rows):
        total = mix(total + parts[:, :, k]) + _U(k)
    return mix(total + np.arange(bands, dtype=np.uint64))
