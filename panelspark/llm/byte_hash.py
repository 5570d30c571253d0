"""64-bit hashes of many substrings of a byte string at once.

A polynomial hash over prefixes gives the hash of any slice from two array
elements, because the base is odd and so has an inverse modulo 2**64.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: One fixed random number per byte value.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    0, 1 << 64, 256, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {BASE: powers(BASE, 1 << 16), INVERSE: powers(INVERSE, 1 << 16)}


def power_table(base: int, n: int) -> np.ndarray:
    if len(_POWERS[base]) < n:
        _POWERS[base] = powers(base, max(n, 2 * len(_POWERS[base])))
    return _POWERS[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for each pair; equal slices hash equally."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * power_table(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * power_table(INVERSE, len(data) + 1)[starts]
               + (ends - starts).astype(np.uint64))
