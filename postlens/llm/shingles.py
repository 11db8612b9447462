"""Hashed word shingles of whole texts, computed in numpy over many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_SEPARATORS = b"\t\n\v\f\r "
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit value per byte, the same for a letter A-Z and its lower case; and which bytes separate words."""
    values = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
    values[65:91] = values[97:123]
    separates = np.zeros(256, bool)
    separates[list(_SEPARATORS)] = True
    return values, separates


_VALUES, _SEPARATES = _byte_values()


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]), dtype=np.uint64)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys, one to one."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """Per text, a 64-bit hash of each word in order. Words lie between ASCII white space; A-Z is lower-cased."""
    data = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-8", "replace"), np.uint8)
    size = 1 << max(12, len(data).bit_length())
    sums = np.cumsum(_VALUES[data] * _powers(_FACTOR, size)[: len(data)], dtype=np.uint64)
    gaps = _SEPARATES[data]
    starts = np.nonzero(gaps[:-1] & ~gaps[1:])[0]
    ends = np.nonzero(~gaps[:-1] & gaps[1:])[0]
    hashes = mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])
    lengths = [len(t.encode("utf-8", "replace")) + 1 for t in texts]
    return np.split(hashes, np.searchsorted(starts, np.cumsum(lengths[:-1]))) if texts else []


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; the whole sequence if it is shorter, nothing if empty."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    keys = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        keys = mixed(keys * np.uint64(31) + words[k: len(words) - size + 1 + k])
    return np.unique(keys)
