"""Lists of different lengths in flat numpy arrays, and a bounded cache of encoded strings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Where each list begins, and the end of the last."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def gather(flat: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``index``, one after another, with their offsets."""
    lengths = (offsets[1:] - offsets[:-1])[index]
    out = offsets_of(lengths)
    return flat[np.arange(out[-1]) + np.repeat(offsets[index] - out[:-1], lengths)], out


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value the number of its distinct value, and where each of these comes first."""
    codes, _ = pd.factorize(values)
    return codes, np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1)) if len(codes) else codes


def sorted_set(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; for many hashes sorting is far faster than numpy's own hash table."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


class EncodedStrings:
    """What strings (known by their hash) encode to; forgets everything beyond ``most`` strings."""

    def __init__(self, most: int = 1_500_000):
        self.most = most
        self._clear()

    def _clear(self) -> None:
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.flat, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and offsets for strings given by distinct hashes.

        ``encode`` gets the positions of those not met before and returns ids and offsets.
        """
        at = np.searchsorted(self.keys, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == hashes[inside]
        new = np.flatnonzero(~known)
        if len(new):
            if len(self.keys) + len(new) > self.most and len(self.keys):
                self._clear()
                return self.encode(hashes, encode)
            flat, offsets = encode(new)
            row = np.arange(len(new)) + len(self.offsets) - 1
            self.flat = np.concatenate([self.flat, flat.astype(np.int32)])
            self.offsets = np.concatenate([self.offsets, offsets[1:] + self.offsets[-1]])
            keys, rows = np.concatenate([self.keys, hashes[new]]), np.concatenate([self.rows, row])
            order = np.argsort(keys, kind="stable")
            self.keys, self.rows = keys[order], rows[order]
            at = np.searchsorted(self.keys, hashes)
        return gather(self.flat, self.offsets, self.rows[at])
