"""Words, hashes and slices of text inside a task."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

# A word is a run of anything but ASCII white space, which is also where bytes.split() cuts.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1 << 11


def iter_slices(rows: Rows, measured: pa.Array) -> Iterator[Rows]:
    """Cut rows into runs in which a column of texts or lists has about `SLICE_BYTES` bytes or elements.

    A run has at most `SLICE_ROWS` rows, and exceeds the size only by the length of its last row.
    """
    length = (
        pc.list_value_length if pa.types.is_list(measured.type) else pc.binary_length
    )
    weights = np.maximum(
        length(measured).fill_null(0).to_numpy(), SLICE_BYTES // SLICE_ROWS
    ).astype(np.int64)
    run = (np.cumsum(weights) - weights) // SLICE_BYTES
    for start, end in pairwise([*np.flatnonzero(np.diff(run, prepend=-1)), len(rows)]):
        yield rows.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 of each text. A null text is empty."""
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit numbers in which every bit depends on all others (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of `width` consecutive word hashes: their sum, weighted by random odd numbers."""
    if len(hashes) < width:
        return hashes[:0]
    if width not in _WINDOW_WEIGHTS:
        _WINDOW_WEIGHTS[width] = (
            splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
        )
    return np.correlate(hashes, _WINDOW_WEIGHTS[width])


_WINDOW_WEIGHTS: dict[int, np.ndarray] = {}


class BoundedCache(dict):
    """The results of a function for short keys. When it holds `capacity` of them it starts afresh."""

    def __init__(
        self, function: Callable, capacity: int = 1 << 19, longest_key: int = 40
    ):
        super().__init__()
        self.function = function
        self.capacity = capacity
        self.longest_key = longest_key

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= self.longest_key:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value
