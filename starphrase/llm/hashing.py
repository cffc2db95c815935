"""Vectorized word hashing and rolling hashes for batches of texts."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa

from starphrase.llm.batches import SLICE_BYTES, bounded_slices, compute_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# All letters and digits are in the first four Unicode planes.
ASSIGNED_CODES = 0x40000


class Words:
    """A batch of texts tokenized into words: case-insensitive runs of letters, digits and combining marks.

    Attributes:
        codes: the concatenated code points of all texts, with a newline before and after each.
        text_starts: the start offset of each text in ``codes``, followed by the end offset.
        starts, stops: the start and exclusive end offsets of each word in ``codes``.
        firsts: the index of each text's first word, followed by the total word count.
        hashes: each word's 64-bit hash.
    """

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        self.text_starts = 1 + compute_offsets([len(text) + 1 for text in texts])
        casefolded = _build_case_fold_table().take(self.codes)
        boundaries = 1 + np.flatnonzero(np.diff(casefolded != 0))
        self.starts = boundaries[::2].copy()
        self.stops = boundaries[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.hashes = np.empty(len(self.starts), np.uint64)
        for chunk in bounded_slices(
            np.diff(self.starts, append=len(casefolded)), SLICE_BYTES
        ):
            offsets = self.starts[chunk] - self.starts[chunk][0]
            chars = casefolded[self.starts[chunk][0] : self.stops[chunk][-1]]
            powers, inverses = _build_power_tables(
                max(len(chars), SLICE_BYTES).bit_length()
            )
            self.hashes[chunk] = mix64(
                np.add.reduceat(chars * powers[: len(chars)], offsets)
                * inverses[offsets]
            )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def to_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [data.decode(errors="replace") for data in to_utf8(texts)]


def to_utf8(texts: pa.Array) -> list[bytes]:
    """Return the raw bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ values >> 30) * MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def generate_odd_constants(count: int, seed: int) -> np.ndarray:
    """Generate deterministic pseudo-random odd multipliers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO + seed) | 1


def compute_rolling_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of ``width`` unsigned values, preserving the input dtype."""
    steps = list(_doubling_steps(width))
    *multipliers, final_multiplier = generate_odd_constants(
        len(steps) + 1, seed
    ).astype(values.dtype)
    for step, multiplier in zip(steps, multipliers):
        values = values[:-step] * multiplier + values[step:]
    return (values ^ values >> 15) * final_multiplier


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` 32-bit hashes. Ties go to the leftmost."""
    keys = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width):
        keys = np.minimum(keys[:-step], keys[step:])
    return (keys & 0xFFFFFFFF).view(np.int64)


def _doubling_steps(width: int) -> Iterator[int]:
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


@lru_cache(maxsize=1)
def _build_power_tables(n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (GOLDEN_RATIO, pow(GOLDEN_RATIO, -1, 2**64))
    return tuple(np.cumprod(np.full(2**n_bits, base, np.uint64)) for base in bases)


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that maps word characters to their case-folded code point and all others to zero."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for char in map(chr, range(ASSIGNED_CODES)):
        if unicodedata.category(char)[0] in "LMN":
            table[ord(char)] = ord(min(char.casefold(), char.lower(), key=len)[0])
    return table
