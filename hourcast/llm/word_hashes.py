"""Vectorized hashing of words and word n-grams, with a Bloom filter for membership tests."""

import unicodedata
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

from hourcast.llm.batches import lengths_to_offsets

# Scripts written without spaces, where each character counts as a word: Thai and Lao, kana, and the
# CJK ideograph blocks.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0F00),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x32400),
)

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def of(self, text_idx: int) -> slice:
        """Return the slice that selects the words of one text."""
        return slice(self.offsets[text_idx], self.offsets[text_idx + 1])

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word. It may cross a text boundary."""
        padded = np.pad(self.hashes.view(np.uint64), (0, size - 1))
        ngram_hashes = np.zeros(len(self.hashes), np.uint64)
        for offset in range(size):
            ngram_hashes = (
                ngram_hashes * _BASE + padded[offset : offset + len(ngram_hashes)]
            )
        return _mix_bits(ngram_hashes)


class WordHasher:
    """Find runs of letters, marks and digits, and hash them case-insensitively."""

    def __init__(self):
        self._folded = np.zeros(0x110000, np.uint32)
        for code_point in range(_UNSPACED_SCRIPT_RANGES[-1][1]):
            if unicodedata.category(chr(code_point))[0] in "LMN":
                self._folded[code_point] = ord(chr(code_point).casefold()[0])
        self._alone = np.zeros(0x110000, bool)
        for start, stop in _UNSPACED_SCRIPT_RANGES:
            self._alone[start:stop] = True

    def split(self, texts: list[str]) -> WordBatch:
        """Split texts into hashed words, with start and end code point offsets within each text."""
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        casefolded = self._folded.take(code_points)
        is_word_char = casefolded != 0
        is_joinable = is_word_char
        if code_points.max() >= _UNSPACED_SCRIPT_RANGES[0][0]:
            is_joinable = is_word_char & ~self._alone.take(code_points)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        # Polynomial hash over the whole batch; divide out the power at each word's start position.
        sums = np.add.reduceat(casefolded * _powers(_BASE, len(code_points)), starts)
        hashes = _mix_bits(sums * _powers(_INVERSE_BASE, len(code_points))[starts])
        text_starts = lengths_to_offsets(np.fromiter(map(len, texts), np.int64) + 1) + 1
        offsets = np.searchsorted(starts, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
        return WordBatch(hashes, offsets, starts - base_offsets, ends - base_offsets)


class BloomFilter:
    """A probabilistic set of hashes in at most 32 MB, with false positives but no false negatives."""

    _PROBE_SHIFTS = (0, 32, 8, 24, 16, 36)
    _BITS_PER_HASH = 256
    _MOST_BITS = 1 << 28

    def __init__(self, bits: np.ndarray):
        self._bits = bits

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        """Build a filter from a column on the executors, collecting only its bits to the driver."""
        size = min(
            1 << (cls._BITS_PER_HASH * max(df.count(), 1)).bit_length(), cls._MOST_BITS
        )
        probes = (
            shiftright(column, shift).bitwiseAND(size - 1)
            for shift in cls._PROBE_SHIFTS
        )
        cells = (
            df.select(explode(array(*probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("cell"))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
            .toArrow()
        )
        bits = np.zeros(size // 64, np.int64)
        bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        return cls(bits)

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        candidates = np.arange(len(hashes))
        for shift in self._PROBE_SHIFTS:
            bit = hashes >> shift & 64 * len(self._bits) - 1
            hits = np.flatnonzero(self._bits[bit >> 6] >> (bit & 63) & 1 == 1)
            candidates = candidates[hits]
            hashes = hashes[hits]
        return candidates


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> 31) * _BASE
    return (values ^ values >> 31).view(np.int64)
