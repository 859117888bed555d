"""Smith-Waterman local alignment of two sequences of words."""

from typing import NamedTuple

import numpy as np

# Score for a matching word, and penalties for a substitution and for an insertion or deletion.
MATCH, MISMATCH, GAP = 2, 1, 1

# Each cell packs its alignment's start index into this many low bits, with the score above them.
_START_BITS = 32


class Alignment(NamedTuple):
    """The best score and the word range ``[start, end)`` of the passage that achieves it."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, breaking ties by earliest end, then shortest span.

    The scoring matrix is filled one row at a time. Horizontal gaps use a running maximum, so
    neither memory use nor the number of iterations depends on the product of the sequence lengths.
    """
    match, mismatch, gap = (score << _START_BITS for score in (MATCH, MISMATCH, GAP))
    row = best = zero_score_row = np.arange(len(passage) + 1)
    gap_offsets = zero_score_row * gap
    for word in query:
        cells = np.maximum(row - gap, zero_score_row)
        np.maximum(
            cells[1:],
            row[:-1] + np.where(passage == word, match, -mismatch),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells + gap_offsets) - gap_offsets
        best = np.maximum(best, row)
    end = int(np.argmax(best >> _START_BITS))
    return Alignment(*divmod(int(best[end]), 1 << _START_BITS), end)
