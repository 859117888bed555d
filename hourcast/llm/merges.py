"""Vectorized byte-pair encoding (BPE) merges over many words in one flat symbol array."""

import numpy as np

from hourcast.llm.batches import lengths_to_offsets

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """A vocabulary's merge rules, stored as sorted pair keys for binary search."""

    def __init__(self, merges: np.ndarray):
        """Index ``merges``, which has one row of (left, right, merged) symbols per rank."""
        keys = _pair_keys(merges[:, 0], merges[:, 1])
        sort_order = np.argsort(keys, kind="stable")
        # The leading sentinel handles lookups of pairs that sort below every key.
        self._keys = np.concatenate([[-1], keys[sort_order]])
        self._ranks = np.concatenate([[_NO_MERGE], sort_order]).astype(np.int32)
        self._merged = merges[:, 2]
        # Training ranks a merge after those that produce its inputs. If that doesn't hold, a merge
        # can enable a lower-ranked one, so a word's repeated pairs must be merged one at a time.
        producer_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(producer_rank, self._merged, np.arange(len(merges)))
        self._one_at_a_time = (
            producer_rank[merges[:, :2]].T >= np.arange(len(merges))
        ).any()

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to the words starting at ``offsets``; return their tokens and new offsets.

        Each pass merges the occurrences of each word's lowest-ranked pair. Only pairs adjacent to a
        merge are looked up again, and fully merged words are removed from the working array.
        """
        tokens = np.full(len(symbols), -1, np.int32)
        symbols, positions = symbols.astype(np.int32), np.arange(len(symbols))
        is_last = np.zeros(len(symbols), bool)
        is_last[offsets[offsets > 0] - 1] = True
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        is_stale = ~is_last
        while len(symbols):
            idx = np.flatnonzero(is_stale & ~is_last)
            ranks[idx] = self._rank_of(symbols[idx], symbols[idx + 1])
            bounds = np.concatenate([[0], np.flatnonzero(is_last) + 1])
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks != _NO_MERGE
            tokens[positions[~is_active]] = symbols[~is_active]

            idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            if self._one_at_a_time:
                idx = idx[
                    np.diff(np.searchsorted(bounds, idx, side="right"), prepend=0) > 0
                ]
            symbols[idx], is_last[idx] = self._merged[ranks[idx]], is_last[idx + 1]
            ranks[idx], is_active[idx + 1] = _NO_MERGE, False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[idx] = is_stale[idx - 1] = True
            keep_idx = np.flatnonzero(is_active)
            symbols = symbols[keep_idx]
            positions = positions[keep_idx]
            is_last = is_last[keep_idx]
            ranks = ranks[keep_idx]
            is_stale = is_stale[keep_idx]
        return tokens[tokens >= 0], lengths_to_offsets(tokens >= 0)[offsets]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        idx = np.searchsorted(self._keys, keys, side="right") - 1
        return np.where(self._keys[idx] == keys, self._ranks[idx], _NO_MERGE)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. ``aaaa``), from the left."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) % 2 == 0]
