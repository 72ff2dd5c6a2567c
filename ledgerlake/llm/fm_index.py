"""A compressed FM-index over the words of one shard, with vectorized search for batches of patterns.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and Grossi, Gupta
and Vitter, "High-Order Entropy-Compressed Text Indexes" (2003).
"""

from itertools import count

import numpy as np

from ledgerlake.llm.arrays import (
    coverage_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
)

# Search passages in chunks of this many windows so that a long passage does not stall the batch.
STRETCH = 32


class BitVector:
    """A packed bit vector with a rank directory for counting set bits before any position in constant time."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self._before.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & low_mask
        )


class WaveletTree:
    """An entropy-compressed sequence that supports rank queries for any symbol and position.

    Symbols must be numbered from 0 in descending order of frequency. The tree is shaped by their Shannon
    code, so frequent symbols have short paths. Each level is a single bit vector that omits the leading
    symbols whose codes have already ended.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        code_lengths = np.maximum(np.frexp((len(symbols) - 1) // counts)[1], 1).astype(
            np.int64
        )
        depth = code_lengths[-1]
        cumulative_counts = lengths_to_offsets(counts)
        self._codes = lengths_to_offsets(1 << (depth - code_lengths))[:-1]
        self._first_unfinished = np.searchsorted(
            code_lengths, np.arange(depth), "right"
        )
        self._levels = []
        sequence = self._codes[symbols]
        for shift, first_symbol in zip(
            range(depth - 1, -1, -1), self._first_unfinished
        ):
            level_start = cumulative_counts[first_symbol]
            first_child = self._codes[first_symbol] >> shift
            children = (sequence[level_start:] >> shift) - first_child
            bits = children & 1
            left, right = (
                np.bincount(children, minlength=(children.max() | 1) + 1)
                .reshape(-1, 2)
                .T
            )
            offsets = (
                level_start
                + np.column_stack([np.cumsum(right) - right, np.cumsum(left)]).ravel()
            )
            self._levels.append(
                (BitVector(bits.astype(bool)), shift, level_start, first_child, offsets)
            )
            ones = np.cumsum(bits) - bits
            sequence[
                np.where(bits, ones, np.arange(len(bits)) - ones) + offsets[children]
            ] = sequence[level_start:].copy()

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return each symbol's rank at its column of positions, plus the count of smaller symbols (LF mapping)."""
        order = np.argsort(symbols)
        symbols = symbols[order]
        positions = positions.take(order, axis=1)
        codes = self._codes[symbols]
        starts = np.searchsorted(symbols, self._first_unfinished)
        for start, (bits, shift, level_start, first_child, offsets) in zip(
            starts[starts < len(symbols)], self._levels
        ):
            level_positions = positions[:, start:] - level_start
            ones = bits.ones_before(level_positions)
            children = (codes[start:] >> shift) - first_child
            positions[:, start:] = (
                np.where(children & 1, ones, level_positions - ones) + offsets[children]
            )
        result = np.empty_like(positions)
        result[:, order] = positions
        return result


class FMIndex:
    """A passage index that finds patterns of up to ``longest`` words in passages older than the query.

    ``words`` holds the concatenated passages as dense, zero-based word ids. ``ordinals`` orders the passages,
    with smaller values being older.
    """

    def __init__(
        self, words: np.ndarray, lengths: np.ndarray, ordinals: np.ndarray, longest: int
    ):
        separator = words.max() + 1
        text = np.insert(words, np.cumsum(lengths), separator)
        self._symbol_of = np.argsort(np.argsort(-np.bincount(text), kind="stable"))
        text = self._symbol_of[text]
        rotations = _sort_rotations(text, longest)
        self._preceding = WaveletTree(text[rotations - 1])
        # Range-minimum tree: level k holds the smallest ordinal in each aligned range of 2^k rows.
        self._oldest = [
            np.repeat(ordinals.astype(np.min_scalar_type(ordinals.max())), lengths + 1)[
                rotations
            ]
        ]
        while len(level := self._oldest[-1]) > 1:
            self._oldest.append(np.minimum(level[:-1:2], level[1::2]))

    def matching_statistics(
        self,
        words: np.ndarray,
        ends: np.ndarray,
        limits: np.ndarray,
        ordinals: np.ndarray,
    ) -> np.ndarray:
        """Search backward from each end and return the longest match length in an older passage, up to its limit."""
        lengths = np.zeros_like(ends)
        active = np.arange(len(ends))
        intervals = np.repeat([[0], [len(self._oldest[0])]], len(ends), axis=1)
        while len(active):
            symbols = self._symbol_of[words[ends[active] - lengths[active]]]
            intervals = self._preceding.sorted_positions(symbols, intervals)
            found = self._has_older(*intervals, ordinals[active])
            lengths[active] += found
            can_extend = found & (lengths[active] < limits[active])
            active = active[can_extend]
            intervals = intervals[:, can_extend]
        return lengths

    def matched_windows(
        self, words: np.ndarray, lengths: np.ndarray, ordinals: np.ndarray, width: int
    ) -> np.ndarray:
        """Return a mask of the query positions that start a ``width``-word window found in an older passage.

        One matching statistic resolves many windows: a long match confirms every window inside it, and a
        short one rules out every window containing the sequence that failed to match. Unresolved ranges are
        probed alternately at their end, which is fast for duplicates, and at their midpoint, which bisects them.
        """
        chunk_counts = (lengths - width) // STRETCH + 1
        offsets = lengths_to_offsets(lengths)
        passage_ids = segment_ids(chunk_counts)
        low = offsets[passage_ids] + STRETCH * concat_ranges(0, chunk_counts)
        high = np.minimum(low + STRETCH - 1, offsets[passage_ids + 1] - width)
        ordinals = ordinals[passage_ids]
        matches = []
        for iteration in count():
            probe = (low + high) // 2 if iteration % 2 else high
            match_start = (
                probe
                + width
                - self.matching_statistics(
                    words, probe + width - 1, probe + width - low, ordinals
                )
            )
            matches.append(np.array([match_start, probe + 1])[:, match_start <= probe])
            low = np.concatenate([low, np.maximum(match_start, probe + 1)])
            high = np.concatenate([np.minimum(match_start, probe) - 1, high])
            unresolved = low <= high
            if not unresolved.any():
                return coverage_mask(len(words), *np.concatenate(matches, axis=1))
            low = low[unresolved]
            high = high[unresolved]
            ordinals = np.tile(ordinals, 2)[unresolved]

    def _has_older(
        self, low: np.ndarray, high: np.ndarray, ordinals: np.ndarray
    ) -> np.ndarray:
        found = np.zeros(len(low), bool)
        active = np.arange(len(low))
        for min_ordinals in self._oldest:
            unresolved = (low < high) & ~found[active]
            if not unresolved.any():
                break
            active = active[unresolved]
            low = low[unresolved]
            high = high[unresolved]
            found[active] = (
                np.minimum(min_ordinals[low], min_ordinals[high - 1]) < ordinals[active]
            )
            low, high = (low + 1) >> 1, high >> 1
        return found


def _sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return rotation offsets sorted by their first ``depth`` symbols, using generalized prefix doubling."""
    ranks, prefix_length = text.copy(), 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        keys = np.zeros_like(ranks)
        for i in range(63 // rank_bits):
            keys = keys << rank_bits | np.roll(ranks, -i * prefix_length)
        order = np.argsort(keys)
        prefix_length *= 63 // rank_bits
        if prefix_length >= depth:
            return order
        ranks[order] = segment_ids(runs(keys[order])[1])
