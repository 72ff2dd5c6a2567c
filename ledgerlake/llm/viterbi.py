"""Streaming Viterbi segmentation. Short texts are batched, one character per step; long texts run individually.

For a unigram model, the best path has the highest sum of scores. BPE scores are merge priorities, which
are not additive. However, a sequence of pieces is the BPE encoding if and only if every adjacent pair,
encoded in isolation, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The same search therefore finds the BPE encoding when restricted to those transitions.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ledgerlake.llm.arrays import lengths_to_offsets

MAX_PIECE_LENGTH = 62

_UNKNOWN_PENALTY = 10.0
_MEMO_BITS = 20
_MEMO_ENTRIES = 2**17
_ALWAYS_TRACED = 2 * MAX_PIECE_LENGTH
# A vectorized step costs as much as dozens of scalar steps, so it only pays off while many texts are active.
_MAX_LOCKSTEP_LENGTH = 64


class Segmenter:
    """Splits texts into ``pieces``. An out-of-vocabulary character gets the id ``len(pieces) + code point``.

    Matching uses an Aho-Corasick-style automaton. Its state (window) is the longest suffix of the input that
    is a prefix of some piece, so it never exceeds the longest piece. Per-state lookup tables are precomputed.
    """

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], merges: bool):
        self._pieces = pieces
        self._priorities = dict(zip(pieces, scores))
        self._scores = np.array([*scores, min(scores) - _UNKNOWN_PENALTY])
        self._lengths = np.array([*map(len, pieces), 1])
        piece_ids = {piece: i for i, piece in enumerate(pieces)}
        prefixes = {piece[:length] for piece in pieces for length in range(len(piece))}
        self._windows = sorted(prefixes.union(pieces))
        self._window_numbers = {window: i for i, window in enumerate(self._windows)}

        def match_longest_suffix(text: str) -> int:
            return next(
                (piece_ids[suffix] for suffix in _endings(text) if suffix in piece_ids),
                -1,
            )

        self._longest = np.array(
            [match_longest_suffix(window) for window in self._windows]
        )
        self._shorter = np.array([match_longest_suffix(piece[1:]) for piece in pieces])
        # Bit n is set if a partial match starts at the boundary n characters back.
        self._open = np.array(
            [
                sum(1 << len(s) for s in _endings(window) if s in prefixes)
                for window in self._windows
            ]
        )
        self._next_window = _PairMemo(self._slide)
        self._may_follow = _PairMemo(self._stay_apart) if merges else None
        self._candidates = lru_cache(_MEMO_ENTRIES)(self._pieces_ending)

    def split(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Segment concatenated texts, yielding piece ids and their end offsets as they are finalized.

        Every future path continues from a boundary where a partial match starts. Once the backpointers of those
        boundaries converge, later input can't change the preceding pieces, so they are committed and released.
        """
        starts = lengths_to_offsets(lengths)[:-1]
        is_long = lengths > _MAX_LOCKSTEP_LENGTH
        yield from self._split_in_step(code_points, starts[~is_long], lengths[~is_long])
        for start, length in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            yield from self._split_alone(code_points, start, start + length)

    def _split_in_step(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Segment a batch of short texts in lockstep, committing after every character."""
        longest_first = np.argsort(-lengths)
        starts = starts[longest_first]
        lengths = lengths[longest_first]
        trellis = _Trellis(len(lengths), self._lengths)
        states = np.zeros(len(lengths), np.int64)
        for end in range(1, lengths.max(initial=0) + 1):
            trellis.advance(
                end, n_active := np.count_nonzero(lengths[: len(states)] >= end)
            )
            current_chars = code_points[starts[:n_active] + end - 1].astype(np.int64)
            states = self._next_window(states[:n_active], current_chars)
            self._choose_last_pieces(
                trellis, end, self._longest[states], len(self._pieces) + current_chars
            )
            survivor_masks = np.where(lengths[:n_active] > end, self._open[states], 1)
            pieces, text_ids, ends = trellis.commit(end, survivor_masks)
            yield pieces, starts[text_ids] + ends

    def _split_alone(
        self, code_points: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Segment one long text. Tracebacks back off exponentially until paths converge, keeping runtime linear."""
        state = 0
        boundaries = [_Boundary(-1, 0, 0.0)]
        n_traced = 0
        for end, code_point in enumerate(
            memoryview(code_points[start:stop]), start + 1
        ):
            state = self._next_window.one(state, code_point)
            boundaries.append(
                self._best_ending(boundaries, self._candidates(state, code_point))
            )
            if end < stop and _ALWAYS_TRACED < len(boundaries) < 2 * n_traced:
                continue
            finalized = _common_path(
                boundaries, self._open.item(state) if end < stop else 1
            )
            ends = [end + 1 - len(boundaries) + pos for pos in finalized]
            yield np.array(
                [boundaries[pos].piece for pos in finalized], np.int64
            ), np.array(ends, np.int64)
            del boundaries[: max(finalized, default=0)]
            n_traced = len(boundaries)

    def _best_ending(
        self, boundaries: list["_Boundary"], candidates: list[tuple[int, int, float]]
    ) -> "_Boundary":
        best = _Boundary(-1, 0, -math.inf)
        for piece, length, score in candidates:
            prev = boundaries[-length]
            if self._may_follow:
                if length == 1 or self._may_follow.one(prev.piece, piece):
                    return _Boundary(piece, length, 0.0)
            elif prev.score + score > best.score:
                best = _Boundary(piece, length, prev.score + score)
        return best

    def _pieces_ending(
        self, state: int, code_point: int
    ) -> list[tuple[int, int, float]]:
        """Return (id, length, score) for each piece ending at this state, from longest to single-character."""
        matches, piece = [], int(self._longest[state])
        while piece >= 0:
            matches.append(
                (piece, len(self._pieces[piece]), float(self._scores[piece]))
            )
            piece = int(self._shorter[piece])
        unknown = (len(self._pieces) + code_point, 1, float(self._scores[-1]))
        return matches if matches and matches[-1][1] == 1 else [*matches, unknown]

    def _choose_last_pieces(
        self, trellis: "_Trellis", end: int, pieces: np.ndarray, unknown_ids: np.ndarray
    ) -> None:
        """Evaluate the pieces ending at ``end``, longest first, and store the best as the backpointer."""
        text_ids = np.arange(len(pieces))
        best_pieces = trellis.pieces[trellis.row(end)]
        best_scores = trellis.scores[trellis.row(end)]
        best_scores[: len(text_ids)] = -np.inf
        while len(text_ids):
            pieces = np.where(pieces < 0, unknown_ids[text_ids], pieces)
            lengths = self._lengths.take(pieces, mode="clip")
            prev_cells = trellis.cells(end - lengths, text_ids)
            pending = lengths > 1
            if self._may_follow:
                best_pieces[text_ids] = pieces
                pending[pending] = (
                    self._may_follow(
                        trellis.pieces.take(prev_cells[pending]), pieces[pending]
                    )
                    == 0
                )
            else:
                scores = trellis.scores.take(prev_cells) + self._scores.take(
                    pieces, mode="clip"
                )
                improved = scores > best_scores[text_ids]
                best_pieces[text_ids[improved]], best_scores[text_ids[improved]] = (
                    pieces[improved],
                    scores[improved],
                )
            text_ids = text_ids[pending]
            pieces = self._shorter[pieces[pending]]

    def _slide(self, state: int, code_point: int) -> int:
        suffixes = _endings(self._windows[state] + chr(code_point))
        return self._window_numbers[
            next(filter(self._window_numbers.__contains__, suffixes))
        ]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE (highest priority first, leftmost on ties) re-encodes two pieces as the same pair."""
        vocab_size = len(self._pieces)
        pair = [
            self._pieces[piece] if piece < vocab_size else chr(piece - vocab_size)
            for piece in (left, right)
            if piece >= 0
        ]
        symbols = list("".join(pair))
        while True:
            priorities = [
                self._priorities.get(a + b, -math.inf) for a, b in pairwise(symbols)
            ]
            if (max_priority := max(priorities, default=-math.inf)) == -math.inf:
                return symbols == pair
            pos = priorities.index(max_priority)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


class _Boundary(NamedTuple):
    """A Viterbi node: the last piece on the best path to a boundary, that piece's length, and the path score."""

    piece: int
    length: int
    score: float


def _common_path(boundaries: Sequence[_Boundary], survivor_mask: int) -> list[int]:
    """Return the uncommitted boundaries shared by all survivor paths, latest first."""
    pos, path = len(boundaries) - 1, []
    while pos > 0:
        if survivor_mask == 1:
            path.append(pos)
        survivor_mask = (survivor_mask - 1) | 1 << boundaries[pos].length
        shift = (survivor_mask & -survivor_mask).bit_length() - 1
        pos = pos - shift
        survivor_mask = survivor_mask >> shift
    return path


class _Trellis:
    """A ring buffer of the best path's last piece and score at each uncommitted boundary of each text."""

    def __init__(self, n_texts: int, piece_lengths: np.ndarray):
        self.pieces = np.full((8, n_texts), -1)
        self.scores = np.zeros((8, n_texts))
        self._committed = np.zeros(n_texts, np.int64)
        self._piece_lengths = piece_lengths

    def row(self, boundaries: np.ndarray | int) -> np.ndarray | int:
        return boundaries & (len(self.pieces) - 1)

    def cells(self, boundaries: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        return self.row(boundaries) * self.pieces.shape[1] + text_ids

    def advance(self, end: int, n_active: int) -> None:
        """Reserve space for the next boundary of each active text, doubling the buffer when it is full."""
        self._committed = self._committed[:n_active]
        if end - self._committed.min() >= len(self.pieces):
            self.pieces, self.scores = (
                np.tile(buffer[:, :n_active], (2, 1))
                for buffer in (self.pieces, self.scores)
            )

    def commit(self, end: int, survivor_masks: np.ndarray) -> np.ndarray:
        """Commit pieces up to where the survivor paths converge, and return their ids, text ids and end offsets."""
        text_ids = np.flatnonzero(survivor_masks >> (end - self._committed) == 0)
        pos = self._meeting_points(end, text_ids, survivor_masks[text_ids])
        prev_committed = self._committed[text_ids]
        self._committed[text_ids] = pos
        finalized = [np.empty((3, 0), np.int64)]
        while len(remaining := np.flatnonzero(pos > prev_committed)):
            text_ids = text_ids[remaining]
            pos = pos[remaining]
            prev_committed = prev_committed[remaining]
            pieces = self.pieces.take(self.cells(pos, text_ids))
            finalized.append(np.array([pieces, text_ids, pos]))
            pos = pos - self._piece_lengths.take(pieces, mode="clip")
        return np.hstack(finalized)

    def _meeting_points(
        self, end: int, text_ids: np.ndarray, survivor_masks: np.ndarray
    ) -> np.ndarray:
        """Backtrack each text's leading path until all converge. Mask bit n marks a path n characters back."""
        pos = np.full(len(text_ids), end)
        unconverged = np.arange(len(text_ids))
        while len(remaining := np.flatnonzero(survivor_masks != 1)):
            unconverged = unconverged[remaining]
            survivor_masks = survivor_masks[remaining]
            last_pieces = self.pieces.take(
                self.cells(pos[unconverged], text_ids[unconverged])
            )
            survivor_masks = (survivor_masks - 1) | 1 << self._piece_lengths.take(
                last_pieces, mode="clip"
            )
            shifts = np.bitwise_count((survivor_masks & -survivor_masks) - 1)
            survivor_masks >>= shifts
            pos[unconverged] -= shifts
        return pos


class _PairMemo:
    """Memoizes a function of two integers, with a fixed-size direct-mapped cache for vectorized calls."""

    def __init__(self, function: Callable[[int, int], int]):
        self._function = lru_cache(_MEMO_ENTRIES)(
            lambda key: function(*divmod(key, 2**32))
        )
        self._keys = np.full(2**_MEMO_BITS, -1)
        self._values = np.zeros(2**_MEMO_BITS, np.int32)

    def one(self, first: int, second: int) -> int:
        return self._function(first << 32 | second)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first << 32 | second
        slots = (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - _MEMO_BITS).view(
            np.int64
        )
        values = self._values.take(slots).astype(np.int64)
        misses = np.flatnonzero(self._keys.take(slots) != keys)
        if len(misses):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values[misses] = np.array(list(map(self._function, unique_keys.tolist())))[
                inverse
            ]
            self._keys[slots[misses]], self._values[slots[misses]] = (
                keys[misses],
                values[misses],
            )
        return values


def _endings(text: str) -> Iterator[str]:
    """Yield every suffix of ``text``, longest first, including the empty string."""
    return (text[start:] for start in range(len(text) + 1))
