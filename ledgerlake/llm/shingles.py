"""Shingle sets and prefix-filter signatures for finding candidate pairs of similar sets.

The signatures follow Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local Similarity Search for Unstructured
Text" (2016), with the number of token groups tied to the size of the set.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from ledgerlake.llm.arrays import (
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
)
from ledgerlake.llm.words import Words, ngram_hashes


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingles as sorted 64-bit tokens, and the size of each set.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    words = Words(texts, fold_case=True)
    starts = lengths_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    tokens = ngram_hashes(padded, width)[concat_ranges(starts[:-1], counts)]
    row_indices = segment_ids(counts)
    for text_tokens in np.split(tokens, np.cumsum(counts)):
        text_tokens.sort()
    distinct, _ = runs(tokens, row_indices)
    return tokens[distinct], np.bincount(row_indices[distinct], minlength=len(counts))


@dataclass(frozen=True)
class PrefixScheme:
    """A prefix filter in which any two sets with a Jaccard similarity of at least ``threshold`` share a signature.

    Tokens are assigned to classes by document frequency. Tokens below the first of ``class_bounds`` are
    single-token signatures, those below the second are combined in pairs, the next class in triples, and so on.
    Each class is hashed into groups, and only tokens in the same group are combined, which keeps the number of
    signatures proportional to the size of the set.
    """

    threshold: Fraction
    class_bounds: tuple[int, ...]

    def may_link(self, sizes: np.ndarray, n_unique: np.ndarray) -> np.ndarray:
        """Check whether each set shares enough tokens with other documents to possibly reach the threshold."""
        return (sizes > 0) & (
            (sizes - n_unique) * self.threshold.denominator
            >= sizes * self.threshold.numerator
        )

    def is_similar(self, overlap, size, other_size):
        """Check whether two sets sharing ``overlap`` tokens reach the threshold. Accepts arrays or Spark columns."""
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def signatures(self, tokens: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return the signatures of one sorted set. A pair matches at the power-of-two scale of its larger set."""
        rarest_first = np.argsort(frequencies, kind="stable")
        tokens, frequencies = tokens[rarest_first], frequencies[rarest_first]
        powers = range(
            len(tokens).bit_length() - 1,
            math.floor(len(tokens) / self.threshold).bit_length(),
        )
        return np.unique(
            np.concatenate(
                [self._at_scale(tokens, frequencies, 2**power) for power in powers]
            )
        )

    def _at_scale(
        self, tokens: np.ndarray, frequencies: np.ndarray, scale: int
    ) -> np.ndarray:
        # A group of k-token combinations can share k - 1 tokens with another set without a matching signature.
        # Limit the number of groups so the total undetected overlap stays below the overlap of a similar pair.
        undetected_per_group = sum(range(len(self.class_bounds) + 1))
        n_groups = (math.ceil(self.threshold * scale) - 1) // (undetected_per_group + 1)
        arity = 1 + np.searchsorted(
            self.class_bounds if n_groups else (), frequencies, "right"
        )
        group_ids = arity * n_groups + (tokens % max(n_groups, 1)).astype(np.int64)
        group_order = np.argsort(group_ids, kind="stable")
        rank_in_group = np.empty_like(group_order)
        rank_in_group[group_order] = concat_ranges(1, runs(group_ids[group_order])[1])

        # Extend the prefix until a set must be missing more than max_missing tokens to match none of its signatures.
        max_missing = len(tokens) - math.ceil(self.threshold * max(len(tokens), scale))
        prefix_end = np.flatnonzero(rank_in_group >= arity)[max_missing]
        prefix = group_order[
            (group_order <= prefix_end) & (frequencies[group_order] > 1)
        ]
        return _hash_combinations(tokens[prefix], group_ids[prefix], arity[prefix])


def _hash_combinations(
    tokens: np.ndarray, group_ids: np.ndarray, arity: np.ndarray
) -> np.ndarray:
    """Hash every combination of ``arity`` tokens within each group. A group's tokens must be contiguous."""
    starts, lengths = runs(group_ids)
    remaining_in_group = (
        np.repeat(starts + lengths, lengths) - np.arange(len(tokens)) - 1
    )
    partial_hashes = tokens
    last_indices = np.arange(len(tokens))
    signatures = [tokens[arity == 1]]
    for k in range(2, arity.max(initial=1) + 1):
        n_extensions = np.where(
            arity[last_indices] >= k, remaining_in_group[last_indices], 0
        )
        last_indices = concat_ranges(last_indices + 1, n_extensions)
        partial_hashes = (
            np.repeat(mix64(partial_hashes), n_extensions) + tokens[last_indices]
        )
        signatures.append(partial_hashes[arity[last_indices] == k])
    return np.concatenate(signatures)
