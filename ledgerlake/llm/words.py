"""Vectorized word tokenization and hashing that avoids allocating a Python object per word."""

import numpy as np
import pyarrow as pa

from ledgerlake.llm.arrays import mix64, lengths_to_offsets, concat_ranges

WHITESPACE_BYTES = b" \t\n\v\f\r"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and contains
    ``counts[t]`` words starting at index ``first[t]``. ``fold_case`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        fold_case: bool = False,
        separators: bytes = WHITESPACE_BYTES,
    ):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # The padding lets hashing read eight bytes from any position in a word.
        data = b" ".join([b"", *encoded, b" " * 8])
        self.data = data.lower() if fold_case else data
        in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        self.starts, self.ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each word's full contents."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        sums = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            sums, word_idx, mix64(chunks + offsets.astype(np.uint64) * _HASH_MULTIPLIER)
        )
        return mix64(sums)

    def passages(
        self, word_indices: np.ndarray, lengths: np.ndarray | int
    ) -> list[bytes]:
        """Return the passages of ``lengths`` words starting at ``word_indices``, preserving inner separators."""
        bounds = zip(
            self.starts[word_indices].tolist(),
            self.ends[word_indices + lengths - 1].tolist(),
        )
        return [self.data[start:end] for start, end in bounds]


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into one hash per complete n-gram of ``width`` words."""
    ngrams = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[offset : offset + len(ngrams)]
    return mix64(ngrams)
