"""Feature extraction for the two co-training views of a document: text content and page metadata."""

import zlib

import numpy as np
import pyarrow as pa

from ledgerlake.llm.arrays import mix64, segment_ids, runs
from ledgerlake.llm.words import Words

_BUCKETS = 128
_ATTRIBUTE_BUCKETS = 64
_LAYOUT_MEASURES = 6

TEXT_WIDTH = 2 * _BUCKETS + 1
METADATA_WIDTH = _ATTRIBUTE_BUCKETS + 2 * _LAYOUT_MEASURES

_BUCKET_OF_BYTE_PAIR = (mix64(np.arange(2**16)) % _BUCKETS).astype(np.uint8)


def text_features(words: Words) -> np.ndarray:
    """Return the hashed word frequencies, hashed byte-pair frequencies and distinct-word ratio of each text."""
    n_texts = len(words.counts)
    hashes = words.hashes()
    text_indices = segment_ids(words.counts)
    data = np.frombuffer(words.data, np.uint8)[: words.text_starts[-1]]
    byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    sorted_keys = np.sort(text_indices << 32 | (hashes >> 32).astype(np.int64))
    n_distinct = np.bincount(sorted_keys[runs(sorted_keys)[0]] >> 32, minlength=n_texts)
    return np.column_stack(
        [
            _sqrt_bucket_frequencies(
                text_indices, hashes % _BUCKETS, n_texts, _BUCKETS
            ),
            _sqrt_bucket_frequencies(
                segment_ids(np.diff(words.text_starts)),
                _BUCKET_OF_BYTE_PAIR[byte_pairs],
                n_texts,
                _BUCKETS,
            ),
            n_distinct / np.maximum(words.counts, 1),
        ]
    )


def metadata_features(words: Words, attributes: pa.ListArray) -> np.ndarray:
    """Return each page's hashed attributes, such as source and language, and its size and layout features.

    These features don't depend on the page's vocabulary. Squared terms let a linear model penalize both extremes.
    """
    pages = [
        words.data[start:end]
        for start, end in zip(words.text_starts, words.text_starts[1:])
    ]
    size = np.diff(words.text_starts)
    n_words = words.counts + 1
    n_lines = np.array([page.count(b"\n") + 1 for page in pages])
    compressed_size = np.array([len(zlib.compress(page, 1)) for page in pages])
    n_short_words = (
        np.bincount(
            segment_ids(words.counts)[words.ends - words.starts <= 2],
            minlength=len(pages),
        )
        + 1
    )
    layout = np.log(
        [
            size / 1024,
            n_lines,
            size / n_lines / 64,
            size / n_words,
            compressed_size / size,
            n_short_words / n_words,
        ]
    ).T
    page_indices = segment_ids(attributes.value_lengths().to_numpy())
    values = attributes.flatten().to_numpy()
    hashed = _sqrt_bucket_frequencies(
        page_indices, values % _ATTRIBUTE_BUCKETS, len(pages), _ATTRIBUTE_BUCKETS
    )
    return np.column_stack([hashed, layout, layout**2 / 4])


def _sqrt_bucket_frequencies(
    row_indices: np.ndarray, buckets: np.ndarray, n_rows: int, n_buckets: int
) -> np.ndarray:
    """Return the square roots of each row's relative bucket frequencies, a unit vector regardless of text length."""
    counts = np.bincount(
        row_indices * n_buckets + buckets.astype(np.int64), minlength=n_rows * n_buckets
    )
    counts = counts.reshape(n_rows, n_buckets)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
