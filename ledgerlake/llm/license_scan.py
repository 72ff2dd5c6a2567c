"""Detect licence notices using a positional index of each template's rarest words.

The first pass computes the document frequency of each template word. The index stores the offsets of the
words with the highest inverse document frequency (IDF) in each template. The second pass looks up each
document's rare words. Postings that agree on a template's start position produce a candidate match,
which must also contain the template's key phrases. Only the word counts are shuffled.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    lit,
)

from ledgerlake.llm.arrays import (
    bounded_slices,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    runs,
    sliced_udf,
)
from ledgerlake.llm.columns import unpack_row, text_or_empty, pack_row
from ledgerlake.llm.license_templates import TEMPLATES, Template
from ledgerlake.llm.words import Words

# Split on every non-alphanumeric ASCII character so comment markers and line wrapping don't affect matching.
SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)

INDEXED_WORDS = 8
MIN_MATCHING_POSTINGS = 2
ALIGNMENT_TOLERANCE = 6

_MATCH_TYPE = "struct<first_word: long, template: string, label: string, score: double>"
_SCAN_RESULT_TYPE = f"struct<n_words: long, matches: array<{_MATCH_TYPE}>>"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.7
) -> DataFrame:
    """Add ``n_words``, licence ``matches``, their distinct sorted ``labels``, and the best ``score`` (0 if none).

    Each match has a zero-based ``first_word``, ``template``, ``label`` and ``score``. The score is the
    IDF-weighted fraction of template words within ``ALIGNMENT_TOLERANCE`` words of their expected position.
    A match must reach ``min_score`` and contain every key phrase. Every verbatim occurrence of a template
    is found, ignoring ASCII case.

    Texts are never truncated, and null text is treated as empty. Duplicate rows get identical results, nulls
    in other columns have no effect, and output columns overwrite input columns of the same name. Empty input
    produces empty output.
    """
    index = _Index.build(templates, docs.select(text_or_empty().alias("text")))
    scan_udf = sliced_udf(lambda texts: index.scan(texts, min_score), _SCAN_RESULT_TYPE)
    scanned = docs.select(pack_row(), scan_udf(text_or_empty()).alias("scan"))
    matches = col("scan.matches")
    return unpack_row(
        scanned,
        n_words=col("scan.n_words"),
        matches=matches,
        labels=array_sort(array_distinct(matches["label"])),
        score=coalesce(array_max(matches["score"]), lit(0.0)),
    )


class _Occurrences:
    """The ``position``, ``term`` and ``row`` of each vocabulary word in a batch. Vocabulary hashes must be sorted."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray):
        self.words = _tokenize(texts)
        hashes = self.words.hashes()
        terms = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        self.term_at = np.where(vocabulary[terms] == hashes, terms, -1)
        self.position = np.flatnonzero(self.term_at >= 0)
        self.term = self.term_at[self.position]
        self.row = np.searchsorted(self.words.first, self.position, "right") - 1

    def terms_around(
        self, rows: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return ``length`` terms from each start, plus ``ALIGNMENT_TOLERANCE`` on each side; -1 outside the text."""
        positions = starts[:, None] + np.arange(
            -ALIGNMENT_TOLERANCE, length + ALIGNMENT_TOLERANCE
        )
        in_bounds = (positions >= self.words.first[rows, None]) & (
            positions < self.words.first[rows + 1, None]
        )
        return np.where(in_bounds, self.term_at.take(positions, mode="clip"), -1)


@dataclass(frozen=True)
class _TemplatePattern:
    """A compiled template: its term ids, their IDF weights, and the offsets of its key phrases."""

    terms: np.ndarray
    idf: np.ndarray
    key_phrases: list[slice]

    def verify(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's score (0 if a key phrase is missing) and its first key phrase's shift in words."""
        term_matches = (
            np.lib.stride_tricks.sliding_window_view(windows, len(self.terms), axis=1)
            == self.terms
        )
        phrase_matches = np.array(
            [term_matches[:, :, phrase].all(axis=2) for phrase in self.key_phrases]
        )
        missing_fraction = (~term_matches.any(axis=1) * self.idf).sum(
            axis=1
        ) / self.idf.sum()
        shifts = np.arange(-ALIGNMENT_TOLERANCE, ALIGNMENT_TOLERANCE + 1)
        nearest = np.where(
            phrase_matches[0], np.abs(shifts), ALIGNMENT_TOLERANCE + 1
        ).argmin(axis=1)
        return (
            np.where(phrase_matches.any(axis=2).all(axis=0), 1 - missing_fraction, 0.0),
            shifts[nearest],
        )


@dataclass(frozen=True)
class _Index:
    """Positional index of (template, offset) postings, sorted by term. Its size depends only on the templates."""

    templates: Sequence[Template]
    patterns: list[_TemplatePattern]
    vocabulary: np.ndarray
    postings_per_term: np.ndarray
    postings: np.ndarray

    @classmethod
    def build(cls, templates: Sequence[Template], texts: DataFrame) -> "_Index":
        template_hashes = [_hash_words(template.text) for template in templates]
        key_phrases = [_locate_key_phrases(template) for template in templates]
        vocabulary = np.unique(np.concatenate(template_hashes))
        idf = _inverse_document_frequencies(texts, vocabulary)
        patterns, postings = [], []
        for template_id, (hashes, phrases) in enumerate(
            zip(template_hashes, key_phrases)
        ):
            terms = np.searchsorted(vocabulary, hashes)
            patterns.append(_TemplatePattern(terms, idf[terms], phrases))
            rarest_offsets = np.argsort(-idf[terms], kind="stable")[:INDEXED_WORDS]
            postings += [
                (terms[offset], template_id, offset) for offset in rarest_offsets
            ]
        by_term = np.array(sorted(postings))
        return cls(
            templates,
            patterns,
            vocabulary,
            np.bincount(by_term[:, 0], minlength=len(idf)),
            by_term[:, 1:],
        )

    def scan(self, texts: pa.Array, min_score: float) -> pa.Array:
        hits = _Occurrences(texts, self.vocabulary)
        template_ids, rows, starts = self._candidates(hits)
        scores = np.zeros(len(template_ids))
        for run_start, run_length in zip(*runs(template_ids)):
            run = slice(run_start, run_start + run_length)
            pattern = self.patterns[template_ids[run_start]]
            scores[run], shifts = pattern.verify(
                hits.terms_around(rows[run], starts[run], len(pattern.terms))
            )
            starts[run] += shifts
        match_keys = np.array(
            [rows, np.maximum(starts - hits.words.first[rows], 0), template_ids]
        )

        # Inserted words yield several candidates for one notice; deduplicate on the first key phrase's position.
        order = np.lexsort([-scores, *match_keys[::-1]])
        best = order[runs(*match_keys[:, order])[0]]
        best = best[(scores[best] > 0) & (scores[best] >= min_score)]
        rows, first_words, template_ids = match_keys[:, best]
        names, labels = map(
            pa.array,
            zip(*((template.name, template.label) for template in self.templates)),
        )
        matches = pa.StructArray.from_arrays(
            [
                first_words,
                names.take(template_ids),
                labels.take(template_ids),
                scores[best],
            ],
            ["first_word", "template", "label", "score"],
        )
        matches_per_text = to_list_array(
            np.bincount(rows, minlength=len(texts)), matches
        )
        return pa.StructArray.from_arrays(
            [hits.words.counts, matches_per_text], ["n_words", "matches"]
        )

    def _candidates(self, hits: _Occurrences) -> np.ndarray:
        """Return the (template, row, start) candidates with enough matching postings, sorted by template."""
        n_postings = self.postings_per_term[hits.term]
        template_ids, offsets = self.postings[
            concat_ranges(
                lengths_to_offsets(self.postings_per_term)[hits.term], n_postings
            )
        ].T
        votes = np.array(
            [
                template_ids,
                np.repeat(hits.row, n_postings),
                np.repeat(hits.position, n_postings) - offsets,
            ]
        )
        votes = votes[:, np.lexsort(votes[::-1])]
        run_starts, vote_counts = runs(*votes)
        min_votes = np.minimum(
            [len(pattern.terms) for pattern in self.patterns], MIN_MATCHING_POSTINGS
        )
        return votes[:, run_starts[vote_counts >= min_votes[votes[0, run_starts]]]]


def _inverse_document_frequencies(
    texts: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    """Compute each term's smoothed IDF over the corpus. An extra sentinel term holds the total document count."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for chunk in bounded_slices(batch["text"], batch["text"]):
                hits = _Occurrences(chunk, vocabulary)
                present = np.zeros((len(chunk), len(vocabulary)), bool)
                present[hits.row, hits.term] = True
                counts += np.append(present.sum(axis=0), len(chunk))
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    counts = np.zeros(len(vocabulary) + 1)
    for term, total in (
        texts.mapInArrow(count_documents, "term long, documents long")
        .groupBy("term")
        .sum("documents")
        .collect()
    ):
        counts[term] = total
    return np.log((counts[-1] + 2) / (counts[:-1] + 1))


def _tokenize(texts: pa.Array) -> Words:
    return Words(texts, fold_case=True, separators=SEPARATORS)


def _hash_words(text: str) -> np.ndarray:
    return _tokenize(pa.array([text])).hashes()


def _locate_key_phrases(template: Template) -> list[slice]:
    hashes = _hash_words(template.text).tolist()
    spans = []
    for phrase in template.key_phrases or (template.text,):
        pattern = _hash_words(phrase).tolist()
        start = next(
            (
                i
                for i in range(len(hashes))
                if pattern and hashes[i : i + len(pattern)] == pattern
            ),
            None,
        )
        if start is None:
            raise ValueError(
                f"template {template.name} doesn't have the key phrase {phrase!r}"
            )
        spans.append(slice(start, start + len(pattern)))
    return spans
