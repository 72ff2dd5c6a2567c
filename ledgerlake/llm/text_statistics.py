"""Document-level statistics for quality filtering, computed with built-in expressions and no shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerlake.llm.columns import NON_WHITESPACE, bind_once, words

REPEAT_WINDOW = 3

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
)

# Maps each ratio to its (numerator, denominator) in COUNTS.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``COUNTS`` and ``RATIOS`` of a non-null text. Ratios with a zero denominator are 0.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE))

    def compute_counts(parts: Column) -> Column:
        values = [
            size(parts.words),
            length(concat_ws("", parts.words)),
            regexp_count(text, lit("[#*$%&|<>]")),
            size(parts.lines) - size(array_distinct(parts.lines)),
            _count_repeated_words(parts.words),
            size(parts.lines),
            regexp_count(text, lit(r"\p{Lu}")),
            regexp_count(text, lit("[0-9]")),
        ]
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNTS, values, strict=True)
            )
        )

    def with_ratios(counts: Column) -> Column:
        ratios = [
            (counts[num] / greatest(counts[denom], lit(1))).alias(name)
            for name, (num, denom) in RATIOS.items()
        ]
        return struct(*(counts[name].alias(name) for name in COUNTS), *ratios)

    return bind_once(
        bind_once(
            struct(words(text).alias("words"), lines.alias("lines")), compute_counts
        ),
        with_ratios,
    )


def _count_repeated_words(word_array: Column) -> Column:
    """Count the word positions covered by repeated n-grams, sorting the n-grams to make duplicates adjacent."""
    n_ngrams = size(word_array) - (REPEAT_WINDOW - 1)

    def hash_ngram(start: Column) -> Column:
        content_hash = xxhash64(
            *(word_array[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(content_hash.alias("content"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def word_positions(i: Column) -> Column:
            return sequence(ngrams[i].start, ngrams[i].start + (REPEAT_WINDOW - 1))

        indices = sequence(lit(1), n_ngrams - 1)
        duplicate_indices = F.filter(
            indices, lambda i: ngrams[i].content == ngrams[i - 1].content
        )
        positions = transform(
            duplicate_indices,
            lambda i: concat(word_positions(i - 1), word_positions(i)),
        )
        return size(array_distinct(flatten(positions)))

    sorted_ngrams = sort_array(transform(sequence(lit(0), n_ngrams - 1), hash_ngram))
    return when(n_ngrams > 1, bind_once(sorted_ngrams, count_covered_words)).otherwise(
        0
    )
