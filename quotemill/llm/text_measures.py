"""Text metrics computed with built-in DataFrame functions only, without a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quotemill.llm.corpus import WORD_PATTERN

REPEAT_WINDOW = 5


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts computed over the entire `text`, which must be non-null.

    - `n_words`, `word_chars`, `n_distinct_words`: the number of words (split on ASCII whitespace),
      their total length in code points, and the number of distinct words.
    - `n_letterless`: words without a letter. `n_shouted`: all-caps words.
    - `n_nonletters`: non-letter characters in words. `n_symbols`: characters in `#*$%&|<>`.
    - `n_stops`: words that end a sentence.
    - `n_lines`: non-blank lines. `n_dup_lines`: those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a repeated five-word window, including its first occurrence.
    """

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_metrics(parsed: Column) -> Column:
        words, lines = parsed.words, parsed.lines
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_distinct_words": size(array_distinct(words)),
            "n_letterless": count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
            "n_nonletters": count_matches(r"[^\p{L}\s\p{M}]"),
            "n_shouted": count_matches(r"(?<!\S)\p{Lu}[^\s\p{Ll}]++(?!\S)"),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_stops": count_matches(r"[.!?](?!\S)|[。！？]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        struct(words.alias("words"), lines.alias("lines")), build_metrics
    )


def _evaluate_once(value: Column, func) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it per use."""
    return transform(array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    def count_repeat_coverage(windows: Column) -> Column:
        sorted_windows = sort_array(
            arrays_zip(windows.alias("words"), starts.alias("start"))
        )
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(
            _count_covered_words(
                _evaluate_once(sorted_windows, _find_repeated_window_starts)
            )
        )

    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return when(
        size(words) > REPEAT_WINDOW, _evaluate_once(windows, count_repeat_coverage)
    ).otherwise(0)


def _find_repeated_window_starts(placed: Column) -> Column:
    """Return the sorted start positions of duplicate windows, given sorted (words, start) structs."""

    def is_repeated(window: Column, index: Column) -> Column:
        return window.words.isin(
            get(placed, index - 1).words, get(placed, index + 1).words
        )

    return sort_array(F.filter(placed, is_repeated).start)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by at least one window, given the sorted window `starts`."""

    def add_window(acc: Column, start: Column) -> Column:
        total = acc.total + least(start - acc.previous, lit(REPEAT_WINDOW))
        return struct(total.alias("total"), start.alias("previous"))

    initial = struct(lit(0).alias("total"), lit(-REPEAT_WINDOW).alias("previous"))
    return aggregate(starts, initial, add_window).total
