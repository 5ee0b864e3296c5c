"""Exact count metrics for non-null text. Each is a column expression and needs no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.columns import WORD_CHARACTER, let, split_words

WINDOW_WORDS = 3

_SYMBOL = "[#*$%&|<>]"
_POSITION_BITS = 32


def text_metrics(text: Column) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": word_chars(words),
            "n_symbols": symbol_count(text),
            "n_dup_lines": let(lines_with_words(text), repeat_count),
            "n_repeat_words": repeated_word_count(words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in metrics.items()]
        )

    return let(split_words(text), compute_metrics)


def word_chars(words: Column) -> Column:
    """Count the code points in an array of words."""
    return F.length(F.array_join(words, ""))


def symbol_count(text: Column) -> Column:
    """Count the characters that are typical of markup and menus."""
    return F.regexp_count(text, F.lit(_SYMBOL))


def lines_with_words(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))


def repeat_count(items: Column) -> Column:
    """Count the duplicate elements in an array, excluding first occurrences."""
    return F.size(items) - F.size(F.array_distinct(items))


def repeated_word_count(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the array.

    Each trigram's hash and position are packed into one integer and sorted to find the few candidate duplicates.
    Only those are compared as strings, so the count is exact and takes O(n log n) time.
    """

    def count_repeated_words(bound_words: Column) -> Column:
        def get_ngram(start: Column) -> list[Column]:
            return [bound_words[start + offset] for offset in range(WINDOW_WORDS)]

        def decode_key(key: Column) -> Column:
            start = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
            return F.struct(
                F.concat_ws(" ", *get_ngram(start)).alias("window"),
                start.alias("start"),
            )

        starts = F.sequence(F.lit(0), F.size(bound_words) - WINDOW_WORDS)
        keys = F.transform(
            starts,
            lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS)
            + start,
        )
        candidates = _filter_duplicates_by_key(
            keys, lambda key: F.shiftright(key, _POSITION_BITS)
        )
        duplicates = _filter_duplicates_by_key(
            F.transform(candidates, decode_key), lambda entry: entry["window"]
        )
        covered_positions = F.transform(
            duplicates,
            lambda entry: F.sequence(entry["start"], entry["start"] + WINDOW_WORDS - 1),
        )
        return F.when(
            F.size(bound_words) > WINDOW_WORDS,
            F.size(F.array_distinct(F.flatten(covered_positions))),
        ).otherwise(0)

    return let(words, count_repeated_words)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose key occurs more than once. The key must be their primary sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
