"""Column expressions for text statistics. Words are delimited by ASCII whitespace and lines by ``\\n``."""

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"\S+"

_POSITION_BITS = 31


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once and only if the expression is reached."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: regexp_count(text, lit(pattern))


def make_char_counter(characters: str) -> Callable[[Column], Column]:
    return lambda text: length(regexp_replace(text, f"[^{characters}]+", ""))


def word_chars(text: Column) -> Column:
    """Count non-whitespace code points."""
    return length(reduce(replace, map(lit, string.whitespace), text))


def n_lines(text: Column) -> Column:
    """Count non-blank lines."""
    return size(_non_blank_lines(text))


def n_duplicate_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    return let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def n_repeated_words(text: Column, width: int = 3) -> Column:
    """Count the words covered by any repeated n-gram of ``width`` words, including its first occurrence.

    Sorting integers is much cheaper than sorting strings, so each n-gram is packed into a long with its hash in the
    high bits and its position in the low bits. Only n-grams with a duplicate hash are then sorted by their text.
    """

    def count_covered_words(words: Column) -> Column:
        def get_ngram(position: Column) -> list[Column]:
            return [words[position + offset] for offset in range(width)]

        def pack_ngram(position: Column) -> Column:
            return shiftleft(xxhash64(*get_ngram(position)), _POSITION_BITS).bitwiseOR(
                position.cast("long")
            )

        def unpack_ngram(packed: Column) -> Column:
            position = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
            return struct(
                concat_ws(" ", *get_ngram(position)).alias("words"),
                position.alias("place"),
            )

        packed_ngrams = transform(sequence(lit(0), size(words) - width), pack_ngram)
        candidates = _find_duplicates(
            packed_ngrams, lambda packed: shiftright(packed, _POSITION_BITS)
        )
        positions = _find_duplicates(
            transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
        )["place"]
        covered = transform(
            positions,
            lambda position: array(*(position + offset for offset in range(width))),
        )
        return when(
            size(words) > width, size(array_distinct(flatten(covered)))
        ).otherwise(0)

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), count_covered_words)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)


MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": make_match_counter(WORD_PATTERN),
    "word_chars": word_chars,
    "n_symbols": make_char_counter("#*$%&|<>"),
    "n_capitals": make_char_counter(r"\p{Lu}"),
    "n_letterless_words": make_match_counter(r"(?:^|\s)[^\p{L}\s]++(?!\S)"),
    "n_lines": n_lines,
    "n_dup_lines": n_duplicate_lines,
    "n_bullet_lines": make_match_counter(r"(?md)^[ \t]*+[-*•‣◦]\s"),
    "n_ellipsis_lines": make_match_counter(r"(?md)(?:\.\.\.|…)[ \t\r]*+$"),
    "n_repeat_words": n_repeated_words,
}
