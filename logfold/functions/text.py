"""Text columns: case folding and the word splitter of the word-count jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_case(text: Column) -> Column:
    """Lower-case by the Unicode default full mapping, without locale rules.

    Spark's ``lower`` applies the root-locale mapping: final sigma by context,
    dotted capital I to ``i`` plus a combining dot, no normalization.
    """
    return F.lower(text)


def space_tokens(text: Column) -> Column:
    """Split on the space character U+0020 only, as an array of words.

    Tabs, newlines, no-break spaces and punctuation stay inside words. Empty
    words from a leading space or two spaces in a row are kept; trailing empty
    words are dropped. An empty line gives one empty word; a line of spaces
    only gives none; a null line gives null.
    """
    body = F.rtrim(text)  # strips trailing U+0020 only
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )


def line_words(text: Column) -> Column:
    """The case-folded words of a line: fold the whole line, then split it."""
    return space_tokens(fold_case(text))
